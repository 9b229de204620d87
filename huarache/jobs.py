"""One entry point per job, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the raw tables as ``<table>.parquet``.
Each function builds the table mapping and returns the job's result as a
DataFrame; jobs that write (snapshots, streams) write under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from huarache.plans import (
    census,
    integrity,
    lookups,
    merging,
    orders,
    population,
    relations,
    replenishment,
    reports,
    restore,
    sales,
    shopper_search,
    stock_history,
    summaries,
    ticket_values,
)
from huarache.session import new_run_dir, work_root
from huarache.sources.snapshot import SnapshotStore
from huarache.sources.tables import RetailTables, stream_path
from huarache.streaming.restock import run_restock_stream
from huarache.streaming.tickets import run_ticket_ingest
from huarache.streaming.top_sellers import run_top_sellers


def _db(spark: SparkSession, base_dir: str) -> RetailTables:
    return RetailTables(spark, base_dir)


def _job(plan: Callable[..., DataFrame], writes: bool = False) -> Callable[[SparkSession, str], DataFrame]:
    """The plan over the tables in a folder; one that writes gets a store in a folder of its own."""

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        store = [SnapshotStore(spark, new_run_dir(spark, plan.__name__))] if writes else []
        return plan(_db(spark, base_dir), *store)

    run.__name__, run.__doc__ = plan.__name__, plan.__doc__
    return run


# Reports, as written and in their corrected readings.
above_average_customers = _job(reports.above_average_customers)
above_average_customers_all = _job(reports.above_average_customers_all)
supplier_cancellations = _job(reports.supplier_cancellations)
supplier_cancellations_by_order = _job(reports.supplier_cancellations_by_order)
monthly_top_sellers = _job(reports.monthly_top_sellers)
monthly_top_sellers_per_month = _job(reports.monthly_top_sellers_per_month)
repeat_customer_rate = _job(reports.repeat_customer_rate)
repeat_customer_rate_units = _job(reports.repeat_customer_rate_units)
dead_stock = _job(reports.dead_stock)
dead_stock_min_quantity = _job(reports.dead_stock_min_quantity)
multi_branch_customers = _job(reports.multi_branch_customers)
churn_risk_customers = _job(reports.churn_risk_customers)
churn_risk_with_non_buyers = _job(reports.churn_risk_with_non_buyers)
overstock_by_size = _job(reports.overstock_by_size)
overstock_by_size_labelled = _job(reports.overstock_by_size_labelled)
top_sellers_by_attribute = _job(reports.top_sellers_by_attribute)
top_sellers_by_attribute_typed = _job(reports.top_sellers_by_attribute_typed)
highest_margin = _job(reports.highest_margin)
lowest_margin = _job(reports.lowest_margin)
highest_margin_by_model = _job(reports.highest_margin_by_model)
lowest_margin_by_model = _job(reports.lowest_margin_by_model)
customer_share_by_municipality = _job(reports.customer_share_by_municipality)
customer_share_without_branches = _job(reports.customer_share_without_branches)
customer_share_in_state = _job(reports.customer_share_in_state)
customer_share_excluding_branch_municipalities = _job(reports.customer_share_excluding_branch_municipalities)


# Lookups.
search_stock = _job(lookups.search_stock)
customer_address = _job(lookups.customer_address)
product_sales_stats = _job(lookups.product_sales_stats)
best_selling_products = _job(lookups.best_selling_products)
order_stock_status = _job(lookups.order_stock_status)
sql_routines = _job(lookups.addresses_by_routine)
find_shoppers = _job(shopper_search.find_shoppers, writes=True)


# Summaries.
branch_monthly_sales = _job(summaries.branch_monthly_sales)
shopper_spend_summary = _job(summaries.shopper_spend_summary)
basket_size_by_branch = _job(summaries.basket_size_by_branch)
buyer_cohorts = _job(summaries.buyer_cohorts)
stock_audit_reconciliation = _job(summaries.stock_audit_reconciliation)
spend_by_state = _job(summaries.spend_by_state)
seller_share_of_branch = _job(summaries.seller_share_of_branch)
stock_by_branch_and_model = _job(summaries.stock_by_branch_and_model)
provider_order_status_counts = _job(summaries.provider_order_status_counts)
ticket_total_reconciliation = _job(summaries.ticket_total_reconciliation)
line_price_check = _job(summaries.line_price_check)
provider_lead_times = _job(summaries.provider_lead_times)
stock_cover_by_branch = _job(summaries.stock_cover_by_branch)
ticket_value_bands = _job(ticket_values.ticket_value_bands, writes=True)


# Sales table, stock placing and baskets.
build_sales_facts = _job(sales.build_sales_facts, writes=True)
rebalance_stock = _job(sales.rebalance_stock)
models_bought_together = _job(sales.models_bought_together)
restock_forecast = _job(replenishment.restock_forecast)
stock_transfers = _job(replenishment.stock_transfers)
stock_as_of = _job(stock_history.stock_as_of)


# Order status and stock changes.
current_order_status = _job(orders.current_order_status)
status_feed_quarantine = _job(orders.status_feed_quarantine)
update_order_status = _job(orders.update_order_status, writes=True)
apply_defaults = _job(orders.apply_defaults)
apply_stock_deltas = _job(orders.apply_stock_deltas)
restock_on_confirm = _job(orders.restock_on_confirm)
restock_on_receipt = _job(orders.restock_on_receipt)
stock_audit_log = _job(orders.append_audit_log, writes=True)
confirm_orders = _job(orders.confirm_orders, writes=True)
confirm_chosen_orders = _job(orders.confirm_chosen_orders, writes=True)
order_cycle_times = _job(orders.order_cycle_times)


# Streams.
def restock_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_restock_stream(
        _db(spark, base_dir), stream_path(base_dir, "po_status_feed"), new_run_dir(spark, "restock_stream")
    )


def ticket_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ticket_ingest(spark, stream_path(base_dir, "tickets"), new_run_dir(spark, "ticket_ingest_stream"))


def live_top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_top_sellers(spark, stream_path(base_dir, "tickets"), new_run_dir(spark, "live_top_sellers"))


# Integrity.
check_primary_keys = _job(integrity.check_primary_keys)
check_unique_ci_ai = _job(integrity.check_unique_ci_ai)
check_foreign_keys = _job(integrity.check_foreign_keys)
check_column_domains = _job(integrity.check_column_domains)
assign_surrogate_keys = _job(integrity.assign_surrogate_keys)
delete_cascade = _job(integrity.delete_cascade, writes=True)
delete_restrict = _job(integrity.delete_branch, writes=True)
delete_impact = _job(relations.delete_impact)
update_key_cascade = _job(integrity.update_key_cascade, writes=True)


# Merging customers and companies.
merge_duplicate_shoppers = _job(merging.merge_duplicate_shoppers, writes=True)
rekey_for_merger = _job(merging.rekey_for_merger, writes=True)


# Census.
census_normalise = _job(census.census_normalise)
census_age_sex_profile = _job(census.census_age_sex_profile)
census_change = _job(census.census_change)
census_indicators = _job(census.census_indicators)
population_projection = _job(population.population_projection)
market_penetration = _job(population.market_penetration)


# Snapshot restore.
def restore_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a new version of the restored tables; ``restored_tables`` reads the latest."""
    return restore.restore_snapshot(_db(spark, base_dir), _restored(spark))


def restored_tables(spark: SparkSession, base_dir: str) -> RetailTables:
    """The tables that the last ``restore_snapshot`` wrote, for later jobs."""
    return restore.restored_tables(_db(spark, base_dir), _restored(spark))


def _restored(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, os.path.join(work_root(spark), "restored-tables"))
