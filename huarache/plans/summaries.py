"""Operational summaries of sales, stock and purchasing.

These extend the store's reports with the roll-ups a retail data team
runs every day: sales per branch and month, spend per shopper and state,
seller shares, stock per model, purchasing per provider, and two
reconciliations of ticket amounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.functions.numeric import date_after, days_between
from huarache.functions.status import canonical_status, is_known_status
from huarache.operators.ordering import rank_by
from huarache.plans.stock_history import quantities_at
from huarache.sources.tables import RetailTables

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _ticket_units(db: RetailTables) -> DataFrame:
    return db.ticket_lines.groupBy("ticket_id").agg(F.sum("qty").alias("units"))


def branch_lines(db: RetailTables, where: Column) -> DataFrame:
    """``(branch_id, sku_id, qty, sale_date)`` of each line on the tickets that ``where`` selects.

    Tickets learn their branch before they meet their lines, so sums by branch and
    SKU are formed at once. Sums by seller would be nearly as many as the lines.
    """
    tickets = db.table("tickets", where=where).select("ticket_id", "seller_id", "sale_date")
    placed = tickets.join(db.sellers.select("seller_id", "branch_id"), "seller_id").drop("seller_id")
    return db.ticket_lines.join(placed, "ticket_id").select("branch_id", "sku_id", "qty", "sale_date")


def branch_monthly_sales(db: RetailTables) -> DataFrame:
    """Tickets, revenue, units and buyers per branch and calendar month.

    A ticket counts for its seller's branch; tickets of unknown sellers drop
    out.  Line units are summed per ticket first and joined on ticket_id,
    which both sides are already partitioned by.
    """
    tickets = db.tickets.select("ticket_id", "sale_date", "total", "shopper_id", "seller_id")
    sold = (
        tickets.join(_ticket_units(db), "ticket_id", "left")
        .join(db.sellers.select("seller_id", "branch_id"), "seller_id")
        .withColumn("month", F.trunc("sale_date", "month"))
    )
    per = sold.groupBy("branch_id", "month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("total").alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.count_distinct("shopper_id").alias("buyers"),
    )
    return per.join(db.branches.select("branch_id", F.col("name").alias("branch")), "branch_id", "left").select(
        "branch_id",
        "branch",
        "month",
        "tickets",
        F.col("revenue").cast(T.DecimalType(22, 2)).alias("revenue"),
        "units",
        "buyers",
    ).orderBy("branch_id", "month")


def shopper_spend_summary(db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per shopper: tickets, spend, first and last purchase, days since the last, and rank by spend.

    ``spend_rank`` is 1 + the number of shoppers with a strictly larger
    spend, computed by a range-partitioned ranking rather than a global
    window (non-buyers all share spend 0, a third of the table or more).
    """
    per = db.tickets.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("_tickets"),
        F.sum("total").alias("_spend"),
        F.min("sale_date").alias("first_purchase"),
        F.max("sale_date").alias("last_purchase"),
    )
    summary = db.shoppers.select("shopper_id").join(per, "shopper_id", "left").select(
        "shopper_id",
        F.coalesce("_tickets", F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce("_spend", F.lit(0)).cast(T.DecimalType(22, 2)).alias("spend"),
        "first_purchase",
        "last_purchase",
        days_between(as_of, "last_purchase").cast("int").alias("days_since_last"),
    )
    return rank_by(summary, "spend", "spend_rank").select(
        "shopper_id",
        "tickets",
        "spend",
        "first_purchase",
        "last_purchase",
        "days_since_last",
        F.col("spend_rank").cast("bigint").alias("spend_rank"),
    )


def spend_by_state(db: RetailTables) -> DataFrame:
    """Buyers, tickets and spend per state of residence of the shoppers.

    Tickets are first summed per shopper, so the walk-in shopper's share of
    tickets never reaches the join with the shopper table.
    """
    per_shopper = db.tickets.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("_tickets"), F.sum("total").alias("_spend")
    )
    placed = (
        per_shopper.join(db.shoppers.select("shopper_id", F.col("address.mun_code").alias("mun_code")), "shopper_id")
        .join(db.municipalities.select("mun_code", "state_code", "state_name"), "mun_code")
    )
    return placed.groupBy("state_code").agg(
        F.max("state_name").alias("state"),
        F.count(F.lit(1)).alias("buyers"),
        F.sum("_tickets").cast("bigint").alias("tickets"),
        F.sum("_spend").cast(T.DecimalType(22, 2)).alias("spend"),
    ).orderBy("state_code")


def seller_share_of_branch(db: RetailTables) -> DataFrame:
    """Each seller's yearly ticket revenue and its share and rank within the seller's branch.

    The window is partitioned by (branch, year), so a window group holds one
    branch's sellers for one year.
    """
    per = (
        db.tickets.groupBy(F.year("sale_date").alias("year"), "seller_id")
        .agg(F.sum("total").alias("_revenue"))
        .join(db.sellers.select("seller_id", "branch_id"), "seller_id")
        .withColumn("revenue", F.coalesce("_revenue", F.lit(0)).cast(T.DecimalType(22, 2)))
    )
    branch_year = Window.partitionBy("branch_id", "year")
    ranked = Window.partitionBy("branch_id", "year").orderBy(F.col("revenue").desc())
    total = F.sum("revenue").over(branch_year)
    return per.select(
        F.col("year").cast("int").alias("year"),
        "seller_id",
        "branch_id",
        "revenue",
        F.when(total != 0, (F.col("revenue") / total).cast("double")).alias("share"),
        F.rank().over(ranked).cast("bigint").alias("rank"),
    ).orderBy("year", "branch_id", "rank", "seller_id")


def stock_by_branch_and_model(db: RetailTables) -> DataFrame:
    """Stock on hand per branch and model, with the number of empty stock rows."""
    per = (
        db.stock_levels.join(db.skus.select("sku_id", "model_id", "model"), "sku_id")
        .groupBy("branch_id", "model_id")
        .agg(
            F.max("model").alias("model"),
            F.count(F.lit(1)).alias("skus"),
            F.sum("qty").cast("bigint").alias("qty"),
            F.count_if(F.col("qty") == 0).alias("zero_rows"),
        )
    )
    return per.join(db.branches.select("branch_id", F.col("name").alias("branch")), "branch_id", "left").select(
        "branch_id", "model_id", "branch", "model", "skus", "qty", "zero_rows"
    ).orderBy("branch_id", "model_id")


def provider_order_status_counts(db: RetailTables) -> DataFrame:
    """Orders, items, units and cost per provider and canonical order status.

    Item sums are taken over each order's item list with higher-order
    functions, so orders are aggregated without exploding them.
    """
    cost_type = T.DecimalType(23, 2)
    orders = db.purchase_orders.select(
        "provider_id",
        canonical_status("status", keep_unknown=True).alias("status"),
        F.size("lines").alias("_items"),
        F.aggregate("lines", F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x["qty"], F.lit(0))).alias(
            "_units"
        ),
        F.aggregate(
            "lines",
            F.lit(0).cast(cost_type),
            lambda acc, x: (acc + F.coalesce(x["qty"] * x["unit_cost"], F.lit(0))).cast(cost_type),
        ).alias("_cost"),
    )
    per = orders.groupBy("provider_id", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").cast("bigint").alias("items"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum("_cost").cast(T.DecimalType(33, 2)).alias("cost"),
    )
    return per.join(db.providers.select("provider_id", F.col("name").alias("provider")), "provider_id", "left").select(
        "provider_id", "status", "provider", "orders", "items", "units", "cost"
    ).orderBy("provider_id", "status")


def ticket_total_reconciliation(db: RetailTables) -> DataFrame:
    """Tickets whose stated total is missing or differs from the sum of their line subtotals."""
    lines_total = db.ticket_lines.groupBy("ticket_id").agg(F.sum("subtotal").alias("_lines"))
    joined = db.tickets.select("ticket_id", "total").join(lines_total, "ticket_id", "left").withColumn(
        "lines_total", F.coalesce("_lines", F.lit(0)).cast(T.DecimalType(22, 2))
    )
    difference = (F.col("total") - F.col("lines_total")).cast(T.DecimalType(23, 2)).alias("difference")
    return joined.filter(F.col("total").isNull() | (F.col("total") != F.col("lines_total"))).select(
        "ticket_id", "total", "lines_total", difference
    )


def line_price_check(db: RetailTables) -> DataFrame:
    """Ticket lines whose subtotal is not quantity times list price, or whose SKU is unknown."""
    priced = db.ticket_lines.join(db.skus.select("sku_id", "list_price"), "sku_id", "left").withColumn(
        "expected", (F.col("qty") * F.col("list_price")).cast(T.DecimalType(23, 2))
    )
    return priced.filter(F.col("expected").isNull() | (F.col("subtotal") != F.col("expected"))).select(
        "ticket_id", "sku_id", "qty", "subtotal", "expected"
    )


def provider_lead_times(db: RetailTables) -> DataFrame:
    """Per provider: received orders and days from order date to the first valid Recibido event.

    Valid events name a known order and one of the five statuses; an order's
    first Recibido event is its lowest-seq one.  Orders never received in the
    feed do not count.
    """
    feed = db.po_status_feed.filter(is_known_status("status")).filter(
        canonical_status("status", missing_as_pending=False) == "Recibido"
    )
    first = feed.groupBy("po_id").agg(F.min_by("event_ts", "seq").alias("_received"))
    lead = db.purchase_orders.select("po_id", "provider_id", "order_date").join(first, "po_id").withColumn(
        "_days", F.datediff(F.to_date("_received"), F.col("order_date"))
    )
    per = lead.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("received_orders"),
        F.avg("_days").alias("mean_days"),
        F.min("_days").alias("fastest_days"),
        F.max("_days").alias("slowest_days"),
    )
    return per.join(db.providers.select("provider_id", F.col("name").alias("provider")), "provider_id", "left").select(
        "provider_id",
        "provider",
        "received_orders",
        F.col("mean_days").cast("double").alias("mean_days"),
        F.col("fastest_days").cast("int").alias("fastest_days"),
        F.col("slowest_days").cast("int").alias("slowest_days"),
    ).orderBy("provider_id")


def stock_cover_by_branch(db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Per branch and model: stock on hand, units sold there lately and the days of stock they cover.

    Recent sales are lines of tickets dated less than ``days`` before
    ``as_of`` and not after it, credited to the seller's branch.  Lines are
    summed per (branch, SKU) before they meet the products.  ``days_of_cover``
    is ``on_hand / (units_sold / days)``, missing without positive sales.
    """
    as_of_day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    window = (F.col("sale_date") >= F.lit(date_after(as_of_day, days))) & (F.col("sale_date") <= F.lit(as_of_day))
    skus = db.skus.select("sku_id", "model_id", "model")
    sold = (
        branch_lines(db, window)
        .groupBy("branch_id", "sku_id")
        .agg(F.sum("qty").alias("_units"))
        .join(skus, "sku_id")
        .groupBy("branch_id", "model_id")
        .agg(F.sum("_units").alias("_sold"))
    )
    stock = (
        db.stock_levels.join(skus, "sku_id")
        .groupBy("branch_id", "model_id")
        .agg(F.max("model").alias("model"), F.sum("qty").alias("on_hand"))
    )
    units = F.coalesce(F.col("_sold"), F.lit(0)).cast("bigint")
    return (
        stock.join(sold, ["branch_id", "model_id"], "left")
        .join(db.branches.select("branch_id", F.col("name").alias("branch")), "branch_id", "left")
        .select(
            "branch_id",
            "model_id",
            "branch",
            "model",
            F.col("on_hand").cast("bigint").alias("on_hand"),
            units.alias("units_sold"),
            F.when(units > 0, F.col("on_hand") * F.lit(float(days)) / units).alias("days_of_cover"),
        )
        .orderBy("branch_id", "model_id")
    )


def basket_size_by_branch(db: RetailTables) -> DataFrame:
    """Per branch and month: tickets, and the lines, units and revenue of the average one."""
    baskets = db.ticket_lines.groupBy("ticket_id").agg(F.count("*").alias("lines"), F.sum("qty").alias("units"))
    sold = db.tickets.select("ticket_id", "sale_date", "total", "seller_id").join(baskets, "ticket_id", "left")
    placed = sold.join(db.sellers.select("seller_id", "branch_id"), "seller_id")
    each = lambda column: (F.coalesce(F.sum(column), F.lit(0)) / F.count("*")).alias(f"{column}_per_ticket")
    return placed.groupBy("branch_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count("*").alias("tickets"),
        each("lines"),
        each("units"),
        (F.sum("total").cast("double") / F.count("total")).alias("revenue_per_ticket"),
    )


def buyer_cohorts(db: RetailTables) -> DataFrame:
    """Of the buyers who first bought in a month, the share that bought in each later month.

    Repeated deliveries cannot add a month, so the raw table will do. Buyers
    are reduced to their distinct months first, however many tickets they have.
    """
    months = db.raw("tickets").select("shopper_id", F.trunc("sale_date", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("shopper_id"))
    later = F.months_between("month", "cohort").cast("int").alias("months_later")
    counts = months.withColumn("cohort", cohort).groupBy("cohort", later).agg(F.count("*").alias("buyers"))
    # One row per pair of months; every buyer of a cohort buys in its first.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("buyers") / F.col("cohort_size"))


def stock_audit_reconciliation(db: RetailTables) -> DataFrame:
    """Counted stock that differs from what the log of changes leads to.

    Every count is compared with the new quantity of the last change logged
    before it, or with the opening stock if there is none.
    """
    asked = db.table("stock_snapshots").select("snapshot_id", "stock_id", F.col("taken_at").alias("at"), F.col("qty").cast("bigint").alias("counted"))
    compared = quantities_at(db, asked).withColumnRenamed("qty", "expected")
    return compared.where("counted != expected").select(
        "snapshot_id",
        "stock_id",
        F.col("at").alias("taken_at"),
        "branch_id",
        "expected",
        "counted",
        (F.col("counted") - F.col("expected")).alias("difference"),
        "last_log_id",
    )
