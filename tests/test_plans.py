"""Plan shape: built-in expressions only, no cartesian products, filters reaching the scan."""

import contextlib
import io
import os

import pytest

from huarache import jobs

READ_ONLY_JOBS = [
    "above_average_customers", "above_average_customers_all", "supplier_cancellations", "monthly_top_sellers",
    "repeat_customer_rate", "repeat_customer_rate_units", "dead_stock", "multi_branch_customers",
    "churn_risk_customers", "overstock_by_size", "top_sellers_by_attribute", "highest_margin",
    "highest_margin_by_model", "customer_share_by_municipality", "search_stock", "customer_address",
    "product_sales_stats", "branch_monthly_sales", "spend_by_state", "seller_share_of_branch",
    "provider_order_status_counts", "ticket_total_reconciliation", "line_price_check", "current_order_status",
    "restock_on_confirm", "restock_on_receipt", "check_primary_keys", "check_unique_ci_ai",
    "check_foreign_keys", "check_column_domains", "census_age_sex_profile", "census_change",
]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"):
        assert bad not in plan, f"{name} uses {bad}"


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.monthly_top_sellers(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(sale_date,2025-01-01)" in plan
    assert "LessThan(sale_date,2026-01-01)" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.repeat_customer_rate(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    tickets = [s for s in scans if "ticket_id" in s]
    assert tickets and all("total" not in s and "sale_time" not in s for s in tickets)


@pytest.mark.parametrize(
    "name", ["check_primary_keys", "check_unique_ci_ai", "check_foreign_keys", "ticket_total_reconciliation", "census_normalise"]
)
def test_lists_of_any_length_are_not_sorted(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "rangepartitioning" not in plan
