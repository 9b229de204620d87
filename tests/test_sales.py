"""The flat sales table by month, stock that follows sales, and models sold together."""

import datetime as dt

import pytest
from builders import D, branch, db_of, line, model, municipality, seller, shopper, stock, ticket, variant

from huarache.plans import sales
from huarache.sources.snapshot import SnapshotStore

JUNE, JULY = dt.date(2025, 6, 1), dt.date(2025, 7, 1)
MODELS = [model(i, f"M{i}", variants=[variant(10 * i), variant(10 * i + 1)], brand_id=7) for i in (1, 2, 3)]


def sales_db(spark, price="100.00"):
    return db_of(
        spark,
        municipalities=[municipality("09002")],
        sellers=[seller(1, branch_id=4)],
        shoppers=[shopper(1), shopper(2, addr=None)],
        models=MODELS,
        tickets=[ticket(1, 1, 5, JUNE), ticket(1, 1, 5, JUNE), ticket(2, 2, 5, JULY, seller_id=99), ticket(3, 77, 5, JULY)],
        ticket_lines=[line(1, 10, 1, price), line(1, 10, 1, price), line(2, 20, -1, price), line(3, 30, 1, price), line(3, 99, 1), line(9, 10, 1)],
    )


def test_sales_table_keeps_every_line_once_or_says_why_not(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    facts = {r.ticket_id: r for r in sales.build_sales_facts(sales_db(spark), store).collect()}
    assert {i: (r.sku_id, r.qty, r.branch_id, r.state_code, r.brand_id, r.model_id) for i, r in facts.items()} == {
        1: (10, 1, 4, "09", 7, 1),
        2: (20, -1, None, None, 7, 2),
        3: (30, 1, 4, None, 7, 3),
    }
    rejected = {(r.ticket_id, r.sku_id, r.reason) for r in store.snapshot(sales.REJECTED_TABLE).collect()}
    assert rejected == {(3, 99, "unknown SKU"), (9, 10, "unknown ticket")}


def test_one_month_is_replaced_alone(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    sales.build_sales_facts(sales_db(spark), store)
    sales.build_sales_facts(sales_db(spark, price="7.00"), store, month="2025-07")
    prices = lambda month: {r.subtotal for r in sales.sales_of_month(store, month).collect()}
    assert prices("2025-06") == {D("100.00")} and prices("2025-07") == {D("7.00")}
    assert sales.sales_of_month(store, "2025-07").columns == list(sales.FACTS)
    assert sales.sales_of_month(store, "2024-01") is None


def test_stock_follows_sales(spark):
    day = dt.date(2025, 12, 31)
    db = db_of(
        spark,
        branches=[branch(b) for b in (1, 2, 3)],
        sellers=[seller(b, b) for b in (1, 2, 3)],
        stock_levels=[stock(1, 10, 10, 1), stock(2, 10, 0, 2), stock(3, 10, 0, 3), stock(4, 20, 5, 1), stock(5, 30, 4, 1), stock(6, 30, 0, 2)],
        tickets=[ticket(b, 1, 5, day, b) for b in (1, 2, 3)] + [ticket(4, 1, 5, dt.date(2026, 1, 1), 2), ticket(5, 1, 5, dt.date(2025, 10, 2), 2)],
        ticket_lines=[line(1, 10, 1), line(2, 10, 1), line(3, 10, 1), line(1, 30, -2), line(4, 30, 9), line(5, 30, 9)],
    )
    found = {r.stock_id: (r.sold, r.target, r.move) for r in sales.rebalance_stock(db).collect()}
    # Ten pairs over three equal sellers: 4, 3, 3, the odd one to the lowest branch.
    # SKU 30 sold nine 91 days ago and nine today, both outside the window.
    assert found == {1: (1, 4, -6), 2: (1, 3, 3), 3: (1, 3, 3)}


def test_models_bought_together(spark):
    db = db_of(
        spark,
        models=MODELS,
        tickets=[ticket(i, 1, 5) for i in (1, 2, 3, 4)] + [ticket(1, 1, 5)],
        ticket_lines=[
            *(line(1, 10, 1), line(1, 11, 2), line(1, 20, 1), line(1, 20, 1)),
            *(line(2, 10, 1), line(2, 20, 1), line(2, 30, 1)),
            *(line(3, 10, 1), line(3, 20, 0), line(4, 99, 1), line(8, 10, 1), line(8, 30, 1)),
        ],
    )
    found = {(r.model_a, r.model_b): (r.tickets, r.tickets_a, r.tickets_b, r.lift) for r in sales.models_bought_together(db).collect()}
    assert found == {
        (1, 2): (2, 3, 2, pytest.approx(1.0)),
        (1, 3): (1, 3, 1, pytest.approx(1.0)),
        (2, 3): (1, 2, 1, pytest.approx(1.5)),
    }


def test_empty_tables(spark, tmp_path):
    db = db_of(spark)
    assert sales.build_sales_facts(db, SnapshotStore(spark, str(tmp_path))).count() == 0
    assert sales.rebalance_stock(db).count() == 0
    assert sales.models_bought_together(db).count() == 0
