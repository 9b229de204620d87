"""Summaries and report variants on one hand-made shop, with expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import branch, census_row, db_of, event, item, line, model, municipality, order, provider, seller, shopper, stock, ticket, variant

from huarache.plans import census, lookups, orders, reports, summaries
from huarache.sources.snapshot import SnapshotStore

JUNE, DECEMBER = dt.date(2025, 6, 1), dt.date(2025, 12, 1)
OCTOBER = dt.date(2025, 10, 1)


@pytest.fixture(scope="module")
def shop(spark):
    first = ticket(1, 1, 200, dt.date(2025, 6, 1), 1)
    return db_of(
        spark,
        municipalities=[municipality(m) for m in ("09002", "09010", "19001")],
        branches=[branch(1, "Uno", "09010"), branch(2, "Dos", "19001")],
        sellers=[seller(1, 1), seller(2, 2), seller(3, 1)],
        providers=[provider(1)],
        models=[
            model(1, "Botín", "100.00", [variant(11), variant(12, 2, "8.0", 2, "Rojo")]),
            model(2, "Tenis", "50.00", [variant(21)]),
        ],
        stock_levels=[stock(1, 11, 0), stock(2, 12, 30), stock(3, 21, 35, 2), stock(4, 99, 40, 2)],
        shoppers=[shopper(1), shopper(2), shopper(3, mun_code="09010"), shopper(4, mun_code="19001"), shopper(5, addr=None)],
        # The second ticket has no total, the fourth an unknown shopper and seller and no lines.
        tickets=[first, first, ticket(2, 2, None, dt.date(2025, 6, 20), 3), ticket(3, 4, 50, dt.date(2025, 12, 15), 2), ticket(4, 9, 10, dt.date(2025, 6, 5), 8)],
        ticket_lines=[line(1, 11, 2, "200"), line(1, 11, 2, "200"), line(2, 12, 1, "90"), line(3, 21, 1, "50"), line(77, 99, 1, "5")],
        purchase_orders=[
            order(1, "Pendiente", [item(2, 5, "40"), item(3, 10, "20")]),
            order(2, " recibido", [item(1, 5, "60"), item(98, 0, "1")]),
            order(3, None, [], provider_id=2),
        ],
        po_status_feed=[event(2, 1, "Recibido", dt.datetime(2025, 10, 11, 8)), event(2, 2, "Recibido", dt.datetime(2025, 10, 20))],
    )


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


EXPECTED = {
    summaries.branch_monthly_sales: [(1, "Uno", JUNE, 2, 200, 3, 2), (2, "Dos", DECEMBER, 1, 50, 1, 1)],
    summaries.basket_size_by_branch: [(1, JUNE, 2, 1.0, 1.5, 200.0), (2, DECEMBER, 1, 1.0, 1.0, 50.0)],
    summaries.spend_by_state: [("09", "Estado 09", 2, 2, 200), ("19", "Estado 19", 1, 1, 50)],
    summaries.seller_share_of_branch: [(2025, 1, 1, 200, 1.0, 1), (2025, 2, 2, 50, 1.0, 1), (2025, 3, 1, 0, 0.0, 2)],
    summaries.stock_by_branch_and_model: [(1, 1, "Uno", "Botín", 2, 30, 1), (2, 2, "Dos", "Tenis", 1, 35, 0)],
    summaries.provider_order_status_counts: [
        (1, "Pendiente", "Proveedor 1", 1, 2, 15, 400),
        (1, "Recibido", "Proveedor 1", 1, 2, 5, 300),
        (2, "Pendiente", None, 1, 0, 0, 0),
    ],
    summaries.ticket_total_reconciliation: [(2, None, 90, None), (4, 10, 0, 10)],
    summaries.line_price_check: [(2, 12, 1, 90, 100), (77, 99, 1, 5, None)],
    summaries.provider_lead_times: [(1, "Proveedor 1", 1, 10.0, 10, 10)],
    summaries.stock_cover_by_branch: [(1, 1, "Uno", "Botín", 30, 0, None), (2, 2, "Dos", "Tenis", 35, 1, 3150.0)],
    summaries.shopper_spend_summary: [
        (1, 1, 200, dt.date(2025, 6, 1), dt.date(2025, 6, 1), 214, 1),
        (2, 1, 0, dt.date(2025, 6, 20), dt.date(2025, 6, 20), 195, 3),
        (3, 0, 0, None, None, None, 3),
        (4, 1, 50, dt.date(2025, 12, 15), dt.date(2025, 12, 15), 17, 2),
        (5, 0, 0, None, None, None, 3),
    ],
    lookups.order_stock_status: [(OCTOBER, 1, 2, 5, " recibido", 0), (OCTOBER, 2, 1, 5, "Pendiente", 30), (OCTOBER, 3, 1, 10, "Pendiente", 35)],
    reports.dead_stock_min_quantity: [("Botín", [(Decimal("8.0"), "Rojo")], 30)],
    reports.highest_margin_by_model: [(1, "Botín", 50.0, 100, 100.0, 60.0), (2, "Tenis", 20.0, 50, 150.0, 20.0)],
    reports.lowest_margin_by_model: [(1, "Botín", 50.0, 100, 100.0, 60.0), (2, "Tenis", 20.0, 50, 150.0, 20.0)],
    reports.customer_share_without_branches: [("09002", "Mun 09002", 2, "1.00%"), ("19001", "Mun 19001", 1, "0.50%")],
    reports.customer_share_excluding_branch_municipalities: [("09002", "Mun 09002", 2, 100)],
}


@pytest.mark.parametrize("plan", EXPECTED, ids=lambda p: p.__name__)
def test_hand_made_shop(shop, plan):
    assert rows(plan(shop)) == EXPECTED[plan]


def test_margin_order(shop):
    assert [r.model_id for r in reports.highest_margin_by_model(shop).collect()] == [2, 1]
    assert [r.model_id for r in reports.lowest_margin_by_model(shop).collect()] == [1, 2]


def test_buyer_cohorts(spark):
    dates = {1: ["2025-01-31", "2025-02-01", "2025-02-20", "2026-01-01"], 2: ["2025-01-05"], 3: ["2025-02-02"]}
    tickets = [ticket(10 * i + j, i, 5, dt.date.fromisoformat(d)) for i, days in dates.items() for j, d in enumerate(days)]
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    found = rows(summaries.buyer_cohorts(db_of(spark, tickets=[*tickets, tickets[0]])).select("cohort", "months_later", "buyers", "cohort_size", "share"))
    assert found == [(january, 0, 2, 2, 1.0), (january, 1, 1, 2, 0.5), (january, 12, 1, 2, 0.5), (february, 0, 1, 1, 1.0)]


def test_stock_audit_reconciliation(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    # Made-up log lines in the shop system's wording.
    change = lambda log_id, stock_id, day, text: (log_id, "inventario_sucursales", stock_id, at(day), f"Inventario actualizado. Cantidad cambió de{text} en sucursal 1", "x")
    db = db_of(
        spark,
        stock_levels=[stock(1, 11, 4), stock(2, 12, 9)],
        stock_log=[change(2, 1, 5, "10 a 7"), change(1, 1, 3, "4 a 10"), change(1, 1, 3, "4 a 10"), change(3, 1, 20, "7 a 1")],
        stock_snapshots=[(1, at(4), 1, 10), (2, at(10), 1, 8), (3, at(10), 2, 9), (4, at(3), 1, 5), (5, at(10), 77, 1)],
    )
    assert rows(summaries.stock_audit_reconciliation(db)) == [(2, 1, at(10), 1, 7, 8, 1, 2), (4, 1, at(3), 1, 4, 5, 1, None)]


def test_order_cycle_times(spark):
    at = lambda day, hour=0: dt.datetime(2025, 10, day, hour)
    db = db_of(
        spark,
        purchase_orders=[order(1, "Pendiente"), order(2, "Recibido"), order(3, None)],
        po_status_feed=[
            event(1, 1, "Confirmado", at(3)), event(1, 2, "pendiente", at(4)), event(1, 3, "Confirmado", at(6, 12)),
            event(1, 4, "En camino", at(7, 12)), event(1, 5, "Recibido", at(9, 12)), event(1, 6, "Extraviado", at(20)),
            event(2, 7, "Recibido", at(9)), event(9, 8, "Confirmado", at(9)),
        ],
    )
    assert rows(orders.order_cycle_times(db)) == [(1, 4.5, 2.0, 2.0, 1), (2, None, None, None, 0)]


def test_an_order_of_unknown_status_returns_to_pending(spark):
    db = db_of(spark, purchase_orders=[order(1, "Devuelto")], po_status_feed=[event(1, 1, "Pendiente")])
    assert [r["returns"] for r in orders.order_cycle_times(db).collect()] == [1]


def test_census_indicators(spark):
    ages = [(0, 10), (20, 10), (25, 40), (26, 40), (70, 0)]
    sheet = [census_row(1, "09002", 2020, "Edad,Hombres", age, n // 2, n // 2) for age, n in ages]
    empty = [census_row(2, "09010", 2010, "0,H", 1, None, None)]
    found = {r.mun_code: tuple(r)[2:] for r in census.census_indicators(db_of(spark, population_counts=[*sheet, sheet[0], *empty])).collect()}
    assert found["09002"] == (100, 25, pytest.approx(100 * 10 / 90), 250.0)
    assert found["09010"] == (0, None, None, None)


def test_only_chosen_orders_are_confirmed(spark, tmp_path):
    db = db_of(
        spark,
        stock_levels=[stock(651, 1, 0), stock(652, 2, 9, 2)],
        purchase_orders=[order(10, "Pendiente", [item(651, 6), item(652, 1)]), order(11, None, [item(652, 2)]), order(12, "Recibido", [item(651, 3)])],
    )
    store = SnapshotStore(spark, str(tmp_path / "store"))
    assert rows(orders.confirm_chosen_orders(db, store)) == [(10, 651, OCTOBER, 6, 0, 6), (10, 652, OCTOBER, 1, 9, 10)]
    assert {r.po_id: r.status for r in store.snapshot("purchase_orders").collect()} == {10: "Confirmado", 11: None, 12: "Recibido"}
    assert store.log(orders.AUDIT_TABLE, orders.AUDIT_SCHEMA).count() == 2
    named = spark.createDataFrame([(11,), (12,)], "po_id long")
    assert {r.po_id for r in orders.update_order_status(db, po_ids=named).where("changed").collect()} == {11}


def test_confirming_one_order_adds_its_units_and_one_log_row(spark, tmp_path):
    db = db_of(spark, stock_levels=[stock(651, 1, 4)], purchase_orders=[order(10, "Pendiente", [item(651, 6)]), order(11, "Pendiente", [item(651, 1)])])
    store = SnapshotStore(spark, str(tmp_path / "store"))
    found = orders.confirm_orders(db, store, po_ids=spark.createDataFrame([(10,)], "po_id long")).first()
    assert (found.qty_before, found.qty_after) == (4, 10)
    (logged,) = store.log(orders.AUDIT_TABLE, orders.AUDIT_SCHEMA).collect()
    assert logged.message.endswith("de4 a 10 en sucursal 1")


def test_audit_rows_are_appended(spark, tmp_path):
    db = db_of(spark, stock_levels=[stock(1, 1, 4)], purchase_orders=[order(1, "Pendiente", [item(1, 3)])], po_status_feed=[event(1, 1, "Confirmado")])
    store = SnapshotStore(spark, str(tmp_path / "store"))
    first = rows(orders.append_audit_log(db, store))
    second = rows(orders.append_audit_log(db, store))
    assert [r[0] for r in first + second] == [1, 2]
    assert rows(store.log(orders.AUDIT_TABLE, orders.AUDIT_SCHEMA)) == first + second
