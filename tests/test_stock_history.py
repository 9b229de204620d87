"""Past quantities from the log, and stock that runs out or is sent on."""

import datetime as dt
import random

from builders import db_of, line, model, seller, stock, ticket, variant

from huarache.operators.asof import latest_before
from huarache.plans import replenishment, sales, stock_history
from huarache.sources.tables import RetailTables

JANUARY = dt.datetime(2026, 1, 1)


def test_as_of_join_matches_a_search_of_all_changes(spark):
    draw = random.Random(2)
    moment = lambda: JANUARY + dt.timedelta(hours=12 * draw.randrange(12))
    # Half of the changes belong to one key.
    changes = [(draw.choice([1, 1, 1, 2, 3, None]), moment(), (i, i * 10)) for i in range(60)] + [(1, None, (99, 0))]
    asked = [(draw.choice([1, 2, 3, 4, None]), moment(), i) for i in range(40)] + [(1, None, 99)]
    found = latest_before(
        spark.createDataFrame(asked, "k int, at timestamp_ntz, n int"),
        spark.createDataFrame(changes, "k int, at timestamp_ntz, change struct<id: int, qty: int>"), "k", "at", "change",
    )
    before = lambda k, at: max((c for key, t, c in changes if None not in (k, at, t) and key == k and t < at), default=None)
    assert sorted((r.n, r.change and tuple(r.change)) for r in found.collect()) == sorted((n, before(k, at)) for k, at, n in asked)
    assert found.columns == ["k", "at", "n", "change"]


def test_quantities_of_any_stock_rows_at_any_moment(spark):
    hour = lambda h: JANUARY + dt.timedelta(hours=h)
    log = [
        (1, "inventario_sucursales", 7, hour(10), "Inventario actualizado. Cantidad cambió de4 a 10 en sucursal 1", "x"),
        (3, "inventario_sucursales", 7, hour(20), "Cantidad cambió de9 a 0", "x"),
        (2, "inventario_sucursales", 7, hour(20), "Cantidad cambió de10 a 9", "x"),
        (4, "inventario_sucursales", 7, hour(30), "sin 1 cambio", "x"),
        (5, "inventario_sucursales", 99, hour(1), "de1 a 2", "x"),
    ]
    db = db_of(spark, stock_levels=[stock(7, 1, 4), stock(8, 2, 0)], stock_log=[*log, log[0]])
    asked = spark.createDataFrame([(7, hour(10), "a"), (7, hour(11), "b"), (7, hour(90), "c"), (8, hour(5), "d"), (99, hour(5), "e")], "stock_id long, at timestamp_ntz, note string")
    found = {r.note: (r.qty, r.last_log_id) for r in stock_history.quantities_at(db, asked).collect()}
    assert found == {"a": (4, None), "b": (10, 1), "c": (0, 3), "d": (0, None)}
    days = {r.day.day: (r.units, r["empty"]) for r in stock_history.stock_as_of(db, dt.date(2026, 1, 1), dt.date(2026, 1, 3)).collect()}
    assert days == {1: (0, 2), 2: (0, 2), 3: (0, 2)}


def shop(spark, sold, qty):
    """One branch with two SKUs of a model; ``sold`` are (day, sku, units)."""
    return db_of(
        spark,
        sellers=[seller(1)],
        models=[model(1, "M", variants=[variant(10), variant(11)])],
        stock_levels=[stock(1, 10, qty), stock(2, 11, qty)],
        tickets=[ticket(i, 1, 5, day) for i, (day, _, _) in enumerate(sold)],
        ticket_lines=[line(i, sku, units) for i, (_, sku, units) in enumerate(sold)],
    )


def test_stock_of_one_year_of_sales_lasts_one_year(spark):
    db = shop(spark, [(dt.date(2024, 5, 1), 10, 1), (dt.date(2025, 3, 9), 10, 3), (dt.date(2025, 12, 9), 10, 4)], 7)
    found = {r.stock_id: (r.basis, r.runs_out) for r in replenishment.restock_forecast(db).collect()}
    # Seven pairs at seven a year; the other SKU never sold and takes half of the first one's sales.
    assert found == {1: ("sku", dt.date(2026, 12, 31)), 2: ("model", dt.date(2027, 12, 31))}
    assert {r.runs_out for r in replenishment.restock_forecast(shop(spark, [], 7)).collect()} == {None}
    assert {r.runs_out for r in replenishment.restock_forecast(shop(spark, [], 0)).collect()} == {dt.date(2026, 1, 1)}


def test_seasonal_forecast_beats_the_plain_mean(spark, data_root):
    """Units of every month of 2025, foretold from 2024."""
    sold = replenishment._monthly_sales(RetailTables(spark, f"{data_root}/sf0.01"), dt.date(2026, 1, 1))
    before = sold.where("month < date '2025-01-01'")
    season = replenishment.seasonal_rates(before, dt.date(2024, 1, 1))
    actual = {r.month.month: r.units for r in sold.where("month >= date '2025-01-01'").groupBy("month").sum("units").toDF("month", "units").collect()}
    share = lambda values: {m: v / sum(values.values()) for m, v in values.items()}
    error = lambda forecast: sum(abs(share(forecast)[m] - share(actual)[m]) for m in actual)
    assert error(season) < error(dict.fromkeys(range(1, 13), 1))


def test_transfers_carry_out_every_move(spark, data_root):
    db = RetailTables(spark, f"{data_root}/odd")
    moved = {}
    for r in replenishment.stock_transfers(db).collect():
        assert r.units > 0
        moved[r.sku_id, r.from_branch] = moved.get((r.sku_id, r.from_branch), 0) - r.units
        moved[r.sku_id, r.to_branch] = moved.get((r.sku_id, r.to_branch), 0) + r.units
    assert moved == {(r.sku_id, r.branch_id): r.move for r in sales.rebalance_stock(db).collect()}
