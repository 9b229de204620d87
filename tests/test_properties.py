"""Property tests: generated inputs against exact or row-by-row references."""

import datetime as dt
import os
import uuid
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import simulate
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from huarache import jobs
from huarache.functions.numeric import round_half_away
from huarache.schema import SCHEMAS

SLOW = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

pairs = st.lists(
    st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(lambda d: d != 0)), min_size=1, max_size=60
)


@SLOW
@given(pairs, st.sampled_from([0, 2, 4]))
def test_rounding_matches_decimal_half_up(spark, rows, scale):
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.r for r in df.select(round_half_away("n", "d", scale, precision=30).alias("r")).collect()]
    quantum = Decimal(1).scaleb(-scale)
    expected = [(Decimal(n) / Decimal(d)).quantize(quantum, rounding=ROUND_HALF_UP) for n, d in rows]
    assert got == expected


STATUS_TEXT = st.sampled_from(["Pendiente", "Confirmado", "confirmado ", "En camino", "Recibido", "Cancelado", "Extraviado"])
feed_rows = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 40), STATUS_TEXT), min_size=1, max_size=40)


def _write_tables(folder, feed, orders_statuses):
    os.makedirs(folder)
    base = dt.datetime(2025, 1, 1)
    rows = [
        {"po_id": po, "seq": seq, "status": status, "event_ts": base + dt.timedelta(minutes=seq), "actor": "a"}
        for po, seq, status in feed
    ]
    if rows:
        rows.append(dict(rows[0]))  # a repeated delivery
    pq.write_table(pa.Table.from_pylist(rows, schema=_arrow(SCHEMAS["po_status_feed"])), f"{folder}/po_status_feed.parquet")
    orders = [
        {"po_id": po, "provider_id": 1, "order_date": dt.date(2025, 1, 1), "status": status,
         "lines": [{"stock_id": po, "qty": po, "unit_cost": Decimal("1.00")}, {"stock_id": 99, "qty": 1, "unit_cost": Decimal("1.00")}]}
        for po, status in orders_statuses.items()
    ]
    pq.write_table(pa.Table.from_pylist(orders, schema=_arrow(SCHEMAS["purchase_orders"])), f"{folder}/purchase_orders.parquet")
    stock = [{"stock_id": s, "branch_id": 1, "sku_id": s, "qty": 10} for s in range(1, 7)]
    pq.write_table(pa.Table.from_pylist(stock, schema=_arrow(SCHEMAS["stock_levels"])), f"{folder}/stock_levels.parquet")


def _arrow(schema):
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


@SLOW
@given(feed_rows, st.dictionaries(st.integers(1, 5), st.sampled_from([None, "Pendiente", " pendiente", "Recibido"]), min_size=1))
def test_feed_rules_match_simulation(spark, tmp_path, feed, order_statuses):
    folder = str(tmp_path / uuid.uuid4().hex)
    _write_tables(folder, feed, order_statuses)
    rows, orders, stock = simulate.load(folder)
    expected = {(i, r["po_id"], r["seq"], r["status"], why) for i, r, why in simulate.classify(rows, orders) if why}
    assert {tuple(r) for r in jobs.status_feed_quarantine(spark, folder).collect()} == expected
    changed = {r.stock_id: (r.qty_before, r.qty_after, r.updates) for r in jobs.restock_stream(spark, folder).collect()}
    assert changed == simulate.restock(rows, orders, stock)
