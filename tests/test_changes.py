"""Order confirmations, stock deltas and the audit log on hand-made rows."""

import datetime as dt

from builders import db_of, event, item, order, stock
from pyspark.sql import functions as F

from huarache.plans import orders
from huarache.sources.snapshot import SnapshotStore


def _two_confirmations(spark):
    return db_of(
        spark,
        stock_levels=[stock(651, 1, 4, branch_id=1), stock(652, 2, 9, branch_id=2)],
        purchase_orders=[
            order(10, "Pendiente", [item(651, 6)]),
            order(11, None, [item(651, 2), item(999, 5)]),
            order(12, "Recibido", [item(652, 3)]),
        ],
        po_status_feed=[event(10, 1, "Confirmado"), event(11, 2, " confirmado "), event(12, 3, "Confirmado")],
    )


def test_restock_and_audit_follow_each_confirmation(spark):
    db = _two_confirmations(spark)
    rows = [(r.stock_id, r.qty_before, r.qty_after) for r in orders.restock_on_confirm(db).collect()]
    assert rows == [(651, 4, 12)]
    log = orders.stock_audit_log(db).orderBy("log_id").collect()
    assert [r.message for r in log] == [
        "Inventario actualizado. Cantidad cambió de4 a 10 en sucursal 1",
        "Inventario actualizado. Cantidad cambió de10 a 12 en sucursal 1",
    ]
    assert [r.log_id for r in log] == [1, 2]
    assert log[0].table_name == "inventario_sucursales" and log[0].record_id == 651


def test_confirm_twice_adds_twice_and_receipt_adds_nothing(spark):
    db = db_of(
        spark,
        stock_levels=[stock(1, 1, 4), stock(2, 2, 4)],
        purchase_orders=[order(1, "Pendiente", [item(1, 3)]), order(2, "Pendiente", [item(2, 5)])],
        po_status_feed=[
            event(1, 1, "Confirmado"), event(1, 2, "Pendiente"), event(1, 3, "Confirmado"),
            event(2, 4, "Recibido"), event(9, 5, "Confirmado"), event(1, 6, "Extraviado"),
        ],
    )
    assert [(r.stock_id, r.qty_after) for r in orders.restock_on_confirm(db).collect()] == [(1, 10)]
    receipt = [(r.stock_id, r.qty_after, r.orders) for r in orders.restock_on_receipt(db).collect()]
    assert receipt == [(2, 9, 1)]
    current = {r.po_id: (r.current_status, r.changes) for r in orders.current_order_status(db).collect()}
    assert current == {1: ("Confirmado", 3), 2: ("Recibido", 1)}


def test_apply_stock_deltas_law(spark):
    db = _two_confirmations(spark)
    after = {r.stock_id: r.qty for r in orders.apply_stock_deltas(db).collect()}
    assert after == {651: 12, 652: 9}


def test_update_status_and_defaults(spark):
    db = db_of(spark, purchase_orders=[order(1, None), order(2, " pendiente"), order(3, "Cancelado", [item(1, 1)])])
    images = {r.po_id: (r.status_before, r.status_after, r.changed) for r in orders.update_order_status(db).collect()}
    assert images == {1: (None, "Confirmado", True), 2: (" pendiente", "Confirmado", True), 3: ("Cancelado", "Cancelado", False)}
    filled = {r.po_id: (r.status, r.items) for r in orders.apply_defaults(db).collect()}
    assert filled == {1: ("Pendiente", 0), 2: (" pendiente", 0), 3: ("Cancelado", 1)}


def test_confirm_orders_publishes_one_version(spark, tmp_path):
    db = _two_confirmations(spark)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    out = orders.confirm_orders(db, store, dt.datetime(2026, 1, 1), "batch").collect()
    assert [(r.stock_id, r.qty_before, r.qty_after, r.orders) for r in out] == [(651, 4, 12, 2)]
    assert len(store.versions()) == 1
    statuses = {r.po_id: r.status for r in store.snapshot("purchase_orders").collect()}
    assert statuses == {10: "Confirmado", 11: "Confirmado", 12: "Recibido"}
    log = store.log(orders.AUDIT_TABLE, orders.AUDIT_SCHEMA).orderBy("log_id").collect()
    assert [(r.log_id, r.actor) for r in log] == [(1, "batch"), (2, "batch")]
    # A second run continues the log ids after the high-water mark.
    db2 = db.with_table("stock_levels", store.snapshot("stock_levels")).with_table(
        "purchase_orders", spark.createDataFrame([order(20, "Pendiente", [item(651, 1)])], db.raw("purchase_orders").schema)
    )
    orders.confirm_orders(db2, store, dt.datetime(2026, 1, 2), "batch")
    log = store.log(orders.AUDIT_TABLE, orders.AUDIT_SCHEMA).orderBy("log_id").collect()
    assert [r.log_id for r in log] == [1, 2, 3]
    assert log[-1].message.endswith("de12 a 13 en sucursal 1")
    assert store.snapshot("stock_levels").filter(F.col("stock_id") == 651).first().qty == 13
