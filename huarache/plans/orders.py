"""Purchase-order status changes and the stock updates they cause.

The store ran these as two row triggers: confirming an order added its
items to stock, and every stock update wrote an audit row.  Here they are
set-based jobs over a change table.  Status events are ordered per order
(a window partitioned by ``po_id``), the stock effect of each event is a
join with the order's items summed per stock row, and the old and new
quantity of every update come from a running sum partitioned by
``stock_id``.  Audit ids are numbered with a range-partitioned numbering
instead of a global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.functions.status import canonical_status, is_known_status, is_pending
from huarache.operators.ordering import consecutive_ids
from huarache.operators.rows import with_row_number
from huarache.schema import AUDIT_MESSAGE_PARTS, CONFIRMED, IN_TRANSIT, PENDING, RECEIVED, STOCK_TABLE_LABEL
from huarache.sources.snapshot import SnapshotStore, new_version
from huarache.sources.tables import RetailTables

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("actor", T.StringType()),
    ]
)
AUDIT_TABLE = "stock_audit"

DEFAULT_EVENT_TS = dt.datetime(2026, 1, 1, 0, 0, 0)


def audit_message(old: Column, new: Column, branch: Column) -> Column:
    """The audit text of one stock update, spelled as the store's trigger writes it."""
    lead, middle, tail = AUDIT_MESSAGE_PARTS
    return F.concat(
        F.lit(lead), old.cast("string"), F.lit(middle), new.cast("string"), F.lit(tail), branch.cast("string")
    )


def order_snapshot_status(db: RetailTables) -> DataFrame:
    """po_id and its snapshot status in canonical spelling (missing means Pendiente)."""
    return db.purchase_orders.select("po_id", canonical_status("status").alias("snapshot_status"))


def valid_feed(db: RetailTables) -> DataFrame:
    """Feed events of known orders with a known status, status in canonical spelling."""
    feed = db.po_status_feed.filter(is_known_status("status")).select(
        "po_id", "seq", canonical_status("status", missing_as_pending=False).alias("status"), "event_ts", "actor"
    )
    return feed.join(order_snapshot_status(db), "po_id")


def order_transitions(events: DataFrame) -> DataFrame:
    """Add ``prev_status``: the order's status before each event, in seq order.

    ``events`` holds po_id, seq, status and snapshot_status; the first event
    of an order starts from the snapshot status.
    """
    w = Window.partitionBy("po_id").orderBy("seq")
    return events.withColumn("prev_status", F.coalesce(F.lag("status").over(w), F.col("snapshot_status")))


def current_order_status(db: RetailTables) -> DataFrame:
    """Every distinct order's status after applying the valid feed events in seq order."""
    last = valid_feed(db).groupBy("po_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.max_by("status", "seq").alias("_last_status"),
        F.max_by("event_ts", "seq").alias("last_event_ts"),
    )
    return order_snapshot_status(db).join(last, "po_id", "left").select(
        "po_id",
        "snapshot_status",
        F.coalesce("_last_status", "snapshot_status").alias("current_status"),
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        "last_event_ts",
    )


# ----------------------------------------------------------------------- feed checks

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("po_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

_FEED_COLUMNS = ("po_id", "seq", "status", "event_ts", "actor")


def classify_feed(
    rows: DataFrame,
    order_ids: DataFrame,
    seen: DataFrame | None = None,
    last_seq: DataFrame | None = None,
    position: str = "row_no",
) -> DataFrame:
    """Give each feed row its first rejection reason, or none when accepted.

    Reasons, first first: ``repeat`` (identical to an earlier row, in this
    input or in ``seen``), ``unknown_order`` (po_id not in ``order_ids``),
    ``unknown_status`` and ``late`` (seq not above the highest seq of an
    earlier accepted row of the same order, ``last_seq`` holding the
    highest accepted seq of earlier inputs).  Rows are taken in
    ``position`` order.

    A late row never raises an order's highest accepted seq, so that highest
    seq equals the running maximum over all earlier *valid* rows; a window
    partitioned by order therefore decides lateness in one pass.
    """
    identity = list(_FEED_COLUMNS)
    # Partitioned once by order: the copy window (keyed by the whole row,
    # which includes po_id), the order joins and the lateness window all
    # reuse this partitioning.
    first_copy = Window.partitionBy(*identity).orderBy(position)
    out = rows.repartition("po_id").withColumn("_copy", F.row_number().over(first_copy))
    if seen is not None:
        out = out.join(seen.select(*identity).distinct().withColumn("_seen", F.lit(True)), identity, "left")
    else:
        out = out.withColumn("_seen", F.lit(None).cast("boolean"))
    out = out.join(order_ids.select("po_id").distinct().withColumn("_order", F.lit(True)), "po_id", "left")
    if last_seq is not None:
        out = out.join(last_seq.select("po_id", F.col("last_seq").alias("_prior")), "po_id", "left")
    else:
        out = out.withColumn("_prior", F.lit(None).cast("bigint"))
    repeat = (F.col("_copy") > 1) | F.col("_seen").isNotNull()
    unknown_order = F.col("_order").isNull()
    unknown_status = ~is_known_status("status")
    out = out.withColumn(
        "_early_reason",
        F.when(repeat, "repeat").when(unknown_order, "unknown_order").when(unknown_status, "unknown_status"),
    )
    valid_before = Window.partitionBy("po_id").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    valid_seq = F.when(F.col("_early_reason").isNull(), F.col("seq"))
    highest = F.greatest(F.max(valid_seq).over(valid_before), F.col("_prior"))
    late = F.col("_early_reason").isNull() & highest.isNotNull() & (F.col("seq") <= highest)
    return out.withColumn("reason", F.coalesce(F.col("_early_reason"), F.when(late, F.lit("late")))).drop(
        "_copy", "_seen", "_order", "_prior", "_early_reason"
    )


def status_feed_quarantine(db: RetailTables) -> DataFrame:
    """Feed rows a consumer must reject, with the first reason that applies."""
    rows = with_row_number(db.raw("po_status_feed"))
    classified = classify_feed(rows, db.purchase_orders)
    return classified.filter(F.col("reason").isNotNull()).select(
        "row_no", "po_id", "seq", "status", "reason"
    )


# ----------------------------------------------------------------------- stock effects


def _items_per_stock_row(db: RetailTables) -> DataFrame:
    """po_id, stock_id and the units an order's items add to that stock row."""
    return db.order_items.groupBy("po_id", "stock_id").agg(F.sum("qty").alias("added"))


def stock_updates(db: RetailTables, events: DataFrame, order_col: str = "seq") -> DataFrame:
    """One row per (event, known stock row): the units added and the quantity before and after.

    ``events`` holds po_id, ``order_col`` and any event columns to keep.
    ``old`` and ``new`` follow the updates of each stock row in
    ``order_col`` order, starting from its stock_levels quantity.
    """
    stock = db.stock_levels.select("stock_id", "branch_id", F.col("qty").alias("qty_before"))
    updates = events.join(_items_per_stock_row(db), "po_id").join(stock, "stock_id")
    running = Window.partitionBy("stock_id").orderBy(order_col, "po_id").rowsBetween(Window.unboundedPreceding, 0)
    new = F.col("qty_before").cast("bigint") + F.sum("added").over(running)
    return updates.withColumn("new", new).withColumn("old", F.col("new") - F.col("added"))


def _confirmations(db: RetailTables) -> DataFrame:
    transitions = order_transitions(valid_feed(db))
    return transitions.filter((F.col("prev_status") == PENDING) & (F.col("status") == CONFIRMED))


def _changed_stock(updates: DataFrame, count_name: str) -> DataFrame:
    per = updates.groupBy("stock_id").agg(
        F.max("qty_before").alias("qty_before"),
        F.sum("added").alias("_added"),
        F.count(F.lit(1)).alias(count_name),
    )
    return per.select(
        "stock_id",
        F.col("qty_before").cast("int").alias("qty_before"),
        (F.col("qty_before").cast("bigint") + F.col("_added")).alias("qty_after"),
        F.col(count_name).cast("bigint").alias(count_name),
    ).filter(F.col("qty_after") != F.col("qty_before"))


def restock_on_confirm(db: RetailTables) -> DataFrame:
    """Stock rows changed by feed confirmations (Pendiente to Confirmado), as the order trigger does."""
    updates = stock_updates(db, _confirmations(db).select("po_id", "seq"))
    return _changed_stock(updates, "_updates").drop("_updates")


def audit_rows(
    updates: DataFrame, start: int, order_cols: tuple[str, ...], sample: DataFrame | None = None
) -> DataFrame:
    """Audit log rows for stock updates, numbered from ``start`` in ``order_cols`` order.

    ``sample`` may hold the first order column more cheaply than ``updates``
    (see ``consecutive_ids``).
    """
    numbered = consecutive_ids(updates, list(order_cols), "log_id", start=start, sample=sample)
    return numbered.select(
        F.col("log_id").cast("bigint").alias("log_id"),
        F.lit(STOCK_TABLE_LABEL).alias("table_name"),
        F.col("stock_id").alias("record_id"),
        F.col("event_ts").cast(T.TimestampNTZType()).alias("event_ts"),
        audit_message(F.col("old"), F.col("new"), F.col("branch_id")).alias("message"),
        "actor",
    )


def stock_audit_log(db: RetailTables, start: int = 1) -> DataFrame:
    """One audit row per stock update caused by feed confirmations, in (seq, stock_id) order."""
    updates = stock_updates(db, _confirmations(db).select("po_id", "seq", "event_ts", "actor"))
    sample = db.raw("po_status_feed").select("seq")
    return audit_rows(updates, start, ("seq", "stock_id"), sample)


def append_audit_log(db: RetailTables, store: SnapshotStore) -> DataFrame:
    """Append the audit rows of the feed's confirmations to the audit table and return them.

    Ids go on from the highest one in the table; earlier rows are left as they are.
    """
    start, version = _high_water_mark(store) + 1, new_version()
    path = store.write(AUDIT_TABLE, stock_audit_log(db, start), version)
    store.publish(version, {}, {AUDIT_TABLE: path})
    return store.log(AUDIT_TABLE, AUDIT_SCHEMA).where(F.col("log_id") >= start)


def restock_on_receipt(db: RetailTables) -> DataFrame:
    """Stock added once per order at its first change to Recibido (the trigger's stated intent).

    Orders whose snapshot status is already Recibido add nothing.
    """
    transitions = order_transitions(valid_feed(db))
    receipts = (
        transitions.filter(
            (F.col("status") == RECEIVED)
            & (F.col("prev_status") != RECEIVED)
            & (F.col("snapshot_status") != RECEIVED)
        )
        .groupBy("po_id")
        .agg(F.min("seq").alias("seq"))
    )
    updates = stock_updates(db, receipts)
    return _changed_stock(updates, "orders")


# ----------------------------------------------------------------------- snapshot updates


def apply_defaults(db: RetailTables) -> DataFrame:
    """Fill an omitted order status with the declared default, Pendiente."""
    return db.purchase_orders.select(
        "po_id",
        "provider_id",
        "order_date",
        F.coalesce(F.col("status"), F.lit(PENDING)).alias("status"),
        F.size("lines").cast("int").alias("items"),
    )


def _to_confirm(orders: DataFrame, po_ids: DataFrame | None) -> DataFrame:
    """``orders`` with ``_confirm``: true for pending orders that are named in ``po_ids(po_id)``, if given."""
    if po_ids is None:
        return orders.withColumn("_confirm", is_pending("status"))
    named = po_ids.select("po_id").distinct().withColumn("_named", F.lit(True))
    return orders.join(named, "po_id", "left").withColumn("_confirm", is_pending("status") & F.col("_named").isNotNull()).drop("_named")


def update_order_status(db: RetailTables, store: SnapshotStore | None = None, po_ids: DataFrame | None = None) -> DataFrame:
    """Set pending orders, or those among ``po_ids``, to Confirmado; one row per order with its status before and after.

    With a ``store``, the updated orders are written as a new snapshot and
    the before and after images of the changed rows as a log, published
    together.
    """
    orders = _to_confirm(db.purchase_orders, po_ids)
    pending = F.col("_confirm")
    images = orders.select(
        "po_id",
        F.col("status").alias("status_before"),
        F.when(pending, F.lit(CONFIRMED)).otherwise(F.col("status")).alias("status_after"),
        pending.alias("changed"),
    )
    if store is not None:
        version = new_version()
        updated = orders.withColumn("status", F.when(pending, F.lit(CONFIRMED)).otherwise(F.col("status"))).drop("_confirm")
        orders_path = store.write("purchase_orders", updated, version)
        changes_path = store.write("order_status_changes", images.filter("changed"), version)
        store.publish(version, {"purchase_orders": orders_path}, {"order_status_changes": changes_path})
    return images


def apply_stock_deltas(db: RetailTables) -> DataFrame:
    """The whole stock table after adding the items of pending orders."""
    pending_items = db.order_items.filter(is_pending("status"))
    deltas = pending_items.groupBy("stock_id").agg(F.sum("qty").alias("_delta"))
    return db.stock_levels.join(deltas, "stock_id", "left").select(
        "stock_id",
        "branch_id",
        "sku_id",
        (F.col("qty").cast("bigint") + F.coalesce(F.col("_delta"), F.lit(0))).alias("qty"),
    )


def _high_water_mark(store: SnapshotStore) -> int:
    top = store.log(AUDIT_TABLE, AUDIT_SCHEMA).agg(F.max("log_id")).first()[0]
    return int(top or 0)


def confirm_orders(
    db: RetailTables,
    store: SnapshotStore,
    event_ts: dt.datetime = DEFAULT_EVENT_TS,
    actor: str = "batch",
    po_ids: DataFrame | None = None,
) -> DataFrame:
    """Confirm every pending order, or those among ``po_ids``, add its items to stock and log each update, as one version.

    Writes the orders with pending ones set to Confirmado, the new stock
    snapshot and one audit row per (order, stock row) in po_id order, then
    publishes the three together.  Returns one row per stock row whose
    quantity changed.
    """
    orders = _to_confirm(db.purchase_orders, po_ids)
    pending = F.col("_confirm")
    # From text, so the time-zone-free timestamp does not pass through the session time zone.
    stamp = F.lit(event_ts.isoformat(sep=" ")).cast(T.TimestampNTZType())
    confirmed = orders.filter(pending).select("po_id", stamp.alias("event_ts"), F.lit(actor).alias("actor"))
    updates = stock_updates(db, confirmed, order_col="po_id")
    changed = updates.groupBy("stock_id").agg(
        F.sum("added").alias("_added"), F.count(F.lit(1)).alias("orders")
    )
    new_stock = db.stock_levels.join(changed, "stock_id", "left").select(
        "stock_id",
        "branch_id",
        "sku_id",
        (F.col("qty") + F.coalesce(F.col("_added"), F.lit(0))).cast("int").alias("qty"),
    )
    new_orders = orders.withColumn("status", F.when(pending, F.lit(CONFIRMED)).otherwise(F.col("status"))).drop("_confirm")
    new_orders = new_orders.select(db.purchase_orders.columns)
    log = audit_rows(updates, _high_water_mark(store) + 1, ("po_id", "stock_id"), orders.select("po_id"))

    version = new_version()
    paths = {
        "purchase_orders": store.write("purchase_orders", new_orders, version),
        "stock_levels": store.write("stock_levels", new_stock, version),
    }
    log_path = store.write(AUDIT_TABLE, log, version)
    store.publish(version, paths, {AUDIT_TABLE: log_path})

    after = store.snapshot("stock_levels").select("stock_id", F.col("qty").alias("_after"))
    before = db.stock_levels.select("stock_id", "branch_id", "sku_id", F.col("qty").alias("qty_before"))
    touched = changed.select("stock_id", F.col("orders").cast("bigint").alias("orders"))
    return (
        before.join(after, "stock_id")
        .join(touched, "stock_id")
        .filter(F.col("_after") != F.col("qty_before"))
        .select("stock_id", "branch_id", "sku_id", "qty_before", F.col("_after").cast("bigint").alias("qty_after"), "orders")
    )


def confirm_chosen_orders(db: RetailTables, store: SnapshotStore) -> DataFrame:
    """Confirm only the pending orders that refill an empty stock row.

    Returns, for each of them and every stock row it names, what was ordered
    and the stock before and after all of them are confirmed.
    """
    empty = db.stock_levels.where("qty = 0").select("stock_id")
    items = db.order_items.where(is_pending("status"))
    chosen = items.join(empty, "stock_id", "left_semi").select("po_id").distinct()
    confirm_orders(db, store, po_ids=chosen)
    after = store.snapshot("stock_levels").select("stock_id", F.col("qty").cast("bigint").alias("qty_after"))
    before = db.stock_levels.select("stock_id", F.col("qty").alias("qty_before"))
    ordered = items.join(chosen, "po_id", "left_semi").groupBy("po_id", "stock_id").agg(F.sum("qty").cast("bigint").alias("ordered"))
    dates = db.purchase_orders.select("po_id", "order_date")
    named = ordered.join(before, "stock_id").join(after, "stock_id").join(dates, "po_id")
    return named.select("po_id", "stock_id", "order_date", "ordered", "qty_before", "qty_after")


def order_cycle_times(db: RetailTables) -> DataFrame:
    """Per order with a valid event: days spent pending, confirmed and in transit, and returns to pending.

    A status lasts until the next event; the last one is still open and does
    not count. Before its first event only a pending order's time is known,
    from its order date.
    """
    by_order = Window.partitionBy("po_id").orderBy("seq")
    events = order_transitions(valid_feed(db)).withColumn("until", F.lead("event_ts").over(by_order))
    first = F.row_number().over(by_order) == 1
    dates = db.purchase_orders.select("po_id", F.col("order_date").cast(T.TimestampNTZType()).alias("ordered"))
    events = events.withColumn("first", first).join(dates, "po_id")

    days = lambda start, end: (end - start).cast("interval second").cast("decimal(20, 6)").cast("double") / 86_400
    spent = lambda status: F.when(F.col("status") == status, days(F.col("event_ts"), F.col("until")))
    before = F.when(F.col("first") & (F.col("snapshot_status") == PENDING), days(F.col("ordered"), F.col("event_ts")))
    # An order's own status may be none of the known ones, and is null then.
    returned = (F.col("status") == PENDING) & ~F.col("prev_status").eqNullSafe(PENDING)
    pending, waited = F.sum(spent(PENDING)), F.sum(before)
    return events.groupBy("po_id").agg(
        F.coalesce(pending + waited, pending, waited).alias("pending_days"),
        F.sum(spent(CONFIRMED)).alias("confirmed_days"),
        F.sum(spent(IN_TRANSIT)).alias("transit_days"),
        F.count_if(returned).alias("returns"),
    )
