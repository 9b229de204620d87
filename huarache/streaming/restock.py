"""Keep stock and its audit log current from the purchase-order status feed.

The feed is read with Structured Streaming from a folder of Parquet files
(declared schema; within a batch, files in path order and rows in file order).  Each
micro-batch is handled by ``foreachBatch``:

1. rows are classified against the state published by earlier batches:
   rows seen before (``repeat``), unknown orders, unknown statuses and
   ``late`` rows whose seq is not above the order's highest accepted seq;
2. accepted changes are replayed per order in seq order, starting from the
   order's current status; each change from exactly Pendiente to
   Confirmado adds the order's items to their stock rows;
3. the changed orders, the units added to stock rows, the rejected rows, the
   seen rows and the audit rows are appended and published as the batch's
   version.

Earlier batches are read only for the orders and stock rows that the batch
names, and only changed rows are written, so a batch costs what it brings,
whatever the size of the stock table. Current stock is the opening
``stock_levels`` plus all units added since.

A batch whose version is already published is skipped, so a batch replayed
after a restart changes nothing; a batch that failed half-way left only
unpublished folders and is simply computed again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from huarache.functions.status import canonical_status
from huarache.plans.orders import AUDIT_SCHEMA, AUDIT_TABLE, REJECT_SCHEMA, audit_rows, classify_feed
from huarache.schema import CONFIRMED, PENDING, SCHEMAS
from huarache.sources.snapshot import SnapshotStore, batch_version
from huarache.sources.tables import RetailTables

ORDER_CHANGES = "order_changes"
STOCK_ADDED = "stock_added"
SEEN = "feed_seen"
REJECTS = "feed_rejects"
AUDIT_MARK = "audit_high_water"

_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("po_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_seq", T.LongType()),
    ]
)
_ADDED_SCHEMA = T.StructType([T.StructField("stock_id", T.LongType()), T.StructField("added", T.LongType())])
_SEEN_SCHEMA = SCHEMAS["po_status_feed"]
_MARK_SCHEMA = T.StructType([T.StructField("high_water", T.LongType())])
_BATCH_REJECT_SCHEMA = T.StructType(list(REJECT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


def feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The status feed as a stream, with each row's position (file, then row index)."""
    reader = spark.readStream.schema(SCHEMAS["po_status_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(
        "*",
        F.struct(
            F.col("_metadata.file_path").alias("f"),
            F.col("_metadata.row_index").alias("i"),
        ).alias("_pos"),
    )


class RestockProcessor:
    """The per-batch step of the restock stream; state lives in ``store``.

    Every ``compact_every`` batches the seen-row and audit logs are rewritten
    as one folder each, so a batch reads a bounded number of folders.
    """

    def __init__(self, db: RetailTables, store: SnapshotStore, compact_every: int = 25):
        self.db = db
        self.store = store
        self.compact_every = compact_every

    def _high_water(self) -> int:
        mark = self.store.snapshot(AUDIT_MARK, _MARK_SCHEMA)
        if mark is None:
            return 0
        return int(mark.first()[0] or 0)

    def _orders(self, named: DataFrame) -> DataFrame:
        """po_id, status and highest accepted seq of the orders in ``named(po_id)``."""
        changes = self.store.log(ORDER_CHANGES, _ORDER_SCHEMA).join(named, "po_id", "left_semi")
        last = changes.groupBy("po_id").agg(F.max(F.struct("last_seq", "status")).alias("_last"))
        opening = self.db.purchase_orders.select("po_id", canonical_status("status").alias("_opening"))
        return opening.join(named, "po_id", "left_semi").join(last, "po_id", "left").select(
            "po_id", F.coalesce("_last.status", "_opening").alias("status"), F.col("_last.last_seq").alias("last_seq")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        if self.store.has_version(version):
            return
        store, db = self.store, self.db
        batch = batch.persist()
        named = batch.select("po_id").distinct()
        orders = self._orders(named).persist()
        seen = store.log(SEEN, _SEEN_SCHEMA).join(named, "po_id", "left_semi")
        classified = classify_feed(batch, orders, seen=seen, last_seq=orders, position="_pos").persist()

        rejects = classified.filter(F.col("reason").isNotNull()).select(
            F.lit(None).cast("bigint").alias("row_no"), "po_id", "seq", "status", "reason", F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        accepted = classified.filter(F.col("reason").isNull()).select(
            "po_id", "seq", canonical_status("status", missing_as_pending=False).alias("status"), "event_ts", "actor"
        )
        w = Window.partitionBy("po_id").orderBy("seq")
        transitions = accepted.join(orders.select("po_id", F.col("status").alias("_current")), "po_id").withColumn(
            "prev_status", F.coalesce(F.lag("status").over(w), F.col("_current"))
        )
        confirms = transitions.filter((F.col("prev_status") == PENDING) & (F.col("status") == CONFIRMED))

        items = db.order_items.join(confirms.select("po_id").distinct(), "po_id", "left_semi")
        items = items.groupBy("po_id", "stock_id").agg(F.sum("qty").alias("added")).persist()
        touched = items.select("stock_id").distinct()
        current = current_stock(db.stock_levels.join(touched, "stock_id", "left_semi"), store).withColumnRenamed("qty", "qty_before")
        updates = confirms.select("po_id", "seq", "event_ts", "actor").join(items, "po_id").join(current, "stock_id")
        running = Window.partitionBy("stock_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        updates = updates.withColumn("new", F.col("qty_before").cast("bigint") + F.sum("added").over(running)).withColumn(
            "old", F.col("new") - F.col("added")
        )
        start = self._high_water() + 1
        audit = audit_rows(updates, start, ("seq", "stock_id"), accepted.select("seq")).persist()
        mark = audit.agg(F.max("log_id").alias("_top")).select(
            F.coalesce("_top", F.lit(start - 1)).cast("bigint").alias("high_water")
        )

        added = updates.groupBy("stock_id").agg(F.sum("added").cast("bigint").alias("added"))
        changed = accepted.groupBy("po_id").agg(F.max_by("status", "seq").alias("status"), F.max("seq").alias("last_seq"))
        seen_rows = batch.select(*_SEEN_SCHEMA.fieldNames()).distinct()

        snapshots = {AUDIT_MARK: store.write(AUDIT_MARK, mark.coalesce(1), version)}
        new_rows = {
            ORDER_CHANGES: (changed, _ORDER_SCHEMA),
            STOCK_ADDED: (added, _ADDED_SCHEMA),
            SEEN: (seen_rows, _SEEN_SCHEMA),
            REJECTS: (rejects, _BATCH_REJECT_SCHEMA),
            AUDIT_TABLE: (audit, AUDIT_SCHEMA),
        }
        logs, bases = {}, {}
        compact = (batch_id + 1) % self.compact_every == 0
        for name, (rows, schema) in new_rows.items():
            if compact:
                bases[name] = store.write(name, store.log(name, schema).unionByName(rows), version)
            else:
                logs[name] = store.write(name, rows, version)
        store.publish(version, snapshots, logs, bases)
        for kept in (audit, items, classified, orders, batch):
            kept.unpersist()


def current_stock(stock: DataFrame, store: SnapshotStore) -> DataFrame:
    """``stock`` (stock_id, branch_id, qty) with the units added by all published batches."""
    added = store.log(STOCK_ADDED, _ADDED_SCHEMA).groupBy("stock_id").agg(F.sum("added").alias("_added"))
    qty = F.col("qty").cast("bigint") + F.coalesce("_added", F.lit(0))
    return stock.join(added, "stock_id", "left").select("stock_id", "branch_id", qty.alias("qty"))


def start_restock_stream(
    db: RetailTables,
    store: SnapshotStore,
    source_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = 25,
) -> StreamingQuery:
    """Start the restock stream; with ``available_now`` it stops once the folder is consumed."""
    stream = feed_stream(db.spark, source_dir, max_files_per_trigger)
    step = RestockProcessor(db, store, compact_every)
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def restock_result(db: RetailTables, store: SnapshotStore) -> DataFrame:
    """Stock rows whose quantity the stream changed, with the number of confirmations touching each."""
    updates = store.log(AUDIT_TABLE, AUDIT_SCHEMA).groupBy(F.col("record_id").alias("stock_id")).agg(F.count("*").alias("updates"))
    before = db.stock_levels.join(updates, "stock_id")
    after = current_stock(before, store).select("stock_id", F.col("qty").alias("qty_after"))
    return (
        before.withColumnRenamed("qty", "qty_before")
        .join(after, "stock_id")
        .where("qty_after != qty_before")
        .select("stock_id", "qty_before", "qty_after", "updates")
    )


def rejected_rows(store: SnapshotStore) -> DataFrame:
    """All feed rows the stream rejected, with reason and batch."""
    return store.log(REJECTS, _BATCH_REJECT_SCHEMA)


def run_restock_stream(
    db: RetailTables, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over everything in ``source_dir`` and return the changed stock rows."""
    store = SnapshotStore(db.spark, os.path.join(work_dir, "store"))
    query = start_restock_stream(
        db, store, source_dir, os.path.join(work_dir, "checkpoint"), max_files_per_trigger
    )
    query.awaitTermination()
    return restock_result(db, store)
