"""Load the raw tables into a clean, typed snapshot that later jobs read.

Every table is read with its declared schema, identical repeated rows are
kept once, and rows whose references name no parent (or whose order status
is not one of the five) are moved to a quarantine table with the rule they
broke.  References are checked against the parents' distinct rows as read,
so quarantine does not cascade.  All tables are written first and
published together as one version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.functions.status import is_known_status
from huarache.schema import PENDING, REPEATS, SCHEMAS, TABLES
from huarache.sources.snapshot import Part, SnapshotStore, new_version
from huarache.sources.tables import RetailTables, drop_repeats

QUARANTINE_SUFFIX = "_quarantine"
_FLAG = "_row_state"


def _distinct(db: RetailTables, name: str) -> DataFrame:
    df = db.raw(name)
    deduped = drop_repeats(df, name, db.rows_dealt_with(name))
    return df.dropDuplicates() if deduped is df else deduped


def _flag(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Mark rows whose ``on`` value is missing from ``keys`` (null values are not checked).

    The missing values are found among the distinct values of ``on`` first,
    so a value held by a large share of the rows (the walk-in shopper's
    tickets) is collapsed before any shuffle, and the rows are then joined
    with that usually small set only.
    """
    values = df.select(on).filter(F.col(on).isNotNull()).distinct()
    missing = values.join(keys.select(on).distinct(), on, "left_anti").withColumn(flag, F.lit(True))
    joined = df.join(missing, on, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _with_reasons(db: RetailTables, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a ``_reason`` column: the first broken rule, or null for a clean row."""
    out = {name: df.withColumn("_reason", F.lit(None).cast("string")) for name, df in tables.items()}

    def first_reason(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
        expr = None
        for reason, broken in checks:
            expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
        return df.withColumn("_reason", expr)

    tickets = _flag(tables["tickets"], tables["shoppers"], "shopper_id", "_bad_shopper")
    tickets = _flag(tickets, tables["sellers"], "seller_id", "_bad_seller")
    out["tickets"] = first_reason(
        tickets, [("unknown_shopper", F.col("_bad_shopper")), ("unknown_seller", F.col("_bad_seller"))]
    ).drop("_bad_shopper", "_bad_seller")

    skus = tables["models"].select(F.explode("variants").alias("v")).select("v.sku_id")
    lines = _flag(tables["ticket_lines"], tables["tickets"], "ticket_id", "_bad_ticket")
    lines = _flag(lines, skus, "sku_id", "_bad_sku")
    out["ticket_lines"] = first_reason(
        lines, [("unknown_ticket", F.col("_bad_ticket")), ("unknown_sku", F.col("_bad_sku"))]
    ).drop("_bad_ticket", "_bad_sku")

    orders = tables["purchase_orders"]
    items = orders.select("po_id", F.explode("lines").alias("i")).select("po_id", "i.stock_id")
    bad_items = (
        _flag(items, tables["stock_levels"], "stock_id", "_bad")
        .filter("_bad")
        .select("po_id")
        .distinct()
        .withColumn("_bad_stock", F.lit(True))
    )
    orders = orders.join(bad_items, "po_id", "left")
    out["purchase_orders"] = first_reason(
        orders,
        [
            ("unknown_stock", F.col("_bad_stock").isNotNull()),
            ("unknown_status", F.col("status").isNotNull() & ~is_known_status("status")),
        ],
    ).drop("_bad_stock")

    feed = _flag(tables["po_status_feed"], tables["purchase_orders"], "po_id", "_bad_order")
    out["po_status_feed"] = first_reason(
        feed, [("unknown_order", F.col("_bad_order")), ("unknown_status", ~is_known_status("status"))]
    ).drop("_bad_order")
    return out


def restore_snapshot(db: RetailTables, store: SnapshotStore) -> DataFrame:
    """Write the typed snapshot and its quarantine, then publish both; return per-table counts.

    Each table is written once, partitioned by whether a row is quarantined;
    the two partitions are published as the clean table and its quarantine.
    """
    distinct = {name: _distinct(db, name) for name in TABLES}
    checked = _with_reasons(db, distinct)
    version = new_version()
    snapshots: dict[str, Part] = {}
    for name in TABLES:
        df = checked[name]
        if name == "purchase_orders":
            df = df.withColumn(
                "status",
                F.when(F.col("_reason").isNull(), F.coalesce(F.col("status"), F.lit(PENDING))).otherwise(F.col("status")),
            )
        out = df.withColumnRenamed("_reason", "reason").withColumn(
            _FLAG, F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
        )
        if name in REPEATS:
            # Writing sorts each task's rows by the flag, so they are dealt into parts of bounded size.
            out = out.hint("rebalance", REPEATS[name][0])
        path = store.write(name, out, version, partition_by=_FLAG)
        snapshots[name] = Part(path, _FLAG, "clean", hidden=("reason",))
        snapshots[name + QUARANTINE_SUFFIX] = Part(path, _FLAG, "quarantined")
    store.publish(version, snapshots)

    parts = []
    for name in TABLES:
        read = db.raw(name).agg(F.count(F.lit(1)).alias("rows_read"))
        written = store.snapshot(name, SCHEMAS[name]).agg(F.count(F.lit(1)).alias("rows_written"))
        quarantine_schema = T.StructType(list(SCHEMAS[name].fields) + [T.StructField("reason", T.StringType())])
        quarantined = store.snapshot(name + QUARANTINE_SUFFIX, quarantine_schema).agg(
            F.count(F.lit(1)).alias("quarantined")
        )
        parts.append(
            read.crossJoin(written)
            .crossJoin(quarantined)
            .select(
                F.lit(name).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("rows_written") - F.col("quarantined")).alias("repeats_dropped"),
                "quarantined",
                "rows_written",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def restored_tables(db: RetailTables, store: SnapshotStore) -> RetailTables:
    """The table mapping over the newest published snapshot, for later jobs."""
    frames = {}
    for name in TABLES:
        df = store.snapshot(name, SCHEMAS[name])
        if df is None:
            raise ValueError("no snapshot has been published in this store")
        frames[name] = df
    return RetailTables.from_frames(db.spark, frames, distinct=True)
