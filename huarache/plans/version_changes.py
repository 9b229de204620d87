"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.sources.snapshot import SnapshotStore

LEVELS = (4, 16, 64)
RANGE = "key_range"
DIGESTS = "-digests"


def publish_comparable(store: SnapshotStore, name: str, rows: DataFrame, key: str, version: str, levels: Sequence[int] = LEVELS) -> None:
    """Publish a version of a table together with a tree of digests over its keys.

    Keys are dealt into ranges of their hash, one folder each. The digest of a
    range is the sum of its rows' hashes, and that of a node the sum of its ranges', so
    neither the order of rows nor that of files matters. ``levels`` are the numbers of
    nodes from the root down, each a multiple of the one before; large tables need
    more of them, so that a small change leads to little reading.
    """
    deepest = levels[-1]
    placed = rows.withColumn(RANGE, F.pmod(F.xxhash64(key), F.lit(deepest)).cast("int"))
    path = store.write(name, placed.repartition(RANGE), version, partition_by=RANGE)
    stored = store.spark.read.schema(placed.schema).parquet(path)
    # Missing values are hashed as such, so that a value cannot move to the next column unseen.
    own = F.xxhash64(*rows.columns, F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in rows.columns)))
    leaves = stored.groupBy(RANGE).agg(F.sum(own.cast("decimal(20, 0)")).cast("string").alias("digest"), F.count("*").alias("rows"))
    levels = [
        leaves.groupBy(F.lit(size).alias("level"), F.expr(f"{RANGE} div {deepest // size}").cast("int").alias("node"))
        .agg(F.sum(F.col("digest").cast("decimal(38, 0)")).cast("string").alias("digest"), F.sum("rows").alias("rows"))
        for size in levels
    ]
    digests = store.write(name + DIGESTS, reduce(DataFrame.unionByName, levels).coalesce(1), version)
    store.publish(version, {name: path, name + DIGESTS: digests})


def changed_ranges(old: SnapshotStore, new: SnapshotStore, name: str) -> list[int]:
    """The ranges of keys whose rows differ, found from the root of both trees downwards."""
    sizes = lambda store: sorted(r.level for r in store.snapshot(name + DIGESTS).select("level").distinct().collect())
    levels = sizes(old) or sizes(new)
    if levels and sizes(new) and levels != sizes(new):
        raise ValueError("the versions have trees of different sizes")
    nodes = list(range(levels[0])) if levels else []
    for level, size in enumerate(levels):
        # At most as many rows as the level has nodes, whatever the table holds.
        digests = lambda store: {
            r.node: (r.digest, r.rows) for r in store.snapshot(name + DIGESTS).where((F.col("level") == size) & F.col("node").isin(nodes)).collect()
        }
        before, after = digests(old), digests(new)
        nodes = [n for n in nodes if before.get(n) != after.get(n)]
        if level + 1 < len(levels):
            wider = levels[level + 1] // size
            nodes = [n * wider + i for n in nodes for i in range(wider)]
    return nodes


def table_changes(old: SnapshotStore, new: SnapshotStore, name: str, key: str) -> DataFrame:
    """Every row inserted, deleted or updated between the newest versions of ``name`` in two stores.

    Returns the key, ``change`` and ``changed_columns`` (those of an updated row that differ, in
    table order). Null equals null only. Both versions were published by
    ``publish_comparable``; only ranges of keys that differ are read.
    """
    ranges = changed_ranges(old, new, name)
    side = lambda store: store.snapshot(name).where(F.col(RANGE).isin(ranges)).drop(RANGE)
    before, after = side(old), side(new)
    columns = [c for c in after.columns if c != key]
    row = lambda rows, as_: rows.select(key, F.struct(F.lit(True).alias("_"), *columns).alias(as_))
    both = row(before, "before").join(row(after, "after"), key, "full")
    differ = F.array(*(F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns))
    is_update = F.col("before").isNotNull() & F.col("after").isNotNull()
    compared = both.select(
        key,
        F.when(is_update, "updated").when(F.col("after").isNull(), "deleted").otherwise("inserted").alias("change"),
        F.when(is_update, F.array_compact(differ)).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return compared.where((F.col("change") != "updated") | (F.size("changed_columns") > 0))
