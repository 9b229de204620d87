"""Placing documents on shards by a weighted hash tree.

A document descends from the root over region and rack to a shard. At every
level each child draws a number from the hash of the document's key and the
child's name, scaled by the child's weight, and the lowest draw wins. A child's
draw depends on nothing else, so a change of weights moves documents only
into or out of subtrees whose weight has changed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Region name -> rack name -> shard number -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

SHARDS = 16
FOUNDING_SHARDS = 16
SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
SLICES = 1024


def shard_tree(shards: int) -> dict[str, dict[str, dict[int, float]]]:
    """A tree of equal shards that can grow one shard at a time.

    The first ``FOUNDING_SHARDS`` fill racks and regions in order. Each later
    one is a region of its own, so what it takes over cannot land elsewhere.
    """
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        names = (f"region-{rack // RACKS_PER_REGION}", f"rack-{rack}") if shard < FOUNDING_SHARDS else (f"added-{shard}", "rack")
        tree.setdefault(names[0], {}).setdefault(names[1], {})[shard] = 1.0
    return tree


def shard_of(key: Column, tree: Tree) -> Column:
    """The number of the shard that ``key`` descends to; null is a key like any other."""
    total = lambda node: sum(map(total, node.values())) if isinstance(node, Mapping) else node

    def descend(node, path: str) -> Column:
        if not isinstance(node, Mapping):
            return F.lit(int(path.rpartition("/")[2]))
        children = [(f"{path}/{name}", child) for name, child in node.items() if total(child) > 0]
        if len(children) == 1:
            return descend(children[0][1], children[0][0])
        draws = (F.struct(_draw(key, name, total(child)).alias("draw"), F.lit(i).alias("child")) for i, (name, child) in enumerate(children))
        return F.element_at(F.transform(F.array(F.array_min(F.array(*draws)).child), lambda won: _choose(won, children, descend)), 1)

    return descend(tree, "")


def placed(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one (null: none, with checksum 0).
    The doc_id and the number of shards alone decide (law ``key``), so copies of
    a text may part and rows that repeat a doc_id stay together;
    ``grown_shard`` is the place with one more shard. ``slot`` numbers the rows
    of a shard from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shard_tree(shards)).alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"),
        shard_of(F.col("doc_id"), shard_tree(shards + 1)).alias("grown_shard"),
    )
    # A shard is numbered in slices: each starts after the rows of those before it.
    # There are at most shards * SLICES of them.
    counts = rows.groupBy("shard", "slice").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col("count")
    starts = F.broadcast(counts.select("shard", "slice", before.alias("start")))
    place = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size"))
    slot = (F.col("start") + F.col("place") - 1).alias("slot")
    numbered = rows.withColumn("place", place).join(starts, ["shard", "slice"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", slot, "grown_shard")


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw: the lowest of several wins in proportion to its weight."""
    even = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.ln(even) / F.lit(float(weight))


def _choose(won: Column, children: list, descend) -> Column:
    """The descent below the child that won; only that one is evaluated."""
    below = F.lit(None).cast("int")
    for i, (name, child) in enumerate(children):
        below = F.when(won == i, descend(child, name)).otherwise(below)
    return below
