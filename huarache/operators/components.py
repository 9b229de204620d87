"""People, or other things, that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``(id, group_id)`` for everything that ``links(a, b)`` names; ``group_id`` is the lowest id that it is linked to.

    Every id points to the lowest one it knows of. In each turn links pass on what
    their ends point to, then each pointer skips to where its target points, so that
    long chains shrink fast. All steps are joins and aggregations of tables.
    """
    both = links.select("a", "b").where("a <> b")
    both = stored(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("group_id")).withColumnRenamed("a", "id"), "groups")
    while True:
        of = groups.select(F.col("id").alias("b"), F.col("group_id").alias("theirs"))
        offered = both.join(of, "b").groupBy(F.col("a").alias("id")).agg(F.min("theirs").alias("offer"))
        lower = groups.join(offered, "id").select("id", F.col("group_id").alias("old"), F.least("group_id", "offer").alias("b"))
        moved = stored(lower.join(of, "b").select("id", "old", F.least("b", "theirs").alias("group_id")), "groups")
        groups = moved.select("id", "group_id")
        if moved.where("group_id <> old").isEmpty():
            return groups
