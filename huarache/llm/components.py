"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.llm.skew import lookup, written


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    The component is its smallest node. In each turn every node moves to its
    smallest neighbour and links are redrawn between the new places, which
    at least halves the length of any chain, until no link is left. Links
    stay in tables throughout; links of a node with itself are ignored.
    """
    links = written(_ordered(links), "links")
    labels = written(
        links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")), "labels"
    )
    while not links.isEmpty():
        moves = written(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("to")), "moves")
        labels = written(_moved(labels, moves, "component"), "labels")
        links = written(_moved(links, moves, "a"), "links")
        links = written(_ordered(_moved(links, moves, "b")), "links")
    return labels


def _ordered(links: DataFrame) -> DataFrame:
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _moved(rows: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    found = lookup(rows, moves.withColumnRenamed("node", column), column)
    return found.withColumn(column, F.coalesce("to", column)).select(rows.columns)
