"""The table mapping that every job reads from.

``RetailTables`` reads each raw table with its declared schema and hands out
two views of it: ``raw(name)`` exactly as stored, and ``table(name)`` with
identical repeated rows kept once (see ``schema.REPEATS``).  Repeats are
removed after hash-partitioning on one column, which leaves the result
partitioned on it, so a later join or aggregation on that column does not
shuffle again.  Large tables get more partitions than the session's usual
number, so that the memory of a task does not grow with the table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huarache.operators.partitions import spread
from huarache.schema import REPEATS, SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


def drop_repeats(df: DataFrame, name: str, rows: int = 0) -> DataFrame:
    """Keep identical repeated rows once; ``rows`` is about how many there are, if they may be many."""
    if name not in REPEATS:
        return df
    partition, identity = REPEATS[name]
    dealt = spread(df, partition, rows=rows)
    return dealt.dropDuplicates() if identity is None else dealt.dropDuplicates(list(identity))


class RetailTables:
    """A mapping of table name to DataFrame, read lazily from one folder or given directly."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        distinct: bool = False,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.distinct = distinct
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._given = frozenset(self._frames)
        self._distinct: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame], distinct: bool = False) -> "RetailTables":
        """A mapping over given DataFrames; ``distinct`` says they hold no repeated rows already."""
        return cls(spark, None, frames, distinct)

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def table(self, name: str, where: Column | None = None) -> DataFrame:
        """The table with repeated rows kept once, optionally filtered first.

        Copies of a row are identical, so a filter keeps all of them or none;
        applying ``where`` before dropping repeats is therefore exact, and it
        lets the filter reach the Parquet scan.
        """
        if self.distinct:
            return self.raw(name) if where is None else self.raw(name).filter(where)
        if where is not None:
            return drop_repeats(self.raw(name).filter(where), name, self.rows_dealt_with(name))
        if name not in self._distinct:
            self._distinct[name] = drop_repeats(self.raw(name), name, self.rows_dealt_with(name))
        return self._distinct[name]

    def rows_dealt_with(self, name: str) -> int:
        """Stored rows of all growing tables that are partitioned on the same column as ``name``.

        Such tables meet in joins, so they are dealt over equally many
        partitions.  Parquet files state their rows, none is read.  A table
        given as a DataFrame is not counted, as that could repeat much work.
        """
        if name not in REPEATS or name in self._given:
            return 0
        column = REPEATS[name][0]
        if column not in self._rows:
            alike = [self.raw(t).select(column) for t, (c, _) in REPEATS.items() if c == column and t not in self._given]
            self._rows[column] = reduce(DataFrame.unionByName, alike).count()
        return self._rows[column]

    def with_table(self, name: str, df: DataFrame) -> "RetailTables":
        """A copy of the mapping with one table replaced."""
        frames = {given: self._frames[given] for given in self._given} | {name: df}
        return RetailTables(self.spark, self.base_dir, frames, self.distinct)

    def register_views(self, names: tuple[str, ...] | None = None, prefix: str = "") -> list[str]:
        """Register the tables (repeats dropped) and the SKU dimension as temporary views.

        Lets the same data be queried with SQL; returns the view names.
        """
        from huarache.schema import TABLES

        registered = []
        for name in names or TABLES:
            self.table(name).createOrReplaceTempView(prefix + name)
            registered.append(prefix + name)
        self.skus.createOrReplaceTempView(prefix + "skus")
        registered.append(prefix + "skus")
        return registered

    # Shorthands for the tables, repeats dropped.
    @property
    def municipalities(self) -> DataFrame:
        return self.table("municipalities")

    @property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def providers(self) -> DataFrame:
        return self.table("providers")

    @property
    def models(self) -> DataFrame:
        return self.table("models")

    @property
    def stock_levels(self) -> DataFrame:
        return self.table("stock_levels")

    @property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def tickets(self) -> DataFrame:
        return self.table("tickets")

    @property
    def ticket_lines(self) -> DataFrame:
        return self.table("ticket_lines")

    @property
    def purchase_orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @property
    def po_status_feed(self) -> DataFrame:
        return self.table("po_status_feed")

    @property
    def population_counts(self) -> DataFrame:
        return self.table("population_counts")

    @property
    def skus(self) -> DataFrame:
        """One row per model variant (SKU) with its model's name and list price."""
        return self.models.select(
            "model_id",
            F.col("name").alias("model"),
            "list_price",
            F.explode("variants").alias("v"),
        ).select(
            "v.sku_id", "model_id", "model", "list_price", "v.size_id", "v.size", "v.colour_id", "v.colour"
        )

    @property
    def order_items(self) -> DataFrame:
        """One row per item of a distinct purchase order (orders without items give none)."""
        return self.purchase_orders.select(
            "po_id", "provider_id", "order_date", "status", F.explode("lines").alias("item")
        ).select("po_id", "provider_id", "order_date", "status", "item.stock_id", "item.qty", "item.unit_cost")


def stream_path(base_dir: str, table: str) -> str:
    """A path that a stream can read the table from, be it one file or a folder of part files.

    Streams refuse the path of a single file but accept a pattern that only it matches.
    """
    return f"{base_dir}/{table[:-1]}[{table[-1]}].parquet"
