"""Intermediate tables and joins that hold when one key has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from huarache.operators import joins
from huarache.session import new_run_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared work folder and read again.

    Later steps read the files, so losing an executor does not repeat the
    work before them.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with the one row that ``table`` has for each ``key``, however frequent a key is.

    ``rows`` is read more than once and should be a written table.
    """
    return joins.lookup(rows, table, key, joins.hot_keys(rows, key))
