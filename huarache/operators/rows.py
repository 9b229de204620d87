"""Row positions of file-backed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_file_position(df: DataFrame, file_col: str = "_file", index_col: str = "_row_index") -> DataFrame:
    """Add the source file and the 0-based row index within it.

    ``df`` must come straight from a file scan (Parquet), whose hidden
    ``_metadata`` column carries both values.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.row_index").alias(index_col),
    )


def with_row_number(df: DataFrame, col: str = "row_no") -> DataFrame:
    """Add the 1-based position of each row in the table, files taken in path order.

    Per-file row counts (one row per file) give each file's offset; rows are
    then numbered without any shuffle of the table itself.
    """
    pos = with_file_position(df)
    per_file = pos.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        pos.join(F.broadcast(offsets), "_file")
        .withColumn(col, F.col("_offset") + F.col("_row_index") + 1)
        .drop("_file", "_row_index", "_offset")
    )
