"""Shuffles whose tasks stay the same size however large a table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task takes after a shuffle. Removing repeats, joining and
# grouping them takes up to about 1 kB of memory a row, as each of these steps
# keeps rows of its own until the task ends.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int) -> int:
    """Tasks that ``rows`` rows need."""
    return -(-rows // ROWS_PER_TASK)


def spread(df: DataFrame, *columns: str, rows: int = 0) -> DataFrame:
    """Hash-partition about ``rows`` rows on ``columns``, about ``ROWS_PER_TASK`` to a partition at most.

    The session's number of shuffle partitions is used as long as it is enough.
    """
    needed = tasks_for(rows)
    if needed > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(needed, *columns)
    return df.repartition(*columns)
