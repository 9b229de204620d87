"""Ingest tickets as a stream into the sales table.

Tickets arrive as Parquet files in arrival order; some rows are delivered
again later, and some arrive weeks or months after their sale date.  The
stream keeps the first delivery of each ticket and every late row: there is
no watermark, because a repeat may come at any time, so the de-duplication
state holds every ticket id seen. It is kept in RocksDB, which holds it on
disk and in the checkpoint, not in executor memory.  The file sink and the checkpoint together write each accepted row
exactly once, across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from huarache.schema import SCHEMAS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ticket_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["tickets"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_ticket_ingest(
    spark: SparkSession,
    source_dir: str,
    sales_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; repeated deliveries (same ticket_id, identical rows) are dropped."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    accepted = ticket_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["ticket_id"])
    writer = (
        accepted.writeStream.format("parquet")
        .option("path", sales_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sales(spark: SparkSession, sales_path: str) -> DataFrame:
    """The sales table written by the ingest (only committed files)."""
    return spark.read.schema(SCHEMAS["tickets"]).parquet(sales_path)


def run_ticket_ingest(
    spark: SparkSession, source_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the ingest over everything in ``source_dir`` and return the sales table."""
    sales = os.path.join(work_dir, "sales")
    query = start_ticket_ingest(
        spark, source_dir, sales, os.path.join(work_dir, "checkpoint"), max_files_per_trigger
    )
    query.awaitTermination()
    return read_sales(spark, sales)
