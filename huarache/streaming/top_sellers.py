"""Each month's best sellers, published while tickets stream in.

A month closes some days after its end. Its best sellers are published then,
and again whenever late tickets change them. Spark keeps the sums of every
seller and month in its state store, so a restart counts no ticket twice; what
a batch publishes is one version of a snapshot store and is written once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.operators.grouping import best_per_group
from huarache.sources.snapshot import SnapshotStore, batch_version
from huarache.streaming.tickets import STATE_STORE, ticket_stream

GRACE_DAYS = 7
BEST = "top_sellers"
PUBLISHED = "published_top_sellers"
PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("month", T.DateType()), T.StructField("stage", T.StringType()), T.StructField("sellers", T.ArrayType(T.LongType())),
     T.StructField("total", T.DecimalType(22, 2)), T.StructField("as_of", T.TimestampNTZType())]
)


def run_top_sellers(spark: SparkSession, source: str, work_dir: str, grace_days: int = GRACE_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the tickets that have arrived and return the best sellers of every month and stage.

    Stage 'closed' counts tickets loaded before the month closed, 'final' all so far.
    Sellers with equal totals are all best. The store under ``work_dir`` also keeps
    what was published when (``PUBLISHED``): a row each time that a closed month got other best sellers.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    store = SnapshotStore(spark, os.path.join(work_dir, "store"))
    month = F.trunc("sale_date", "month")
    closes = F.date_add(F.add_months(month, 1), grace_days).cast("timestamp_ntz")
    totals = (
        ticket_stream(spark, source, max_files_per_trigger)
        .dropDuplicates(["ticket_id"])
        .groupBy(month.alias("month"), "seller_id")
        .agg(
            F.sum(F.when(F.col("loaded_at") < closes, F.col("total"))).cast("decimal(22, 2)").alias("closed"),
            F.sum("total").cast("decimal(22, 2)").alias("final"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    query = (
        # One row for each seller and month, however many tickets there are.
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: _publish(store, batch, batch_id, grace_days))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    store.refresh()
    found = store.snapshot(BEST)
    return spark.createDataFrame([], "month date, stage string, seller_id long, total decimal(22, 2)") if found is None else found


def best_sellers(totals: DataFrame) -> DataFrame:
    """``(month, stage, seller_id, total)`` of the sellers with the highest total of a month, for both stages."""
    long = totals.unpivot(["month", "seller_id"], ["closed", "final"], "stage", "total").where("total is not null")
    return best_per_group(long, ["month", "stage"], "total").select("month", "stage", "seller_id", "total")


def _publish(store: SnapshotStore, totals: DataFrame, batch_id: int, grace_days: int) -> None:
    version = batch_version(batch_id)
    if store.has_version(version):
        return
    path = store.write(BEST, best_sellers(totals), version)
    best = store.spark.read.parquet(path)
    now = totals.agg(F.max("loaded_at")).first()[0]
    closed = best.where(F.date_add(F.add_months("month", 1), grace_days).cast("timestamp_ntz") <= F.lit(now))
    # One row for each month and stage; its sellers are those with equal totals.
    closed = closed.groupBy("month", "stage").agg(F.sort_array(F.collect_set("seller_id")).alias("sellers"), F.max("total").alias("total"))
    last = store.log(PUBLISHED, PUBLISHED_SCHEMA).groupBy("month", "stage").agg(F.max_by(F.struct("sellers", "total"), "as_of").alias("last"))
    new = closed.join(last, ["month", "stage"], "left").where("last is null or last.sellers <> sellers or last.total <> total")
    news = store.write(PUBLISHED, new.select("month", "stage", "sellers", "total", F.lit(now).alias("as_of")), version)
    store.publish(version, {BEST: path}, {PUBLISHED: news})
