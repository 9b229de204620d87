"""Sales statistics of every SKU, kept current from changes.

Sums can be changed by what is added and withdrawn, a first or last sale cannot:
when its ticket goes, the next one is needed. So the kept table counts tickets
and units for each SKU and day. A batch of changes is appended as signed counts,
and a day without tickets left no longer counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.sources.snapshot import SnapshotStore, batch_version

DAYS = "sku_days"
DAYS_SCHEMA = T.StructType(
    [T.StructField("sku_id", T.LongType()), T.StructField("sale_date", T.DateType()), T.StructField("units", T.LongType()),
     T.StructField("tickets", T.LongType()), T.StructField("batch", T.LongType())]
)


def apply_ticket_changes(store: SnapshotStore, batch: int, changes: DataFrame, lines: DataFrame) -> None:
    """Count a batch of tickets in or out; a batch that was applied before is left out.

    ``changes`` has ``ticket_id``, ``sale_date`` and ``sign`` (1 added, -1 withdrawn); a
    ticket that comes and goes in one batch changes nothing. ``lines`` are the
    distinct lines of at least these tickets. The work grows with the batch, not with what is kept.
    """
    version = batch_version(batch)
    if store.has_version(version):
        return
    net = changes.groupBy("ticket_id", "sale_date").agg(F.sum("sign").alias("sign")).where("sign <> 0")
    sold = lines.groupBy("ticket_id", "sku_id").agg(F.sum("qty").alias("qty")).join(net, "ticket_id")
    days = sold.groupBy("sku_id", "sale_date").agg(F.sum(F.col("qty") * F.col("sign")).alias("units"), F.sum("sign").cast("bigint").alias("tickets"))
    path = store.write(DAYS, days.withColumn("batch", F.lit(batch).cast("bigint")), version)
    store.publish(version, {}, {DAYS: path})


def sales_stats(store: SnapshotStore) -> DataFrame:
    """``(sku_id, units, tickets, first_sale, last_sale)`` of every SKU with tickets left."""
    days = store.log(DAYS, DAYS_SCHEMA).groupBy("sku_id", "sale_date").agg(F.sum("units").alias("units"), F.sum("tickets").alias("tickets"))
    return days.groupBy("sku_id").agg(*_figures("")).where("tickets > 0")


def compact_stats(store: SnapshotStore, batch: int) -> None:
    """Replace all batches before ``batch``, which no batch may have, by one table of what they add up to."""
    days = store.log(DAYS, DAYS_SCHEMA).groupBy("sku_id", "sale_date").agg(F.sum("units").alias("units"), F.sum("tickets").alias("tickets"))
    version = batch_version(batch)
    path = store.write(DAYS, days.where("units <> 0 or tickets <> 0").withColumn("batch", F.lit(batch).cast("bigint")), version)
    store.publish(version, {}, bases={DAYS: path})


def changed_stats(store: SnapshotStore, batch: int) -> DataFrame:
    """The SKUs whose figures the last batch changed: units before it, and all figures after it."""
    log = store.log(DAYS, DAYS_SCHEMA)
    touched = log.where(F.col("batch") == batch).select("sku_id").distinct()
    earlier = lambda column: F.coalesce(F.sum(F.when(F.col("batch") < batch, F.col(column))), F.lit(0))
    days = log.join(touched, "sku_id", "left_semi").groupBy("sku_id", "sale_date").agg(
        F.sum("units").alias("units"), F.sum("tickets").alias("tickets"), earlier("units").alias("units_before"), earlier("tickets").alias("tickets_before")
    )
    stats = days.groupBy("sku_id").agg(*_figures(""), *_figures("_before"))
    names = ("units", "tickets", "first_sale", "last_sale")
    same = [F.col(name).eqNullSafe(F.col(f"{name}_before")) for name in names]
    return stats.where(~(same[0] & same[1] & same[2] & same[3])).select("sku_id", "units_before", *names)


def _figures(suffix: str) -> list[Column]:
    day = F.when(F.col(f"tickets{suffix}") > 0, F.col("sale_date"))
    return [
        F.sum(f"units{suffix}").alias(f"units{suffix}"), F.sum(f"tickets{suffix}").alias(f"tickets{suffix}"),
        F.min(day).alias(f"first_sale{suffix}"), F.max(day).alias(f"last_sale{suffix}"),
    ]
