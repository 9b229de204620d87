"""How ticket values spread, from small summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.sources.snapshot import SnapshotStore, new_version
from huarache.sources.tables import RetailTables

DAILY = "daily_ticket_values"
SHARES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Sketches of this size keep ranks well within one percentage point, merged or not.
SKETCH_SIZE = 1000


def daily_ticket_values(db: RetailTables) -> DataFrame:
    """``(branch_id, day, tickets, summary)``: a quantile sketch of each day's ticket totals, by the seller's branch."""
    tickets = db.table("tickets", where=F.col("total").isNotNull()).select("seller_id", F.col("sale_date").alias("day"), F.col("total").cast("double").alias("total"))
    placed = tickets.join(db.sellers.select("seller_id", "branch_id"), "seller_id")
    return placed.groupBy("branch_id", "day").agg(F.count("*").alias("tickets"), F.expr(f"kll_sketch_agg_double(total, {SKETCH_SIZE})").alias("summary"))


def ticket_value_bands(db: RetailTables, store: SnapshotStore, period: str = "month") -> DataFrame:
    """Per branch and ``period``: tickets, and the totals below which 10, 25, 50, 75 and 90 percent of them lie.

    The summaries of all days are written first; any longer period is merged from them within the same error.
    """
    version = new_version()
    path = store.write(DAILY, daily_ticket_values(db), version)
    store.publish(version, {DAILY: path})
    merged = store.snapshot(DAILY).groupBy("branch_id", F.trunc("day", period).alias(period)).agg(
        F.sum("tickets").alias("tickets"), F.expr(f"kll_merge_agg_double(summary, {SKETCH_SIZE})").alias("summary")
    )
    shares = ", ".join(f"{share}D" for share in SHARES)
    values = merged.withColumn("values", F.expr(f"kll_sketch_get_quantile_double(summary, array({shares}))"))
    return values.select("branch_id", period, "tickets", *(F.col("values")[i].alias(f"p{share * 100:.0f}") for i, share in enumerate(SHARES)))
