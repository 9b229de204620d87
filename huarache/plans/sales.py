"""The flat sales table, and what it takes to place and pair products by what sells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huarache.functions.numeric import date_from
from huarache.operators.joins import hot_keys, lookup
from huarache.plans.summaries import DEFAULT_AS_OF, branch_lines
from huarache.sources.snapshot import Part, SnapshotStore, new_version
from huarache.sources.tables import RetailTables

FACTS = (
    "ticket_id", "sku_id", "qty", "subtotal", "sale_date", "branch_id", "seller_id", "shopper_id",
    "state_code", "brand_id", "model_id", "size", "colour",
)
MONTH_TABLE = "sales-"
REJECTED_TABLE = "rejected_sales_lines"
REJECTED = "rejected"


def build_sales_facts(db: RetailTables, store: SnapshotStore, month: str | None = None) -> DataFrame:
    """Each ticket line with its date, branch, product and the shopper's state, ready for any report.

    Lines of unknown tickets or SKUs go to ``rejected_sales_lines`` with the
    reason. Unknown sellers and shoppers leave branch and state missing.
    Every month is a table of its own (``sales_of_month`` reads it), so a run
    with ``month`` ('2025-03') replaces that month and nothing else.
    """
    in_month = None
    if month is not None:
        first = dt.date.fromisoformat(f"{month}-01")
        in_month = (F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") < F.add_months(F.lit(first), 1))
    tickets = db.table("tickets", where=in_month).select("ticket_id", "sale_date", "seller_id", "shopper_id")
    tickets = tickets.join(db.sellers.select("seller_id", "branch_id"), "seller_id", "left")
    homes = db.shoppers.select("shopper_id", F.col("address.mun_code").alias("mun_code"))
    homes = homes.join(db.municipalities.select("mun_code", "state_code"), "mun_code", "left").drop("mun_code")
    tickets = lookup(tickets, homes, "shopper_id", hot_keys(db.raw("tickets"), "shopper_id"), db.rows_dealt_with("tickets")).withColumn("sold", F.lit(True))
    products = db.models.select("brand_id", "model_id", F.explode("variants").alias("v")).select("brand_id", "model_id", "v.sku_id", "v.size", "v.colour")

    lines = db.ticket_lines.join(tickets, "ticket_id", "left" if month is None else "inner").join(products, "sku_id", "left")
    reason = F.when(F.col("sold").isNull(), "unknown ticket").when(F.col("model_id").isNull(), "unknown SKU")
    part = F.when(F.col("reason").isNotNull(), REJECTED).otherwise(F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit("undated")))
    version = new_version()
    rows = lines.withColumn("reason", reason).select(*FACTS, "reason", part.alias("part"))
    path = store.write("sales", rows.hint("rebalance", "part"), version, partition_by="part")

    written = db.spark.read.schema(rows.schema).parquet(path)
    months = {r.part for r in written.select("part").distinct().collect()} - {REJECTED}
    if month is None:
        months |= {name.removeprefix(MONTH_TABLE) for name in store.tables() if name.startswith(MONTH_TABLE)}
    parts = {MONTH_TABLE + m: Part(path, "part", m, ("reason",)) for m in months | ({month} if month else set())}
    if month is None:
        parts[REJECTED_TABLE] = Part(path, "part", REJECTED)
    store.publish(version, parts)
    return written.where(F.col("part") != REJECTED).select(*FACTS)


def sales_of_month(store: SnapshotStore, month: str) -> DataFrame | None:
    """The sales table's rows of one month ('2025-03'), or None if it was never built."""
    return store.snapshot(MONTH_TABLE + month)


def rebalance_stock(db: RetailTables, as_of: str | dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Stock rows whose quantity changes when each SKU's stock follows its sales of the last ``days`` days.

    Branches that stock a SKU share all of it in proportion to the units they
    sold, rounded down; pairs left over go to the largest fractions cut off,
    ties to the lower branch_id. SKUs that sold nowhere stay as they are.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    recent = (F.col("sale_date") >= F.lit(date_from(day, days))) & (F.col("sale_date") < F.lit(day))
    sold = branch_lines(db, recent).groupBy("branch_id", "sku_id").agg(F.sum("qty").alias("units"))
    # A SKU has one row for each branch, so these windows stay small.
    sku = Window.partitionBy("sku_id")
    shares = (
        db.stock_levels.join(sold, ["branch_id", "sku_id"], "left")
        .withColumn("sold", F.greatest(F.coalesce("units", F.lit(0)), F.lit(0)).cast("bigint"))
        .withColumn("stock", F.sum("qty").over(sku))
        .withColumn("all_sold", F.sum("sold").over(sku))
        .where("all_sold > 0")
        .withColumn("cut", F.pmod(F.col("stock") * F.col("sold"), "all_sold"))
        .withColumn("share", F.expr("(stock * sold - cut) div all_sold"))
        .withColumn("left_over", F.col("stock") - F.sum("share").over(sku))
        .withColumn("place", F.row_number().over(sku.orderBy(F.desc("cut"), "branch_id", "stock_id")))
    )
    target = F.col("share") + F.when(F.col("place") <= F.col("left_over"), 1).otherwise(0)
    moved = shares.withColumn("target", target).withColumn("move", F.col("target") - F.col("qty")).where("move <> 0")
    return moved.select("stock_id", "branch_id", "sku_id", "sold", "qty", "target", "move")


def models_bought_together(db: RetailTables) -> DataFrame:
    """For every two models on one ticket: tickets with both, with each, and how much more often than chance.

    Tickets with the same set of models are counted first, so common
    baskets form their pairs once.
    """
    # Sets of models ignore copies of rows, so the tables are read as stored.
    lines = db.raw("ticket_lines").where("qty > 0").select("ticket_id", "sku_id")
    baskets = (
        lines.join(db.skus.select("sku_id", "model_id"), "sku_id")
        .groupBy("ticket_id")
        .agg(F.sort_array(F.collect_set("model_id")).alias("models"))
        .join(db.raw("tickets").select("ticket_id"), "ticket_id", "left_semi")
        .groupBy("models")
        .agg(F.count("*").alias("n"))
    )
    each = baskets.select("n", F.explode("models").alias("model")).groupBy("model").agg(F.sum("n").alias("tickets"))
    firsts = baskets.select("n", "models", F.posexplode("models").alias("at", "model_a"))
    later = F.slice("models", F.col("at") + 2, F.size("models"))
    pairs = firsts.select("n", "model_a", F.explode(later).alias("model_b")).groupBy("model_a", "model_b").agg(F.sum("n").alias("tickets"))
    counts = lambda side: each.select(F.col("model").alias(f"model_{side}"), F.col("tickets").alias(f"tickets_{side}"))
    chance = F.col("tickets_a").cast("double") * F.col("tickets_b")
    return (
        pairs.join(counts("a"), "model_a")
        .join(counts("b"), "model_b")
        .crossJoin(baskets.agg(F.sum("n").alias("all_tickets")))
        .select("model_a", "model_b", "tickets", "tickets_a", "tickets_b", (F.col("tickets") * F.col("all_tickets") / chance).alias("lift"))
    )
