"""Merging customers who are one person, and making room for another retailer's ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from huarache.functions.text import fold_ci_ai
from huarache.operators.joins import hot_keys, lookup
from huarache.sources.snapshot import SnapshotStore, new_version
from huarache.sources.tables import RetailTables

# Ids that identify the rows of a table. SKUs are identified in ``models.variants``.
IDS: dict[str, tuple[str, ...]] = {
    "providers": ("provider_id",),
    "branches": ("branch_id",),
    "sellers": ("seller_id",),
    "models": ("model_id", "brand_id"),
    "stock_levels": ("stock_id",),
    "shoppers": ("shopper_id",),
    "tickets": ("ticket_id",),
    "purchase_orders": ("po_id",),
}

# Table -> column that names a row -> the table named. Items of purchase
# orders also name a stock row each.
REFERENCES: dict[str, dict[str, str]] = {
    "sellers": {"branch_id": "branches"},
    "stock_levels": {"branch_id": "branches", "sku_id": "skus"},
    "tickets": {"shopper_id": "shoppers", "seller_id": "sellers"},
    "ticket_lines": {"ticket_id": "tickets", "sku_id": "skus"},
    "purchase_orders": {"provider_id": "providers"},
    "po_status_feed": {"po_id": "purchase_orders"},
    "stock_log": {"record_id": "stock_levels"},
    "stock_snapshots": {"stock_id": "stock_levels"},
}

SHIFT = 10**15


def merge_duplicate_shoppers(db: RetailTables, store: SnapshotStore) -> DataFrame:
    """Keep one shopper for each e-mail address and give them the tickets of the others.

    Addresses are equal if they differ in case and accents only; missing and
    blank ones never match. The lowest shopper_id stays. Publishes
    ``shoppers``, ``tickets`` and ``merged_shoppers`` (who became whom) as one
    version; returns each removed shopper with the number of tickets moved.
    """
    version = new_version()
    emails = db.raw("shoppers").select("shopper_id", fold_ci_ai("email").alias("address")).where(F.col("address").rlike(r"\S"))
    shared = emails.groupBy("address").agg(F.min("shopper_id").alias("kept_id"), F.max("shopper_id").alias("last")).where("kept_id < last")
    found = lookup(emails, shared.drop("last"), "address", hot_keys(emails, "address")).where("shopper_id > kept_id")
    paths = {"merged_shoppers": store.write("merged_shoppers", found.select("shopper_id", "kept_id").distinct(), version)}
    removed = db.spark.read.schema("shopper_id long, kept_id long").parquet(paths["merged_shoppers"])

    paths["shoppers"] = store.write("shoppers", db.shoppers.join(removed, "shopper_id", "left_anti").select(db.shoppers.columns), version)
    moved = lookup(db.tickets, removed, "shopper_id", hot_keys(db.raw("tickets"), "shopper_id"))
    moved = moved.withColumn("shopper_id", F.coalesce("kept_id", "shopper_id")).select(db.tickets.columns)
    paths["tickets"] = store.write("tickets", moved, version)
    store.publish(version, paths)

    bought = db.tickets.groupBy("shopper_id").agg(F.count("*").alias("tickets"))
    return removed.join(bought, "shopper_id", "left").select("shopper_id", "kept_id", F.coalesce("tickets", F.lit(0)).alias("tickets"))


def rekey_for_merger(db: RetailTables, store: SnapshotStore, shift: int = SHIFT) -> DataFrame:
    """Raise all ids by ``shift``, with every value that names a row, and publish all tables as one version.

    Values that name no row stay, so they cannot come to name one. Returns for each
    referring column how many values were carried along and how many stayed,
    counted while the tables are written.
    """
    version = new_version()
    paths, counted = {}, []
    for name in dict.fromkeys([*IDS, *REFERENCES]):
        rows, kept = _rekeyed(db, name, shift)
        if kept:
            seen = Observation()
            sums = [F.coalesce(F.sum(F.col(part)), F.lit(0)).cast("bigint").alias(f"{child}/{part}") for child, c in kept.items() for part in (c, f"{c}_all")]
            rows = rows.observe(seen, *sums)
        paths[name] = store.write(name, rows.select(db.table(name).columns), version)
        for child, c in kept.items():
            stayed, all_ = (seen.get[f"{child}/{part}"] for part in (c, f"{c}_all"))
            counted.append((child, all_ - stayed, stayed))
    store.publish(version, paths)
    return db.spark.createDataFrame(counted, "child string, carried bigint, kept bigint")


def _rekeyed(db: RetailTables, name: str, shift: int) -> tuple[DataFrame, dict[str, str]]:
    """The table with its new ids, and for each referring column the one that counts the values that stayed.

    Beside it, a column with ``_all`` at its end counts all values.
    """
    rows, kept = db.table(name), {}
    for column, parent in REFERENCES.get(name, {}).items():
        stays = f"_{column}_kept"
        dangling = _dangling(db, db.raw(name).select(column), parent).withColumn(stays, F.lit(1))
        rows = rows.join(dangling, column, "left").withColumn(stays, F.when(F.col(column).isNull() | F.col(stays).isNotNull(), 1).otherwise(0))
        rows = rows.withColumn(column, F.when(F.col(stays) == 1, F.col(column)).otherwise(F.col(column) + shift)).withColumn(f"{stays}_all", F.lit(1))
        kept[f"{name}.{column}"] = stays
    if name == "purchase_orders":
        items = db.order_items.select("po_id", "stock_id")
        dangling = items.join(_dangling(db, items.select("stock_id"), "stock_levels"), "stock_id")
        rows = rows.join(dangling.groupBy("po_id").agg(F.collect_set("stock_id").alias("dangling")), "po_id", "left")
        stays = lambda item: item.stock_id.isNull() | F.coalesce(F.array_contains("dangling", item.stock_id), F.lit(False))
        own = F.coalesce("lines", F.array())
        rows = rows.withColumn("_items_kept", F.size(F.filter(own, stays))).withColumn("_items_kept_all", F.size(own))
        rows = rows.withColumn("lines", F.transform("lines", lambda x: _raised(x, "stock_id", shift, ~stays(x))))
        kept[f"{name}.lines.stock_id"] = "_items_kept"
    if name == "models":
        rows = rows.withColumn("variants", F.transform("variants", lambda v: _raised(v, "sku_id", shift)))
    for column in IDS.get(name, ()):
        rows = rows.withColumn(column, F.col(column) + shift)
    return rows, kept


def _dangling(db: RetailTables, values: DataFrame, parent: str) -> DataFrame:
    """The distinct values that name no row of ``parent``."""
    ids = db.skus.select("sku_id") if parent == "skus" else db.raw(parent).select(IDS[parent][0])
    column = values.columns[0]
    return values.dropna().distinct().join(ids.toDF(column), column, "left_anti")


def _raised(item: Column, field: str, shift: int, where: Column | None = None) -> Column:
    """The struct with ``field`` raised, where the condition holds; a null struct stays null."""
    raised = item[field] + shift if where is None else F.when(where, item[field] + shift).otherwise(item[field])
    return F.when(item.isNotNull(), item.withField(field, raised))
