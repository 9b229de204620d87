"""Deleting rows of any table together with what depends on them.

``CASCADES`` and ``RESTRICTIONS`` state the relations once. A row that names a
deleted row is deleted with it where the relation cascades, and forbids the
delete where it restricts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.sources.snapshot import SnapshotStore, new_version
from huarache.sources.tables import RetailTables

# Parent table -> (child table, child column) deleted with it. Parents are
# named by their first column, brands by ``models.brand_id``.
CASCADES: dict[str, tuple[tuple[str, str], ...]] = {
    "providers": (("purchase_orders", "provider_id"),),
    "branches": (("stock_levels", "branch_id"), ("sellers", "branch_id")),
    "sellers": (("tickets", "seller_id"),),
    "tickets": (("ticket_lines", "ticket_id"),),
    "brands": (("models", "brand_id"),),
}

# Parent table -> (child table, child column) that forbids deleting it. The
# children of a model name one of its SKUs, those of a stock row are items of an order.
RESTRICTIONS: dict[str, tuple[tuple[str, str], ...]] = {
    "shoppers": (("tickets", "shopper_id"),),
    "models": (("stock_levels", "sku_id"), ("ticket_lines", "sku_id")),
    "stock_levels": (("purchase_orders", "stock_id"),),
}

BLOCKERS = "table_name string, column_name string, value bigint, rows bigint"


def delete_rows(db: RetailTables, store: SnapshotStore, table: str, ids: DataFrame) -> DataFrame:
    """Delete the rows of ``table`` named in ``ids(id)`` with their dependents, or nothing if a row forbids it.

    Returns the values that forbid it, with the number of rows holding each.
    If there are none, every table that loses rows is written and all are
    published as one version.
    """
    gone = {table: ids.select(F.col("id").cast("bigint")).distinct()}
    kept: dict[str, DataFrame] = {} if table == "brands" else {table: _without(db, table, db.table(table).columns[0], gone[table])}
    waiting = [table]
    while waiting:
        parent = waiting.pop()
        for child, column in CASCADES.get(parent, ()):
            rows = db.table(child)
            gone[child] = rows.withColumn("id", F.col(column)).join(gone[parent], "id", "left_semi").select(F.col(rows.columns[0]).alias("id")).distinct()
            kept[child] = _without(db, child, column, gone[parent])
            waiting.append(child)
    blockers = db.spark.createDataFrame([], BLOCKERS)
    for parent in gone.keys() & RESTRICTIONS.keys():
        named = gone[parent]
        if parent == "models":
            named = db.skus.join(named, F.col("model_id") == F.col("id"), "left_semi").select(F.col("sku_id").alias("id"))
        for child, column in RESTRICTIONS[parent]:
            rows = db.order_items if column == "stock_id" else kept.get(child, db.table(child))
            held = rows.groupBy(F.col(column).alias("id")).agg(F.count("*").alias("rows")).join(named, "id", "left_semi")
            blockers = blockers.unionByName(held.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.col("id").alias("value"), "rows"))
    if blockers.isEmpty():
        version = new_version()
        store.publish(version, {name: store.write(name, rows, version) for name, rows in kept.items()})
    return blockers


def delete_impact(db: RetailTables) -> DataFrame:
    """For every provider, branch, seller, shopper, model and brand: the rows that go with it and those that forbid it."""
    count = lambda rows, key, name: rows.groupBy(F.col(key).alias("row_id")).agg(F.count("*").alias(name))
    lines = db.ticket_lines.groupBy("ticket_id").agg(F.count("*").alias("lines"))
    sold = db.tickets.select("ticket_id", "seller_id").join(lines, "ticket_id", "left")
    by_seller = sold.groupBy(F.col("seller_id").alias("row_id")).agg((F.count("*") + F.coalesce(F.sum("lines"), F.lit(0))).alias("removed"))

    staff = db.sellers.select("branch_id", F.col("seller_id").alias("row_id")).join(by_seller, "row_id", "left")
    staff = staff.select(F.col("branch_id").alias("row_id"), (F.coalesce("removed", F.lit(0)) + 1).alias("removed"))
    shelves = db.stock_levels.select(F.col("branch_id").alias("row_id"), F.lit(1).cast("bigint").alias("removed"))
    by_branch = staff.unionByName(shelves).groupBy("row_id").agg(F.sum("removed").alias("removed"))
    ordered = db.order_items.select("po_id", "stock_id").join(db.stock_levels.select("stock_id", "branch_id"), "stock_id")

    # Uses are counted by SKU first, so the best seller is one row when it meets its model.
    uses = db.ticket_lines.groupBy("sku_id").agg(F.count("*").alias("uses"))
    uses = uses.unionByName(db.stock_levels.groupBy("sku_id").agg(F.count("*").alias("uses")))
    uses = uses.join(db.skus.select("sku_id", "model_id"), "sku_id").join(db.models.select("model_id", "brand_id"), "model_id")
    used = lambda key: uses.groupBy(F.col(key).alias("row_id")).agg(F.sum("uses").alias("blockers"))

    return (
        _impact("providers", db.providers.select("provider_id"), removed=count(db.purchase_orders, "provider_id", "removed"))
        .unionByName(_impact("branches", db.branches.select("branch_id"), by_branch, count(ordered.select("po_id", "branch_id").distinct(), "branch_id", "blockers")))
        .unionByName(_impact("sellers", db.sellers.select("seller_id"), by_seller))
        .unionByName(_impact("shoppers", db.shoppers.select("shopper_id"), blockers=count(db.tickets, "shopper_id", "blockers")))
        .unionByName(_impact("models", db.models.select("model_id"), blockers=used("model_id")))
        .unionByName(_impact("brands", db.models.select("brand_id").distinct(), count(db.models, "brand_id", "removed"), used("brand_id")))
    )


def _impact(table: str, ids: DataFrame, removed: DataFrame | None = None, blockers: DataFrame | None = None) -> DataFrame:
    rows = ids.toDF("row_id")
    for name, counts in (("removed", removed), ("blockers", blockers)):
        rows = rows.withColumn(name, F.lit(None)) if counts is None else rows.join(counts, "row_id", "left")
        rows = rows.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return rows.select(F.lit(table).alias("table_name"), "row_id", "removed", "blockers", (F.col("blockers") == 0).alias("allowed"))


def _without(db: RetailTables, table: str, column: str, gone: DataFrame) -> DataFrame:
    """The table's rows whose ``column`` is not in ``gone(id)``."""
    rows = db.table(table)
    return rows.withColumn("id", F.col(column)).join(gone, "id", "left_anti").select(rows.columns)
