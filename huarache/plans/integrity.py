"""The store's declared constraints, checked as table-wide jobs.

The database enforced keys, uniqueness, references and column rules on
every write.  Parquet tables enforce none, so each rule is a job that
returns the rows breaking it: key and uniqueness checks are aggregations
by the (folded) key, reference checks are anti joins, and column rules are
one projection per table whose failures are exploded into rows.
Deletes and key changes that the database cascaded produce new table
versions in a snapshot store.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.functions.text import fold_ci_ai
from huarache.operators.ordering import consecutive_ids
from huarache.operators.partitions import spread
from huarache.plans.relations import delete_rows
from huarache.schema import ORDER_STATUSES
from huarache.sources.snapshot import SnapshotStore, new_version
from huarache.sources.tables import RetailTables, drop_repeats

# ----------------------------------------------------------------------- keys

PRIMARY_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("municipalities", ("mun_code",)),
    ("branches", ("branch_id",)),
    ("sellers", ("seller_id",)),
    ("providers", ("provider_id",)),
    ("models", ("model_id",)),
    ("models.variants", ("sku_id",)),
    ("stock_levels", ("stock_id",)),
    ("shoppers", ("shopper_id",)),
    ("tickets", ("ticket_id",)),
    ("ticket_lines", ("ticket_id", "sku_id")),
    ("purchase_orders", ("po_id",)),
    ("po_status_feed", ("seq",)),
)


def _key_source(db: RetailTables, table: str) -> DataFrame:
    if table == "models.variants":
        return db.raw("models").select(F.explode("variants").alias("v")).select("v.sku_id")
    return db.raw(table)


def check_primary_keys(db: RetailTables) -> DataFrame:
    """Key values held by more than one stored row, and per table the rows with a null key part."""
    parts = []
    for table, cols in PRIMARY_KEYS:
        df = _key_source(db, table)
        has_null = F.lit(False)
        for c in cols:
            has_null = has_null | F.col(c).isNull()
        # Nearly all keys differ, so they are dealt out before they are counted. Rows without a
        # key would all meet in one task and are added up apart.
        keyed = spread(df.select(*cols).filter(~has_null), *cols, rows=db.rows_dealt_with(table))
        repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
        # Keys are counted by their own types; only those that break the rule are written as text.
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
        parts.append(repeated.select(F.lit(table).alias("table_name"), key.alias("key_value"), "rows"))
        no_key = F.lit(None).cast("string").alias("key_value")
        parts.append(df.filter(has_null).select(F.lit(table).alias("table_name"), no_key, F.lit(1).cast("bigint").alias("rows")))
    return _union(parts).groupBy("table_name", "key_value").agg(F.sum("rows").alias("rows"))


UNIQUE_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("shoppers", "shopper_id", ("email",)),
    ("sellers", "seller_id", ("email",)),
    ("providers", "provider_id", ("email",)),
    ("models", "model_id", ("name",)),
    ("municipalities", "mun_code", ("state_code", "mun_name")),
)


def check_unique_ci_ai(db: RetailTables) -> DataFrame:
    """Values of unique columns that clash once case and accents are ignored.

    A value with a missing part never clashes.  A clash is a folded value
    held by at least two different ids.  Ids are counted distinct, so the
    stored rows are read as they are, without removing repeats first.
    """
    parts = []
    for table, id_col, cols in UNIQUE_RULES:
        df = db.raw(table)
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        folded = F.concat_ws("|", *[fold_ci_ai(c) for c in cols])
        clashes = (
            df.filter(complete)
            .groupBy(folded.alias("folded_value"))
            .agg(F.count_distinct(id_col).alias("ids"))
            .filter(F.col("ids") >= 2)
        )
        parts.append(
            clashes.select(
                F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("column_name"), "folded_value", "ids"
            )
        )
    return _union(parts)


def _references(db: RetailTables) -> list[tuple[str, str, str, DataFrame]]:
    """(child name, child table, child column, parent keys as ``value``) for every relation.

    A child column ``lines.stock_id`` names the items of an order.
    """
    sku_ids = db.skus.select(F.col("sku_id").alias("value"))
    muns = db.municipalities.select(F.col("mun_code").alias("value"))

    def keys(table: str, column: str) -> DataFrame:
        return db.raw(table).select(F.col(column).alias("value"))

    refs = [
        ("tickets.shopper_id", "tickets", "shopper_id", keys("shoppers", "shopper_id")),
        ("tickets.seller_id", "tickets", "seller_id", keys("sellers", "seller_id")),
        ("sellers.branch_id", "sellers", "branch_id", keys("branches", "branch_id")),
        ("ticket_lines.ticket_id", "ticket_lines", "ticket_id", keys("tickets", "ticket_id")),
        ("ticket_lines.sku_id", "ticket_lines", "sku_id", sku_ids),
        ("stock_levels.sku_id", "stock_levels", "sku_id", sku_ids),
        ("stock_levels.branch_id", "stock_levels", "branch_id", keys("branches", "branch_id")),
        ("purchase_orders.provider_id", "purchase_orders", "provider_id", keys("providers", "provider_id")),
        ("purchase_orders.lines.stock_id", "purchase_orders", "lines.stock_id", keys("stock_levels", "stock_id")),
        ("po_status_feed.po_id", "po_status_feed", "po_id", keys("purchase_orders", "po_id")),
    ]
    for table in ("shoppers", "branches", "sellers", "providers"):
        refs.append((f"{table}.address.mun_code", table, "address.mun_code", muns))
    refs.append(("population_counts.mun_code", "population_counts", "mun_code", muns))
    return refs


def _child_values(df: DataFrame, column: str) -> DataFrame:
    """The child values of each row (one per item for an order's items), as ``value``."""
    if column == "lines.stock_id":
        return df.select(F.explode("lines").alias("_item")).select(F.col("_item.stock_id").alias("value"))
    return df.select(F.col(column).alias("value"))


def check_foreign_keys(db: RetailTables) -> DataFrame:
    """Child values naming no parent row, with the number of child rows (or items) holding each.

    Orphans are found on the stored values (one column, anti-joined with the
    parent keys); repeats are then removed only among the rows holding an
    orphan, which is exact because identical copies hold the same values,
    and spares de-duplicating whole child tables.
    """
    parts = []
    for child, table, column, parents in _references(db):
        raw = db.raw(table)
        keys = parents.filter(F.col("value").isNotNull())
        if column == "lines.stock_id":
            items = raw.select("po_id", F.explode("lines").alias("_item")).select(
                "po_id", F.col("_item.stock_id").alias("value")
            )
            orphan_items = items.filter(F.col("value").isNotNull()).join(keys, "value", "left_anti")
            holders = drop_repeats(raw.join(orphan_items.select("po_id"), "po_id", "left_semi"), table)
            values = _child_values(holders, column).join(orphan_items.select("value"), "value", "left_semi")
        else:
            # Distinct child values first: a value held by many rows (the
            # walk-in shopper, the best-selling SKU) collapses before the join.
            orphan_values = (
                _child_values(raw, column).filter(F.col("value").isNotNull()).distinct().join(keys, "value", "left_anti")
            )
            orphan_rows = raw.withColumn("value", F.col(column)).join(orphan_values, "value", "left_semi").select(raw.columns)
            values = _child_values(drop_repeats(orphan_rows, table), column)
        counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.select(F.lit(child).alias("child"), F.col("value").cast("string").alias("value"), "rows"))
    return _union(parts)


# ----------------------------------------------------------------------- column rules

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def _failure(table: str, column: str, rule: str, failed: Column, value: Column | None, key: Column) -> Column:
    v = F.lit(None).cast("string") if value is None else value.cast("string")
    return F.when(
        failed,
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            key.cast("string").alias("row_key"),
            v.alias("value"),
        ),
    )


def _explode_failures(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    failures = F.filter(F.array(*checks), lambda f: f.isNotNull())
    return df.select(F.explode(failures).alias("f")).select("f.*")


def _failing_rows(db: RetailTables, table: str, failing: Column) -> DataFrame:
    """Distinct stored rows of ``table`` for which ``failing`` holds.

    The test runs on the stored rows and repeats are removed among the
    failing ones only: identical copies fail alike, so this is exact.
    """
    return drop_repeats(db.raw(table).filter(failing), table)


def _any(conditions: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def check_column_domains(db: RetailTables) -> DataFrame:
    """Stored values breaking declared column rules: not_null, enum, length and range.

    One row per failing (row, column, rule); ``row_key`` is the row's first
    column as text.  Each table is checked in one projection, over its
    failing rows only.
    """
    parts = []

    key = F.col("shopper_id")
    rules: list[tuple[str, str, Column, Column | None]] = [
        (c, "not_null", F.col(c).isNull(), None) for c in ("surname2", "birth_date", "phone", "sex", "email", "address")
    ]
    rules.append(("sex", "enum", ~F.col("sex").isin("F", "M"), F.col("sex")))
    for column, limit in (("first_name", 30), ("surname1", 30), ("surname2", 30), ("email", 100)):
        rules.append((column, "length", F.length(column) > limit, F.col(column)))
    for field, limit in (("street", 150), ("neighbourhood", 150), ("ext_no", 10), ("int_no", 10)):
        c = F.col("address")[field]
        rules.append((f"address.{field}", "length", F.length(c) > limit, c))
    shoppers = _failing_rows(db, "shoppers", _any([r[2] for r in rules]))
    parts.append(_explode_failures(shoppers, [_failure("shoppers", c, rule, cond, v, key) for c, rule, cond, v in rules]))

    statuses = list(ORDER_STATUSES)
    bad_status = ~F.col("status").isin(statuses)
    bad_qty = F.exists("lines", lambda x: ~x["qty"].between(SMALLINT_MIN, SMALLINT_MAX))
    orders = _failing_rows(db, "purchase_orders", _any([bad_status, bad_qty]))
    parts.append(
        _explode_failures(
            orders, [_failure("purchase_orders", "status", "enum", bad_status, F.col("status"), F.col("po_id"))]
        )
    )
    items = orders.select("po_id", F.explode("lines").alias("i")).select("po_id", "i.qty")
    parts.append(
        _explode_failures(
            items,
            [
                _failure(
                    "purchase_orders",
                    "lines.qty",
                    "range",
                    ~F.col("qty").between(SMALLINT_MIN, SMALLINT_MAX),
                    F.col("qty"),
                    F.col("po_id"),
                )
            ],
        )
    )
    feed = _failing_rows(db, "po_status_feed", bad_status)
    parts.append(
        _explode_failures(
            feed, [_failure("po_status_feed", "status", "enum", bad_status, F.col("status"), F.col("po_id"))]
        )
    )
    bad_line = ~F.col("qty").between(SMALLINT_MIN, SMALLINT_MAX)
    lines = _failing_rows(db, "ticket_lines", bad_line)
    parts.append(
        _explode_failures(lines, [_failure("ticket_lines", "qty", "range", bad_line, F.col("qty"), F.col("ticket_id"))])
    )
    bad_stock = ~F.col("qty").between(0, SMALLINT_MAX)
    stock = _failing_rows(db, "stock_levels", bad_stock)
    parts.append(
        _explode_failures(stock, [_failure("stock_levels", "qty", "range", bad_stock, F.col("qty"), F.col("stock_id"))])
    )
    long_name = F.length("name") > 40
    models = _failing_rows(db, "models", long_name)
    parts.append(
        _explode_failures(models, [_failure("models", "name", "length", long_name, F.col("name"), F.col("model_id"))])
    )
    return _union(parts)


def apply_column_defaults(df: DataFrame, defaults: Mapping[str, object], schema: T.StructType) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` omits, filled with their declared default or null.

    Columns that are present keep their values, including explicit nulls.
    """
    out = df
    for field in schema.fields:
        if field.name not in df.columns:
            out = out.withColumn(field.name, F.lit(defaults.get(field.name)).cast(field.dataType))
    return out.select(*[f.name for f in schema.fields])


# ----------------------------------------------------------------------- surrogate keys


def assign_surrogate_keys(db: RetailTables, start: int = 1) -> DataFrame:
    """Give every distinct ticket line a consecutive ``line_id`` from ``start`` in a fixed order."""
    return consecutive_ids(
        db.ticket_lines,
        ["ticket_id", "sku_id", "qty", "subtotal"],
        "line_id",
        start=start,
        sample=db.raw("ticket_lines").select("ticket_id"),
    ).select("ticket_id", "sku_id", "qty", "subtotal", F.col("line_id").cast("bigint").alias("line_id"))


# ----------------------------------------------------------------------- cascades


def _counts(rows: list[tuple[str, DataFrame, DataFrame]], removed: str, kept: str) -> DataFrame:
    parts = [
        before.agg(F.count(F.lit(1)).alias("_before"))
        .crossJoin(after.agg(F.count(F.lit(1)).alias(kept)))
        .select(F.lit(name).alias("table_name"), (F.col("_before") - F.col(kept)).alias(removed), kept)
        for name, before, after in rows
    ]
    return _union(parts)


def delete_cascade(db: RetailTables, store: SnapshotStore, branch_id: int = 2) -> DataFrame:
    """Delete the sellers of a branch, their tickets and those tickets' lines.

    Writes the three tables without the deleted rows as one version and
    returns, per table, the distinct rows deleted and kept.
    """
    delete_rows(db, store, "sellers", db.sellers.where(F.col("branch_id") == branch_id).select(F.col("seller_id").alias("id")))
    return _counts(
        [(name, db.table(name), store.snapshot(name)) for name in ("sellers", "tickets", "ticket_lines")],
        "deleted",
        "remaining",
    )


def delete_restrict(db: RetailTables, branch_id: int = 2) -> DataFrame:
    """Order items blocking the delete of a branch: items naming one of its stock rows."""
    gone_stock = db.stock_levels.filter(F.col("branch_id") == branch_id).select("stock_id")
    return (
        db.order_items.join(gone_stock, "stock_id", "left_semi")
        .groupBy("po_id", "stock_id")
        .agg(F.count(F.lit(1)).alias("items"))
        .orderBy("po_id", "stock_id")
    )


def delete_branch(db: RetailTables, store: SnapshotStore, branch_id: int = 2) -> DataFrame:
    """Delete a branch with its stock rows, sellers, tickets and lines, unless order items block it.

    Returns the blockers; when there are any, nothing is written.
    """
    delete_rows(db, store, "branches", db.branches.where(F.col("branch_id") == branch_id).select(F.col("branch_id").alias("id")))
    return delete_restrict(db, branch_id)


ADDRESS_TABLES = ("shoppers", "branches", "sellers", "providers")


def update_key_cascade(db: RetailTables, store: SnapshotStore, key_map: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """Change municipality codes and carry them into every row that refers to them.

    ``key_map`` maps old codes to new ones, as a dict (held by the caller,
    so small) or a DataFrame of ``old``/``new``.  Writes every table with the
    new codes as one version and returns the distinct rows changed per table.
    """
    spark = db.spark
    if key_map is None:
        key_map = {"09010": "09099"}
    if isinstance(key_map, DataFrame):
        mapping = key_map.select("old", "new")
    else:
        mapping = F.broadcast(spark.createDataFrame(list(key_map.items()), "old string, new string"))

    def remap(df: DataFrame, code: Column) -> DataFrame:
        return df.join(mapping, code == mapping["old"], "left")

    updated: dict[str, DataFrame] = {}
    muns = remap(db.municipalities, db.municipalities["mun_code"])
    updated["municipalities"] = muns.withColumn("_changed", F.col("new").isNotNull()).withColumn(
        "mun_code", F.coalesce("new", "mun_code")
    )
    for table in ADDRESS_TABLES:
        df = db.table(table)
        joined = remap(df, df["address"]["mun_code"])
        updated[table] = joined.withColumn("_changed", F.col("new").isNotNull()).withColumn(
            "address",
            F.when(F.col("address").isNull(), F.col("address")).otherwise(
                F.col("address").withField("mun_code", F.coalesce(F.col("new"), F.col("address")["mun_code"]))
            ),
        )
    pop = db.population_counts
    updated["population_counts"] = remap(pop, pop["mun_code"]).withColumn("_changed", F.col("new").isNotNull()).withColumn(
        "mun_code", F.coalesce("new", "mun_code")
    )

    version = new_version()
    paths = {}
    for name, df in updated.items():
        paths[name] = store.write(name, df.select(*db.table(name).columns), version)
    store.publish(version, paths)
    parts = [
        df.agg(F.count_if(F.col("_changed")).alias("rows_changed")).select(
            F.lit(name).alias("table_name"), F.col("rows_changed").cast("bigint")
        )
        for name, df in updated.items()
    ]
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
