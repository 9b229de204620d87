"""Changing the ids of rows, with every value that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.operators.joins import hot_keys, lookup
from huarache.operators.partitions import spread
from huarache.plans.merging import IDS, REFERENCES
from huarache.schema import REPEATS
from huarache.session import stored
from huarache.sources.snapshot import SnapshotStore, new_version
from huarache.sources.tables import RetailTables

# Tables whose rows keep their id as long as another table names them.
FIXED_WHILE_NAMED = ("shoppers",)


def change_keys(db: RetailTables, store: SnapshotStore, requests: DataFrame) -> DataFrame:
    """Give rows the new ids that ``requests(table_name, old_id, new_id)`` asks for, and carry them into all that names the rows.

    Any table of ``merging.IDS`` may be named. Returns each request with its
    ``result``, the first of these that applies to the tables as given: 'unknown' (no
    row has the old id), 'taken' (a row has the new one, or a request for a
    lower old id gets it), 'blocked' (a shopper with tickets) or 'changed'; and
    ``carried``, the distinct rows of other tables that were changed along. Of requests that repeat an
    old id the one for the lowest new id counts. Tables in which an id changed are
    published as one version; if none did, nothing is written.
    """
    asked = requests.groupBy("table_name", F.col("old_id").cast("bigint").alias("old_id")).agg(F.min("new_id").cast("bigint").alias("new_id"))
    named_by: dict[str, list[tuple[str, str]]] = {}
    for child, columns in REFERENCES.items():
        for column, parent in columns.items():
            named_by.setdefault(parent, []).append((child, column))

    parts = []
    for table, (key, *_) in IDS.items():
        own = asked.where(F.col("table_name") == table)
        ids = spread(db.raw(table).select(F.col(key).alias("id")), "id", rows=db.rows_dealt_with(table)).distinct()
        for side in ("old", "new"):
            own = own.join(ids.select(F.col("id").alias(f"{side}_id"), F.lit(True).alias(f"{side}_exists")), f"{side}_id", "left")
        own = own.withColumn("carried", F.lit(0).cast("bigint"))
        for child, column in named_by.get(table, []):
            own = _with_more(own, db.table(child).select(F.col(column).alias("old_id")))
        if table == "stock_levels":
            # An order counts once, however many of its items name the stock row.
            own = _with_more(own, db.order_items.select("po_id", F.col("stock_id").alias("old_id")).distinct())
        parts.append(own)
    judged = parts[0]
    for part in parts[1:]:
        judged = judged.unionByName(part)
    known = F.array(*map(F.lit, IDS))
    judged = judged.unionByName(asked.where(~F.array_contains(known, F.col("table_name"))), allowMissingColumns=True)

    reason = (
        F.when(F.col("old_exists").isNull(), "unknown")
        .when(F.col("new_exists") | F.col("new_id").isNull(), "taken")
        .when(F.col("table_name").isin(*FIXED_WHILE_NAMED) & (F.col("carried") > 0), "blocked")
        .otherwise("changed")
    )
    judged = judged.withColumn("result", reason)
    winners = judged.where("result = 'changed'").groupBy("table_name", "new_id").agg(F.min("old_id").alias("first"))
    judged = judged.join(winners, ["table_name", "new_id"], "left")
    judged = judged.withColumn("result", F.when((F.col("result") == "changed") & (F.col("first") != F.col("old_id")), "taken").otherwise(F.col("result")))
    carried = F.when(F.col("result") == "changed", F.col("carried")).otherwise(0).cast("bigint").alias("carried")
    found = stored(judged.select("table_name", "old_id", "new_id", "result", carried), "key-changes")
    _write_changed(db, store, found.where("result = 'changed'"))
    return found


def _with_more(own: DataFrame, names: DataFrame) -> DataFrame:
    """``own`` with the rows of ``names(old_id)`` added to what is carried; they are counted before they meet."""
    more = names.groupBy("old_id").agg(F.count("*").alias("more"))
    return own.join(more, "old_id", "left").withColumn("carried", F.col("carried") + F.coalesce("more", F.lit(0))).drop("more")


def _write_changed(db: RetailTables, store: SnapshotStore, changes: DataFrame) -> None:
    changed = {r.table_name for r in changes.select("table_name").distinct().collect()}  # at most one for each table
    new_ids = lambda table, old, new: changes.where(F.col("table_name") == table).select(F.col("old_id").alias(old), F.col("new_id").alias(new))
    version, paths = new_version(), {}
    for name in dict.fromkeys([*IDS, *REFERENCES]):
        own = {IDS[name][0]: name} if name in IDS else {}
        columns = {c: parent for c, parent in (own | REFERENCES.get(name, {})).items() if parent in changed}
        holds_items = name == "purchase_orders" and "stock_levels" in changed
        if not columns and not holds_items:
            continue
        rows = db.table(name)
        if holds_items:
            items = db.order_items.select("po_id", "stock_id").join(new_ids("stock_levels", "stock_id", "to"), "stock_id")
            moves = items.groupBy("po_id").agg(F.map_from_entries(F.collect_set(F.struct("stock_id", "to"))).alias("moves"))
            moved = lambda item: F.coalesce(F.col("moves")[item.stock_id], item.stock_id)
            rows = rows.join(moves, "po_id", "left").withColumn(
                "lines", F.transform("lines", lambda x: F.when(x.isNotNull() & x.stock_id.isNotNull(), x.withField("stock_id", moved(x))).otherwise(x))
            )
        for column, parent in columns.items():
            to = new_ids(parent, column, "to")
            if parent in REPEATS and name in REPEATS and column != REPEATS[name][0]:
                # Many ids may have changed, and some of them, such as the walk-in shopper's, are in a large share of the rows.
                rows = lookup(rows, to, column, hot_keys(db.raw(name), column), db.rows_dealt_with(name))
            else:
                rows = rows.join(to, column, "left")
            rows = rows.withColumn(column, F.coalesce("to", column)).drop("to")
        paths[name] = store.write(name, rows.select(db.table(name).columns), version)
    if paths:
        store.publish(version, paths)
