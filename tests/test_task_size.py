"""Tasks keep their size when tables grow: more rows lead to more partitions, not to larger ones."""

import re

import pytest
from pyspark.sql import functions as F

from builders import branch, db_on_disk, line, model, seller, shopper, stock, ticket, variant
from huarache.operators import partitions
from huarache.plans import integrity, replenishment, sales, summaries
from huarache.plans.key_changes import change_keys
from huarache.plans.restore import restore_snapshot
from huarache.schema import SCHEMAS
from huarache.sources.snapshot import SnapshotStore

ROWS = 400


@pytest.fixture
def db(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 20)
    lines = [line(n, 1 + n % 3, 1) for n in range(ROWS)]
    return db_on_disk(
        spark,
        tmp_path,
        sellers=[seller(1)],
        shoppers=[shopper(1), shopper(2)],
        models=[model(1, "Bota", variants=[variant(1), variant(2), variant(3)])],
        tickets=[ticket(n, 1, 100) for n in range(ROWS)],
        ticket_lines=lines + lines[:5],
        stock_log=[],
        stock_snapshots=[],
    )


@pytest.fixture
def stocked(db):
    frames = {"stock_levels": [stock(1, 1, 1, 5), stock(2, 2, 1, 0)], "branches": [branch(1), branch(2)]}
    for name, rows in frames.items():
        db = db.with_table(name, db.spark.createDataFrame(rows, SCHEMAS[name]))
    return db


def _largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_distinct_rows_are_dealt_by_their_number(db):
    assert db.ticket_lines.count() == ROWS
    assert _largest_part(db.ticket_lines) < ROWS / 8


def test_tables_with_a_common_column_are_dealt_alike(db):
    assert db.tickets.rdd.getNumPartitions() == db.ticket_lines.rdd.getNumPartitions() > 20


def test_a_part_takes_half_a_million_rows_at_most():
    assert partitions.tasks_for(10_000_000) >= 20


def _summed_by(df):
    return re.findall(r"Aggregate \[(.*?)\]", df._jdf.queryExecution().optimizedPlan().toString())


@pytest.mark.parametrize("job", [summaries.stock_cover_by_branch, sales.rebalance_stock, replenishment.stock_transfers])
def test_sales_are_summed_by_branch_and_not_by_seller(stocked, job):
    keys = _summed_by(job(stocked))
    assert any("branch_id" in k for k in keys)
    assert not any("seller_id" in k for k in keys)


def test_monthly_sales_are_summed_by_branch_and_not_by_seller(stocked, monkeypatch):
    summed = []
    monkeypatch.setattr(replenishment, "stored", lambda df, name: summed.extend(_summed_by(df)) or df)
    replenishment.restock_forecast(stocked)
    assert any("branch_id" in k for k in summed)
    assert not any("seller_id" in k for k in summed)


def test_numbered_rows_are_dealt_by_their_number(db):
    numbered = integrity.assign_surrogate_keys(db)
    assert _largest_part(numbered) < ROWS / 5
    assert sorted((r.line_id, r.ticket_id) for r in numbered.collect()) == [(n + 1, n) for n in range(ROWS)]


def test_keys_are_dealt_before_they_are_counted(db, monkeypatch):
    dealt = []
    spread = partitions.spread
    monkeypatch.setattr(integrity, "spread", lambda df, *columns, rows=0: dealt.append(rows) or spread(df, *columns, rows=rows))
    found = {(r.table_name, r.key_value, r.rows) for r in integrity.check_primary_keys(db).collect()}
    assert found == {("ticket_lines", f"{n}|{1 + n % 3}", 2) for n in range(5)}
    assert max(dealt) == 2 * ROWS + 5


def _files(rows):
    return rows.select(F.input_file_name()).distinct().count()


def test_restored_rows_are_written_in_parts_of_bounded_size(spark, db, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    try:
        spark.conf.set(size, "200b")
        restore_snapshot(db, store)
    finally:
        spark.conf.set(size, before)
    written = store.snapshot("ticket_lines")
    assert written.count() == ROWS
    assert _files(written) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_new_ids_are_looked_up_in_parts_of_bounded_size(spark, db, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    asked = spark.createDataFrame([("shoppers", 1, 11), ("shoppers", 2, 12)], "table_name string, old_id long, new_id long")
    assert {(r.old_id, r.result) for r in change_keys(db, store, asked).collect()} == {(1, "blocked"), (2, "changed")}
    written = store.snapshot("tickets")
    assert sorted((r.ticket_id, r.shopper_id) for r in written.collect()) == [(n, 1) for n in range(ROWS)]
    assert _files(written) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
