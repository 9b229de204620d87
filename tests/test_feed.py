"""The status feed: quarantine rules and the restock stream against row-by-row simulations."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
import simulate

from huarache import jobs
from huarache.plans import orders
from huarache.sources.snapshot import SnapshotStore
from huarache.sources.tables import RetailTables
from huarache.streaming.restock import (
    RestockProcessor,
    feed_stream,
    rejected_rows,
    restock_result,
    start_restock_stream,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "odd")


def test_quarantine_matches_simulation(spark, sample):
    feed, pos, _ = simulate.load(sample)
    expected = {(i, r["po_id"], r["seq"], r["status"], reason) for i, r, reason in simulate.classify(feed, pos) if reason}
    got = {tuple(r) for r in jobs.status_feed_quarantine(spark, sample).collect()}
    assert got == expected
    assert {r[4] for r in expected} >= {"repeat", "late"}


def _split_feed(sample, folder, parts):
    table = pq.read_table(os.path.join(sample, "po_status_feed.parquet"))
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"feed-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(path)
    return paths


def _result(df):
    return {r.stock_id: (r.qty_before, r.qty_after, r.updates) for r in df.collect()}


def test_stream_matches_simulation_in_one_batch(spark, sample):
    feed, pos, stock = simulate.load(sample)
    got = _result(jobs.restock_stream(spark, sample))
    assert got == simulate.restock(feed, pos, stock)


def test_stream_same_result_in_batches_and_across_restart(spark, sample, tmp_path):
    feed, pos, stock = simulate.load(sample)
    expected = simulate.restock(feed, pos, stock)
    db = RetailTables(spark, sample)
    source = str(tmp_path / "feed")
    staged = _split_feed(sample, str(tmp_path / "staged"), 4)
    os.makedirs(source)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "checkpoint")
    for path in staged[:2]:
        shutil.copy2(path, source)
    start_restock_stream(db, store, source, checkpoint, max_files_per_trigger=1, compact_every=3).awaitTermination()
    assert len(store.versions()) == 2
    for path in staged[2:]:
        shutil.copy2(path, source)
    start_restock_stream(db, store, source, checkpoint, max_files_per_trigger=1, compact_every=3).awaitTermination()
    assert len(store.versions()) == 4
    assert _result(restock_result(db, store)) == expected
    rejected = {(r.po_id, r.seq, r.reason) for r in rejected_rows(store).collect()}
    assert rejected == {(r["po_id"], r["seq"], reason) for _, r, reason in simulate.classify(feed, pos) if reason}
    log_ids = sorted(r.log_id for r in store.log("stock_audit", orders.AUDIT_SCHEMA).collect())
    assert log_ids == list(range(1, len(log_ids) + 1))


def test_replayed_batch_changes_nothing(spark, sample, tmp_path):
    db = RetailTables(spark, sample)
    store = SnapshotStore(spark, str(tmp_path / "store"))
    batch = spark.read.parquet(os.path.join(sample, "po_status_feed.parquet")).select("*", _position())
    step = RestockProcessor(db, store)
    step(batch, 0)
    first = _result(restock_result(db, store))
    step(batch, 0)
    assert _result(restock_result(db, store)) == first
    assert store.versions() == ["00000000000000000000"]
    # A second batch with the same rows rejects them all as repeats.
    step(batch, 1)
    assert _result(restock_result(db, store)) == first


def _position():
    from pyspark.sql import functions as F

    return F.struct(
        F.col("_metadata.file_modification_time").alias("t"),
        F.col("_metadata.file_path").alias("f"),
        F.col("_metadata.row_index").alias("i"),
    ).alias("_pos")


def test_feed_stream_declares_schema(spark, sample):
    stream = feed_stream(spark, sample, "po_status_feed.parquet")
    assert stream.isStreaming
    assert [f.name for f in stream.schema.fields][:5] == ["po_id", "seq", "status", "event_ts", "actor"]


def test_batch_restock_law(spark, sample):
    db = RetailTables(spark, sample)
    changed = orders.restock_on_confirm(db).collect()
    added = sum(r.qty_after - r.qty_before for r in changed)
    assert added > 0
    log = orders.stock_audit_log(db).collect()
    last = {}
    stock = {r.stock_id: r.qty for r in db.stock_levels.collect()}
    for r in log:
        old = int(r.message.split("cambió de")[1].split(" a ")[0])
        new = int(r.message.split(" a ")[1].split(" en ")[0])
        assert old == last.get(r.record_id, stock[r.record_id])
        last[r.record_id] = new
    assert [r.log_id for r in log] == list(range(1, len(log) + 1))
