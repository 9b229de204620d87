"""The ticket ingest keeps every distinct ticket once, across batches and restarts."""

import os
import shutil

import pyarrow.parquet as pq

from huarache.streaming.tickets import read_sales, start_ticket_ingest


def test_ingest_across_restart_equals_distinct_rows(spark, data_root, tmp_path):
    sample = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(sample, "tickets.parquet"))
    staged, source = tmp_path / "staged", tmp_path / "source"
    staged.mkdir()
    source.mkdir()
    step = -(-table.num_rows // 3)
    files = []
    for k in range(3):
        path = str(staged / f"tickets-{k}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        files.append(path)
    sales, checkpoint = str(tmp_path / "sales"), str(tmp_path / "checkpoint")
    shutil.copy2(files[0], source)
    start_ticket_ingest(spark, str(source), sales, checkpoint).awaitTermination()
    first = read_sales(spark, sales).count()
    for path in files[1:]:
        shutil.copy2(path, source)
    start_ticket_ingest(spark, str(source), sales, checkpoint, max_files_per_trigger=1).awaitTermination()
    start_ticket_ingest(spark, str(source), sales, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in read_sales(spark, sales).collect())
    expected = sorted(set(tuple(r.values()) for r in table.to_pylist()))
    assert first <= len(got)
    assert got == expected
