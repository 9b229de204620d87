"""Jobs give the same result whether a table is one file or a folder of part files."""

import os

import pytest

from huarache import jobs
from huarache.session import new_run_dir
from huarache.sources.tables import read_table

TABLES = ("po_status_feed", "purchase_orders", "stock_levels", "tickets")


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The small tables as folders of three part files each, the first file being the newest."""
    target = tmp_path_factory.mktemp("parts")
    for name in TABLES:
        path = target / f"{name}.parquet"
        rows = read_table(spark, f"{data_root}/sf0.001", name)
        rows.repartitionByRange(3, rows.columns[0]).write.parquet(str(path))
        for age, part in enumerate(sorted(path.glob("part-*"))):
            os.utime(part, (1_700_000_000 - 100 * age,) * 2)
    return str(target)


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_ticket_stream(spark, data_root, folders):
    found = rows(jobs.ticket_ingest_stream(spark, folders))
    assert found == rows(jobs.ticket_ingest_stream(spark, f"{data_root}/sf0.001"))
    assert len(found) == read_table(spark, folders, "tickets").distinct().count() > 0


def test_restock_stream_rejects_what_the_batch_job_rejects(spark, folders):
    from huarache.sources.snapshot import SnapshotStore
    from huarache.sources.tables import RetailTables, stream_path
    from huarache.streaming.restock import rejected_rows, run_restock_stream

    work = new_run_dir(spark, "layout-test")
    changed = run_restock_stream(RetailTables(spark, folders), stream_path(folders, "po_status_feed"), work)
    assert changed.count() > 0
    columns = ["po_id", "seq", "status", "reason"]
    rejected = rejected_rows(SnapshotStore(spark, f"{work}/store")).select(columns)
    assert rows(rejected) == rows(jobs.status_feed_quarantine(spark, folders).select(columns))
