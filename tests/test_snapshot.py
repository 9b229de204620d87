"""The versioned store publishes whole versions and ignores unpublished writes."""

from huarache.sources.snapshot import SnapshotStore, batch_version, new_version


def test_unpublished_writes_are_invisible(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    assert store.snapshot("t") is None
    v1 = new_version()
    path = store.write("t", spark.range(3), v1)
    assert store.snapshot("t") is None
    store.publish(v1, {"t": path})
    assert store.snapshot("t").count() == 3
    v2 = new_version()
    store.write("t", spark.range(10), v2)
    assert store.snapshot("t").count() == 3
    v3 = new_version()
    store.publish(v3, {"t": store.write("t", spark.range(5), v3)}, {"log": store.write("log", spark.range(2), v3)})
    assert store.snapshot("t").count() == 5
    assert store.log("log", "id long").count() == 2
    assert store.versions() == sorted([v1, v3])


def test_what_a_writer_keeps_of_the_log_is_bounded(spark, tmp_path, monkeypatch):
    store = SnapshotStore(spark, str(tmp_path))
    assert not store.has_version(batch_version(0))
    reads = []
    published = store._published
    monkeypatch.setattr(store, "_published", lambda: reads.append(1) or published())
    for batch in range(9):
        version, rows = batch_version(batch), spark.range(batch, batch + 1)
        assert not store.has_version(version)
        if batch % 3 == 2:
            logs, bases = {}, {"log": store.write("log", store.log("log", "id long").union(rows), version)}
        else:
            logs, bases = {"log": store.write("log", rows, version)}, {}
        store.publish(version, {"last": store.write("last", rows, version)}, logs, bases)
        assert len(store._entries()) <= 4
    assert not reads
    for reader in (store, SnapshotStore(spark, str(tmp_path))):
        assert sorted(r.id for r in reader.log("log", "id long").collect()) == list(range(9))
        assert [r.id for r in reader.snapshot("last").collect()] == [8]
        assert len(reader._entries()) == 2 and len(reader.versions()) == 9
        assert reader.has_version(batch_version(8)) and reader.has_version(batch_version(1)) and not reader.has_version(batch_version(9))
