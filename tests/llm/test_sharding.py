import zlib
from collections import Counter

from pyspark.sql import functions as F

from huarache.llm import sharding


def test_every_row_gets_a_shard_and_a_gapless_slot(documents):
    rows = [(i, "x" * (i % 50) + "é") for i in range(3000)] + [(5, None), (5, None), (None, "a"), (7, "")]
    found = sharding.placed(documents(rows).repartition(4)).collect()
    assert len(found) == len(rows)
    for shard in range(16):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and 120 < len(slots) < 260
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    assert len({r.shard for r in found if r.doc_id == 5}) == 1
    again = sharding.placed(documents(rows).repartition(2)).collect()
    assert Counter(again) == Counter(found)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    for shards in (16, 17):
        ids = spark.range(20_000)
        old, new = (sharding.shard_of(F.col("id"), sharding.shard_tree(n)) for n in (shards, shards + 1))
        moved = [r for r in ids.select(old.alias("old"), new.alias("new")).collect() if r.old != r.new]
        assert {r.new for r in moved} == {shards}
        assert abs(len(moved) - 20_000 / (shards + 1)) < 200


def test_weights_move_rows_only_where_they_change(spark):
    tree = sharding.shard_tree(16)
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier["region-0"]["rack-0"][2] = 3.0
    keys = spark.range(20_000)
    pairs = keys.select(sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new")).collect()
    share = Counter(r.new for r in pairs)
    assert abs(share[2] - 20_000 * 3 / 18) < 300 and abs(share[12] - 20_000 / 18) < 200
    moved = [r for r in pairs if r.old != r.new]
    # Only region 0 (shards 0 to 7) has grown, and in it only rack 0 (shards 0 to 3).
    assert {r.new // 8 for r in moved} == {0}
    assert {r.new // 4 for r in moved if r.old < 8} == {0}


def test_a_shard_without_weight_gets_nothing(spark):
    shard = sharding.shard_of(F.col("id"), {"r": {"a": {0: 1, 1: 0}, "b": {2: 0}}})
    assert {r[0] for r in spark.range(500).select(shard).collect()} == {0}


def test_empty_table_and_no_python(documents):
    frame = sharding.placed(documents([]))
    assert frame.count() == 0
    assert "Python" not in frame._jdf.queryExecution().executedPlan().toString()
