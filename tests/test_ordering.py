"""Distributed numbering and ranking against brute force."""

import random

from pyspark.sql import functions as F

from huarache.operators.ordering import consecutive_ids, rank_by


def test_consecutive_ids_match_sorted_enumeration(spark):
    rng = random.Random(7)
    rows = list({(rng.randint(0, 500), rng.randint(0, 3)) for _ in range(800)})
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    got = sorted((r.a, r.b, r.n) for r in consecutive_ids(df, ["a", "b"], "n", start=10, buckets=6).collect())
    expected = sorted((a, b, i) for i, (a, b) in enumerate(sorted(rows), start=10))
    assert got == expected


def test_rank_by_counts_strictly_better_values(spark):
    rng = random.Random(3)
    values = [rng.choice([0, 0, 0, 5, 7, 7, 9]) + rng.randint(0, 20) * 10 for _ in range(500)] + [None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    got = {r.id: r.rk for r in rank_by(df, "v", "rk", buckets=4).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == len(present) + 1
        else:
            assert got[i] == 1 + sum(1 for w in present if w > v)


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("k"))
    one = sorted(tuple(r) for r in consecutive_ids(df.coalesce(1), ["k"], "n", buckets=1).collect())
    many = sorted(tuple(r) for r in consecutive_ids(df.repartition(9), ["k"], "n", buckets=9).collect())
    assert one == many


def test_many_ranges_use_binary_search(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"))
    got = sorted((r.k, r.n) for r in consecutive_ids(df, ["k"], "n", buckets=400).collect())
    keys = sorted(r.k for r in df.collect())
    assert got == [(k, i) for i, k in enumerate(keys, start=1)]
    ranked = {r.k: r.rk for r in rank_by(df.select((F.col("k") % 50).alias("k")), "k", "rk", buckets=400).collect()}
    assert ranked[49] == 1 and ranked[0] == 1 + sum(1 for k in keys if k % 50 > 0)
