import math

import numpy as np

from huarache.llm import vector_search


def plain(rows, k):
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows if usable(v)}
    found = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return found


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def made_up_rows():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 24))
    rows = [(i, (centres[i % 6] + draw.normal(size=24) * 0.1).tolist()) for i in range(300)]
    rows += [(i, rows[3][1]) for i in range(300, 360)]  # ties
    odd = [(360, None), (370, [None] * 24), (380, [math.nan] * 24), (390, [math.inf] + [0.0] * 23), (400, [1.0, -0.5]), (401, [0.3, 0.1])]
    return rows + odd


def test_matches_scoring_every_pair(spark, monkeypatch):
    rows = made_up_rows()
    vectors = table(spark, rows).repartition(3)
    expected = plain(rows, 10)
    assert {tuple(r) for r in vector_search.nearest(vectors, vectors.where("vec_id % 10 = 0")).collect()} == expected
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 7)
    assert {tuple(r) for r in vector_search.nearest(vectors, vectors.where("vec_id % 10 = 0")).collect()} == expected


def test_statistics_bound_the_inner_product():
    draw = np.random.default_rng(9)
    a, b = draw.integers(-900, 900, (2, 200, 64)).astype(float)
    exact, last = a @ b.T, None
    for segments in vector_search.SEGMENTS:
        bound = vector_search.segment_statistics(a, segments) @ vector_search.segment_statistics(b, segments).T
        assert (bound >= exact - 1e-6).all()
        assert last is None or bound.mean() < last.mean()
        last = bound


def test_fewer_rows_than_asked_for_and_empty_table(spark):
    few = table(spark, [(10, [1.0, 2.0]), (10, [1.0, 2.0]), (3, [2.0, 0.5])])
    found = {tuple(r) for r in vector_search.nearest(few, few.where("vec_id = 10")).collect()}
    assert found == {(10, 1, 3, 1024 * 2048 + 2048 * 512)}
    assert vector_search.nearest(few.limit(0), few.limit(0)).count() == 0


def test_most_pairs_are_dropped_before_they_are_scored(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("embedding").toPandas()
    vectors = np.floor(1024 * np.stack(rows["embedding"]).astype(float))
    kept = 0
    for q in range(0, len(vectors), 100):
        levels = [(vector_search.segment_statistics(vectors, s), vector_search.segment_statistics(vectors[q : q + 1], s)[0]) for s in vector_search.SEGMENTS]
        kept += len(vector_search.survivors(vectors, vectors[q], np.arange(len(vectors)) != q, levels, 10))
    assert kept < 0.2 * len(vectors) * len(vectors) / 100


def test_scores_beyond_the_whole_numbers_of_doubles(spark):
    base = 2.0**20
    rows = [(0, [base, 1.0]), (1, [base, 3 / 1024]), (2, [base, 2 / 1024]), (3, [base, 1 / 1024])]
    vectors = table(spark, rows)
    found = [(r.vec_id, r.score) for r in vector_search.nearest(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()]
    assert found == [(i, 2**60 + 1024 * n) for i, n in ((1, 3), (2, 2), (3, 1))]
