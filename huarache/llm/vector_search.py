"""Exact top-k search by inner product, pruned with statistics of vector segments.

Cut a vector into segments and keep each one's mean and deviation. The inner
product of two segments is then at most the product of the means plus that of
the deviations, times the length; equivalently, these few numbers bound the
distance of two vectors from below. The search goes from coarse to fine: a
candidate whose bound is below a score that a query's k best already reach is
dropped, the rest are bounded again with shorter segments, and what survives
is scored exactly.

Queries and candidates are dealt into blocks and every pair of blocks meets in
one task, so no task or broadcast holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
BEST = 10
SEGMENTS = (8, 32, 48)
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
RESULT = "query_id long, vec_id long, score long"


def nearest(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its ``k`` rows of ``vectors`` with the highest scores.

    Both tables have ``vec_id`` and ``embedding``. A component x counts as
    floor(1024 * x) and the score is the integer inner product, which must
    fit in 64 bits. Ties go to the smaller vec_id and a query does not find its own
    vec_id. Vectors that are null or hold null or non-finite components take no
    part; vectors of different length do not meet. Of queries that repeat a
    vec_id one is asked.
    """
    candidates, asked = _usable(vectors), _usable(queries).dropDuplicates(["vec_id"])
    cells = vectors.count() // CANDIDATES_PER_BLOCK + 1
    blocks = queries.count() // QUERIES_PER_BLOCK + 1
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = candidates.withColumn("cell", dealt(cells)).withColumn("block", every(blocks))
    right = asked.withColumn("block", dealt(blocks)).withColumn("cell", every(cells))
    keys = ["size", "cell", "block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(lambda c, q: _search(c, q, k), RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of the ``k`` best rows for each query; both arrays hold whole numbers."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # Doubles hold whole numbers below 2**53 exactly; beyond, Python's own score what is left.
    exact = float if np.abs(vectors).max(initial=0) * np.abs(queries).sum(axis=1).max(initial=0) < 2**53 else _whole
    levels = [(segment_statistics(vectors, s), segment_statistics(queries, s)) for s in SEGMENTS if s < vectors.shape[1]]
    found = []
    for i, (query, query_id) in enumerate(zip(queries, query_ids)):
        left = survivors(vectors, query, ids != query_id, [(mine, theirs[i]) for mine, theirs in levels], k)
        scores = vectors[left] @ query if exact is float else exact(vectors[left]) @ exact(query)
        # Rows are in order of vec_id, so a stable sort leaves ties to the smaller one.
        best = np.argsort(-scores, kind="stable")[:k]
        found += [(int(query_id), int(ids[left[b]]), int(scores[b])) for b in best]
    return found


def survivors(vectors: np.ndarray, query: np.ndarray, allowed: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], k: int) -> np.ndarray:
    """The rows that may be among the ``k`` best for one query, after bounding them with ever shorter segments.

    At each level the rows with the highest bounds are scored, which gives a score that ``k`` rows reach.
    """
    left, reached = np.flatnonzero(allowed), -np.inf
    for mine, theirs in levels:
        if len(left) <= 4 * k:
            break
        bounds = mine[left] @ theirs
        first = left[np.argpartition(-bounds, 4 * k - 1)[: 4 * k]]
        reached = max(reached, np.partition(vectors[first] @ query, -k)[-k])
        left = left[bounds + np.abs(bounds) * 1e-9 + 1 >= reached - abs(reached) * 1e-9]
    return left


def _whole(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that products of two rows bound the inner product."""
    columns = []
    for part in np.array_split(vectors, segments, axis=1):
        columns += [part.mean(axis=1) * part.shape[1] ** 0.5, part.std(axis=1) * part.shape[1] ** 0.5]
    return np.stack(columns, axis=1)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")).cast("double"))
    return rows.select(F.col("vec_id").cast("long"), whole.alias("embedding"), F.size("embedding").alias("size"))


def _search(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    found = []
    if candidates.num_rows and queries.num_rows and candidates["size"][0].as_py():
        values = lambda t: t["embedding"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        found = best_matches(values(candidates), values(queries), candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), k)
    columns = zip(*found) if found else ([], [], [])
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
