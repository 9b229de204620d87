"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Spark lays the vectors out so that neighbours lie together and cuts the order
into tiles of equal size. Each tile is packed sort-tile-recursively into an
R-tree: rows are sorted along one coordinate and cut into tiles, these along the
next, until a leaf holds few rows; with dozens of coordinates, two tiles for each
sort are enough. The smallest and largest value of every coordinate in a node
bound all inner products with its rows from both sides. An anchor takes nodes
from a queue, highest bound first, and leaves out those outside the scores that
it looks for and those below the worst one it would still keep.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.llm.skew import written
from huarache.operators.grouping import top_per_group

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of its positive.
LOWEST, HIGHEST = 50, 95
TILE_ROWS = 16_384
LEAF_ROWS = 256
ANCHORS_PER_BLOCK = 4_096
LAYOUT_COORDINATES = 24
ANY_SCORE = (-np.inf, np.inf)

HITS = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def mined(vectors: DataFrame, anchors: str) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows where ``anchors`` holds.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A component x counts as
    floor(256 * x); the score is the integer inner product and must fit in 64
    bits. An anchor's positives are the ``POSITIVES`` best other rows of its label; for each,
    the ``NEGATIVES`` best rows of other labels that score between ``LOWEST`` and ``HIGHEST``
    percent of it are returned. Ties go to the smaller vec_id. Rows without vec_id, label or vector, or
    with null or non-finite components, take no part; vectors of different
    length do not meet. Of rows that repeat a vec_id the least one takes part.
    """
    packed = _laid_out(_usable(vectors))
    # New names for the same columns, since Spark cannot group a table with a part of itself.
    asked = packed.where(anchors).select(*(F.col(c).alias(c) for c in ("vec_id", "label", "whole", "size")))
    nothing = F.array().cast("array<long>")
    positives = _searched(packed, asked.select("*", nothing.alias("positive_ids"), nothing.alias("positive_scores")), POSITIVES)
    best = written(top_per_group(positives, ["anchor_id"], [F.desc("score"), F.col("vec_id")], POSITIVES), "positives")
    found = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("vec_id", "score"))).alias("best"))
    windows = asked.join(found, "vec_id").select(*asked.columns, F.col("best.vec_id").alias("positive_ids"), F.col("best.score").alias("positive_scores"))
    negatives = top_per_group(_searched(packed, windows, NEGATIVES), ["anchor_id", "positive_id"], [F.desc("score"), F.col("vec_id")], NEGATIVES)
    return negatives.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


class RTree:
    """The rows of one tile in leaves of neighbours, with the bounds of every node.

    The label is the first coordinate to sort by, so that most nodes hold one label.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self._children: list[tuple[int, int] | None] = []
        self._rows: list[tuple[int, int]] = []
        order = np.arange(len(ids))
        columns = np.column_stack([labels, values])
        low, high = [], []
        waiting = [(0, len(ids), None, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            node, rows = len(self._rows), order[start:end]
            if parent is not None:
                self._children[parent][side] = node
            low.append(columns[rows].min(axis=0))
            high.append(columns[rows].max(axis=0))
            self._rows.append((start, end))
            self._children.append(None)
            if end - start > LEAF_ROWS:
                width = high[node] - low[node]
                along = 0 if width[0] else int(np.argmax(width))
                order[start:end] = rows[np.argsort(columns[rows, along], kind="stable")]
                middle = (start + end) // 2
                self._children[node] = [0, 0]
                waiting += [(start, middle, node, 0), (middle, end, node, 1)]
        self._low, self._high = np.array(low), np.array(high)
        self._ids, self._labels, self._values = ids[order], labels[order], values[order]
        self.leaves_read = 0

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest inner product that each anchor can have with the rows of each node."""
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        low, high = self._low[:, 1:].T, self._high[:, 1:].T
        return above @ low + below @ high, above @ high + below @ low

    def search(
        self, anchor: np.ndarray, own_id: int, label: int, same: bool, windows: Sequence[tuple[float, float]], k: int, bounds: tuple[np.ndarray, np.ndarray]
    ) -> list[list[tuple[int, int]]]:
        """For each window of scores its ``k`` best rows as ``(-score, vec_id)``, of the anchor's label or of all others."""
        first, last = self._low[:, 0], self._high[:, 0]
        holds = (first <= label) & (label <= last) if same else (first != label) | (label != last)
        lowest, highest = bounds[0].tolist(), np.where(holds, bounds[1], -np.inf).tolist()
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        needed, most = [low for low, _ in windows], max(high for _, high in windows)
        queue = [(-highest[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            least = min(needed)
            if -bound < least or bound == np.inf:
                break
            if lowest[node] > most:
                continue
            if self._children[node]:
                for child in self._children[node]:
                    heapq.heappush(queue, (-highest[child], child))
                continue
            self.leaves_read += 1
            rows = slice(*self._rows[node])
            scores = self._values[rows] @ anchor
            near = np.flatnonzero((scores >= least) & (scores <= most) & ((self._labels[rows] == label) == same) & (self._ids[rows] != own_id))
            if not len(near):
                continue
            hits = sorted((-int(s), i) for s, i in zip(scores[near].tolist(), self._ids[rows][near].tolist()))
            for w, (low, high) in enumerate(windows):
                inside = [hit for hit in hits if needed[w] <= -hit[0] <= high][:k]
                found[w] = sorted(found[w] + inside)[:k]
                if len(found[w]) == k:
                    needed[w] = max(low, -found[w][-1][0])
        return found


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double")))
    row = F.struct(F.col("label").cast("long").alias("label"), whole.alias("whole"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*", F.size("row.whole").alias("size"))


def _laid_out(rows: DataFrame) -> DataFrame:
    """The rows in tiles of neighbours: by label, then by the coordinates in which they are above the mean.

    The range partitioning goes on to a hash, so rows that are alike fill as many tiles as they need.
    """
    rows = written(rows, "vectors")
    means = rows.agg(*(F.avg(F.get("whole", F.lit(c))) for c in range(LAYOUT_COORDINATES)), F.count("*")).first()
    sides = [F.when(F.get("whole", F.lit(c)) > mean, "1").otherwise("0") for c, mean in enumerate(means[:-1]) if mean is not None]
    keys = ["size", "label", F.concat(F.lit(""), *sides), F.xxhash64("vec_id")]
    tiles = rows.repartitionByRange(means[-1] // TILE_ROWS + 1, *keys).withColumn("tile", F.spark_partition_id())
    return written(tiles, "tiles")


def _searched(packed: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every tile for each anchor, or for each of an anchor's positives if it has any.

    Every block of anchors meets every tile in a task of its own, so no task holds all of either.
    """
    tiles = (packed.agg(F.max("tile")).first()[0] or 0) + 1
    blocks = anchors.count() // ANCHORS_PER_BLOCK + 1
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = packed.withColumn("block", every(blocks))
    right = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("tile", every(tiles))
    keys = ["size", "tile", "block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(lambda rows, asked: _hits(rows, asked, k), HITS)


def _hits(rows: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    found = list(_searched_tile(rows, asked, k)) if rows.num_rows and asked.num_rows and rows["size"][0].as_py() else []
    names = [column.split()[0] for column in HITS.split(", ")]
    return pa.table([pa.array(column, pa.int64()) for column in zip(*found)] if found else [pa.array([], pa.int64())] * len(names), names)


def _searched_tile(rows: pa.Table, asked: pa.Table, k: int) -> Iterator[tuple]:
    values, anchors = (t["whole"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1) for t in (rows, asked))
    # Doubles hold whole numbers below 2**53 exactly; beyond, Python's own are used.
    largest = float(np.abs(values.astype(float)).max()) * float(np.abs(anchors.astype(float)).sum(axis=1).max())
    kind = float if largest < 2**53 else object
    tree, anchors = RTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), values.astype(kind)), anchors.astype(kind)
    lowest, highest = tree.bounds(anchors)
    about = zip(*(asked[c].to_pylist() for c in ("vec_id", "label", "positive_ids", "positive_scores")))
    for i, (anchor_id, label, ids, scores) in enumerate(about):
        windows = [(-(-LOWEST * p // 100), HIGHEST * p // 100) for p in scores] or [ANY_SCORE]
        found = tree.search(anchors[i], anchor_id, label, not scores, windows, k, (lowest[i], highest[i]))
        for positive, score, hits in zip(ids or [None], scores or [None], found):
            for negated, vec_id in hits:
                yield anchor_id, positive, score, vec_id, -negated
