"""Resampling a corpus towards a target: documents that read like it are drawn first.

Runs of one and two words are counted in a fixed number of buckets, once over
the corpus and once over the target. How much more often the target uses a
bucket is its gain; a document weighs the mean gain of its runs. Adding Gumbel
noise to the weights and taking the highest sums draws without replacement in
proportion to them; a distributed radix sort ranks the sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.llm.radix import ranked
from huarache.llm.skew import written

BUCKETS = 10_000
MOST_WORDS = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
PIECE_BYTES = 1 << 20

# A word is made of letters, digits and all characters beyond ASCII; A-Z count as a-z.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def drawn(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn and
    ranked from 1 by descending score, ties by smaller doc_id; the others have no
    rank. ``target`` needs a column ``text``. Null texts have no words and weigh 0.
    Rows that repeat a doc_id are documents of their own with the same noise. Rows
    without a doc_id have no score and are not drawn. Long texts are read in
    pieces, so memory does not grow with them.
    """
    gains = bucket_gains(_totals(docs), _totals(target))
    text = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    weighed = text.mapInArrow(lambda batches: _weighed(batches, gains), "doc_id long, n_words long, n_features long, weight long")
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), "doc_id"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((uniform + 0.5) / 2.0**32)))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "scores")

    eligible = F.coalesce((F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull(), F.lit(False))
    # Gains and noise are a thousand times the logarithm of 64-bit numbers, so no score reaches 2**20.
    order = ranked(scored.where(eligible).withColumn("descending", (1 << 20) - F.col("score")), ["descending", "doc_id"])
    most = percent * order.count() // 100
    rank = F.when(F.col("position") < most, F.col("position") + 1)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return order.withColumn("rank", rank).select(columns).unionByName(
        scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")).select(columns)
    )


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target uses each bucket, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def word_runs(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Piece by piece, the number of words in a text and the buckets of its runs of words."""
    text, start, before = text.translate(_LETTERS), 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        new = text[start:end].split()
        words = before + new
        # A checksum goes on from that of the run without its last word. Runs within ``before`` are known already.
        sums = list(map(crc32, words))
        found = [sums[len(before) :]]
        for n in range(1, MOST_WORDS):
            sums = list(map(crc32, words[n:], map(crc32, repeat(b" "), sums)))
            found.append(sums[max(0, len(before) - n) :])
        yield len(new), np.fromiter(chain.from_iterable(found), np.int64, sum(map(len, found))) % BUCKETS
        start, before = end, words[max(0, len(words) - MOST_WORDS + 1) :]


def _totals(texts: DataFrame) -> np.ndarray:
    """How often all texts use each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, runs in word_runs(text.as_py() or b""):
                    totals += np.bincount(runs, minlength=BUCKETS)
        yield pa.record_batch([np.flatnonzero(totals), totals[totals > 0]], ["bucket", "n"])

    counts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket
        totals[bucket] = n
    return totals


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = features = gain = 0
            for new, runs in word_runs(text.as_py() or b""):
                words, features, gain = words + new, features + len(runs), gain + int(gains[runs].sum())
            rows.append((words, features, gain // features if features else 0))
        counts = np.array(rows, np.int64).reshape(-1, 3)
        yield pa.record_batch([batch["doc_id"], *counts.T], ["doc_id", "n_words", "n_features", "weight"])
