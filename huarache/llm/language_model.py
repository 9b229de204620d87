"""Scoring documents by how much better a target language model predicts them.

Two bigram models share vocabulary, order and smoothing and differ only in the
text they count: chosen target documents, and all others. A document's score
is the difference of its cross-entropies under the two, for each token; the lower,
the more it reads like the targets. Every document is scored without its own
counts, so being a training text gives no advantage.

The counts grow with the corpus and are never held in one place. Documents are
dealt into blocks. A block sends each of its distinct n-grams once, with its
counts, to the part of the n-gram space it belongs to; the part adds up all
blocks and answers in the same order. A frequent n-gram thus costs one entry
for each block, however often it occurs, and no text travels with its n-grams.

A large corpus has as many parts as blocks, and a message from each block to
each part would be their product. So a block sends at most ``MOST_CELLS`` messages,
to wide ranges of the n-gram space. As many blocks as there are ranges share a
relay for each range, which adds them up and passes them on, divided once more.
Every relay and part holds about as much as one block. Answers return the same way.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.llm.skew import written
from huarache.llm.text import id_text

# Weight of the unigram model in each bigram estimate, as a number of observations.
PRIOR = 20.0
# A task holds the n-grams of one block at a time.
BLOCK_BYTES = 4 << 20
# Small corpora are dealt into up to SPREAD smaller blocks, so that all cores work.
LEAST_BLOCK_BYTES = 1 << 18
SPREAD = 128
# A block or relay sends at most this many messages.
MOST_CELLS = 4096

COUNTS = "sender long, part long, ids binary, target binary, background binary"
SUMS = "words long, n_target long, n_background long"
SCORE = "doc_id string, n_tokens long, target_loss double, background_loss double, loss_difference double"


def scored(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, target_loss, background_loss, loss_difference)`` for every row of ``docs``.

    ``targets(doc_id)`` names the target documents. Losses are in nats for each
    token; tokens are words in lower-case ASCII. Null and blank texts have no
    tokens and null losses. Repeated rows are scored as often as given; rows
    without a doc_id count as background. A text is counted in one piece, so the
    longest one must fit into a task's memory about thirty times.
    """
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(volume // BLOCK_BYTES, min(SPREAD, volume // LEAST_BLOCK_BYTES)) + 1
    fan = fan_out(blocks)
    ids = F.col("doc_id").cast("long")
    # The text decides too, so that rows without an id or with the same one are spread.
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    rows = docs.select(ids.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", block)
    chosen = rows.select("doc_id", "block").join(targets.select(ids.alias("doc_id")), "doc_id", "left_semi").distinct()
    rows, chosen = rows.select(id_text("doc_id"), "text", "block"), chosen.select(id_text("doc_id"), F.col("block").alias("block"))

    cells = rows.groupBy("block").cogroup(chosen.groupBy("block")).applyInPandas(lambda d, t: _block_counts(d, t, fan), COUNTS)
    answers, sums = _exchanged(cells, blocks, fan, fan)
    # Every block also hears which of its documents are targets, and the sums over all parts.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
    replies = answers.drop("ids").withColumnRenamed("sender", "block")
    replies = replies.unionByName(chosen, allowMissingColumns=True).unionByName(sums.select("*", every), allowMissingColumns=True)
    found = rows.groupBy("block").cogroup(replies.groupBy("block")).applyInPandas(_block_scores, SCORE)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def fan_out(blocks: int) -> int:
    """How many ranges each sender divides its n-grams into: the same at every step, and no more steps than needed."""
    steps = 1
    while MOST_CELLS**steps < blocks:
        steps += 1
    fan = round(blocks ** (1 / steps))
    return fan + (fan**steps < blocks)


def _exchanged(cells: DataFrame, senders: int, fan: int, ranges: int) -> tuple[DataFrame, DataFrame]:
    """The cells with every n-gram's count over all senders in place of their own, and the sums over all n-grams.

    The n-gram space is divided into ``ranges``, which ``part`` numbers.
    """
    if senders <= fan:
        parts = cells.groupBy("part")
        sums = parts.applyInPandas(_sums, SUMS).agg(*(F.sum(c).alias(c) for c in ("words", "n_target", "n_background")))
        return parts.applyInPandas(_totals, COUNTS), sums
    cells = written(cells, "ngram-counts")
    relays = cells.groupBy(F.expr(f"sender div {fan}").alias("relay"), "part")
    merged = relays.applyInPandas(lambda c: _merged(c, fan, ranges * fan), COUNTS)
    answers, sums = _exchanged(merged, -(-senders // fan), fan, ranges * fan)
    returned = answers.groupBy(F.col("sender").alias("relay"), F.expr(f"part div {fan}").alias("range"))
    return relays.cogroup(returned).applyInPandas(_returned, COUNTS), sums


def token_grams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of the texts: its text's number, its unigram and the bigram that it ends.

    N-grams are 64-bit hashes, even for unigrams and odd for bigrams. The
    first token of a text ends no bigram and has its unigram there too.
    """
    digest = xxhash.xxh64_intdigest
    each = [np.array([digest(w) for w in text.encode().lower().split()], np.uint64) for text in texts]
    sizes = np.array([len(h) for h in each], np.int64)
    hashes = np.concatenate(each)
    unigrams = hashes & ~np.uint64(1)
    bigrams = unigrams.copy()
    mixed = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[1:] >> np.uint64(7))
    bigrams[1:] = ((mixed + hashes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    bigrams[starts] = unigrams[starts]
    return np.repeat(np.arange(len(each)), sizes), unigrams, bigrams


def losses(text: np.ndarray, first: np.ndarray, unigram: np.ndarray, bigram: np.ndarray, counts: np.ndarray, own: np.ndarray, total: int, words: int) -> np.ndarray:
    """Loss of every token under one model, with the text's own counts taken off where the model has them.

    ``unigram`` and ``bigram`` index ``counts``; ``own`` holds what to take off for
    both, in two rows.
    """
    left = total - np.bincount(text, own[2], minlength=int(text[-1]) + 1)[text]
    single = counts[unigram] - own[0]
    even = (single + 1) / (left + words + 1)
    context = np.concatenate([[0], single[:-1]])
    chance = (counts[bigram] - own[1] + PRIOR * even) / (context + PRIOR)
    return -np.log(np.where(first, even, chance))


def _block_counts(docs: pd.DataFrame, targets: pd.DataFrame, fan: int) -> pd.DataFrame:
    if not len(docs):
        return pd.DataFrame(columns=["sender", "part", "ids", "target", "background"])
    text, unigrams, bigrams = token_grams(docs["text"])
    chosen = docs["doc_id"].isin(targets["doc_id"]).to_numpy()[text]
    pairs = bigrams & np.uint64(1) == 1
    ids, place = np.unique(np.concatenate([unigrams, bigrams[pairs]]), return_inverse=True)
    chosen = np.concatenate([chosen, chosen[pairs]])
    target = np.bincount(place[chosen], minlength=len(ids))
    background = np.bincount(place[~chosen], minlength=len(ids))
    return _cells(docs["block"].iloc[0], ids, target, background, range(fan), fan)


def _cells(sender: int, ids: np.ndarray, target: np.ndarray, background: np.ndarray, parts: range, ranges: int) -> pd.DataFrame:
    """Sorted n-grams with their counts, one row for each of the ``parts`` that has any."""
    # Parts are equal ranges of the hashes, so each one's share is a slice.
    limits = np.searchsorted(ids, np.array([(p << 64) // ranges for p in parts], np.uint64)).tolist() + [len(ids)]
    cells = [(p, slice(a, b)) for p, a, b in zip(parts, limits, limits[1:]) if a < b]
    return pd.DataFrame(
        {
            "sender": sender,
            "part": [p for p, _ in cells],
            "ids": [_packed(np.diff(ids[at], prepend=np.uint64(0))) for _, at in cells],
            "target": [_packed(target[at]) for _, at in cells],
            "background": [_packed(background[at]) for _, at in cells],
        }
    )


def _merged(cells: pd.DataFrame, fan: int, ranges: int) -> pd.DataFrame:
    """What a relay passes on: the sums of its cells, their range divided into ``fan``."""
    ids, target, background = _added(cells)[1:]
    first = int(cells["part"].iloc[0]) * fan
    return _cells(cells["sender"].iloc[0] // fan, ids, target, background, range(first, first + fan), ranges)


def _totals(cells: pd.DataFrame) -> pd.DataFrame:
    """The cells of one part with every n-gram's count over all senders in place of the sender's own."""
    place, _, target, background = _added(cells)
    return _answered(cells, place, target, background)


def _returned(cells: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """A relay's cells with the counts that came back for what it passed on."""
    answers = answers.sort_values("part")
    _, place = np.unique(_ids(cells), return_inverse=True)
    return _answered(cells, place, _joined(answers["target"]), _joined(answers["background"]))


def _added(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each entry of the cells stands among the distinct n-grams, these, and their summed counts."""
    ids, place = np.unique(_ids(cells), return_inverse=True)
    return place, ids, *(np.bincount(place, _joined(cells[name])).astype(np.int64) for name in ("target", "background"))


def _answered(cells: pd.DataFrame, place: np.ndarray, target: np.ndarray, background: np.ndarray) -> pd.DataFrame:
    ends = np.cumsum([len(c) // 8 for c in cells["ids"]])[:-1]
    answers = {name: [_packed(c) for c in np.split(total[place], ends)] for name, total in (("target", target), ("background", background))}
    return cells[["sender", "part"]].assign(ids=None, **answers)


def _sums(cells: pd.DataFrame) -> pd.DataFrame:
    """How many different words one part has, and how often they occur in either kind of document."""
    ids = _ids(cells)
    single = ids & np.uint64(1) == 0
    counts = {f"n_{name}": [int(_joined(cells[name])[single].sum())] for name in ("target", "background")}
    return pd.DataFrame({"words": [len(np.unique(ids[single]))]} | counts)


def _block_scores(docs: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    columns = [c.split()[0] for c in SCORE.split(", ")]
    if not len(docs):
        return pd.DataFrame(columns=columns)
    text, unigrams, bigrams = token_grams(docs["text"])
    n_tokens = np.bincount(text, minlength=len(docs))
    found = pd.DataFrame({"doc_id": docs["doc_id"], "n_tokens": n_tokens})
    if not len(text):
        return found.assign(target_loss=np.nan, background_loss=np.nan, loss_difference=np.nan)
    answers = replies[replies["part"].notna()].sort_values("part")
    sums = replies[replies["words"].notna()].iloc[0]
    chosen = docs["doc_id"].isin(replies["doc_id"].dropna()).to_numpy()[text]
    first = bigrams & np.uint64(1) == 0
    ids, place = np.unique(np.concatenate([unigrams, bigrams]), return_inverse=True)
    unigram, bigram = place[: len(text)], place[len(text) :]
    own = np.stack([_repeats(text, unigram, len(ids)), np.where(first, 0, _repeats(text, bigram, len(ids))), np.ones(len(text))])
    for name, mine in (("target", chosen), ("background", ~chosen)):
        counts = _joined(answers[name]).astype(np.int64)
        loss = losses(text, first, unigram, bigram, counts, own * mine, int(sums[f"n_{name}"]), int(sums["words"]))
        with np.errstate(invalid="ignore"):
            found[f"{name}_loss"] = np.bincount(text, loss, minlength=len(docs)) / n_tokens
    found["loss_difference"] = found["target_loss"] - found["background_loss"]
    return found


def _repeats(text: np.ndarray, gram: np.ndarray, grams: int) -> np.ndarray:
    """How often each token's n-gram occurs in its text."""
    _, place, times = np.unique(text * grams + gram, return_inverse=True, return_counts=True)
    return times[place]


def _packed(values: np.ndarray) -> bytes:
    """64-bit integers with all their first bytes, then all second ones and so on.

    Most values are small, so nearly all bytes end up in long runs of zeros,
    which the shuffle's compression removes.
    """
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)


def _joined(packed: pd.Series) -> np.ndarray:
    return np.concatenate([_unpacked(c) for c in packed])


def _ids(cells: pd.DataFrame) -> np.ndarray:
    return np.concatenate([np.cumsum(_unpacked(c), dtype=np.uint64) for c in cells["ids"]])
