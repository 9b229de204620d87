"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing every pair of fingerprints is out of reach, so the search uses the
generalised pigeonhole principle: split the 64 bits into parts and give part
``i`` a threshold ``t[i]`` with ``sum(t) = max_bits - parts + 1``. Two
fingerprints within ``max_bits`` then lie within ``t[i]`` in at least one
part; a threshold of -1 leaves a part out. Bits that go together share a part,
and the thresholds are those with the fewest expected candidates.

The other bits are again within ``max_bits``, so inside each part the same
split is made once more. A bucket thus fixes about half of the bits, and
fingerprints seldom meet in one by chance.

A fingerprint that meets no other one in any bucket is settled there. The rest
are verified without comparing the members of a group pair by pair: two
fingerprints differ by at most ``max_bits`` exactly if some 64-bit word is
within half that distance of both. No word is near more than a fixed number
of fingerprints, so a group of copies of any size costs as much for each
member as any other document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huarache.llm.components import connected_components
from huarache.llm.skew import lookup, written
from huarache.llm.text import id_text

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
PARTS = 3
PROBES = 256
MAP_BITS = 1 << 26
PAGE_BITS = 32_768


def near_duplicate_components(
    docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS, parts: int = PARTS
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits (an even number); ``component_id`` is the smallest doc_id that a
    document reaches over links, its own included. Null and empty texts and
    those of white space have fingerprint zero and link like any other. Rows
    without a doc_id link nothing and take the component of equal
    fingerprints, if there is one. Repeated rows are returned as often as given.
    """
    if max_bits % 2 or parts < 3:
        raise ValueError("max_bits must be even and parts at least 3")
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(
        prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints"
    )
    labels = connected_components(_links(_candidates(distinct, max_bits, parts), max_bits))
    named = distinct.join(labels, distinct.first_id == labels.node, "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id")
    )
    return lookup(prints, written(named, "named-fingerprints"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest doc_id.

    Rows without a doc_id stay, as nothing can name them; of rows that
    repeat a doc_id one stays.
    """
    kept = near_duplicate_components(docs, **options).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: the SimHash of each whole text as a signed 64-bit integer."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.fromiter((simhash(text, shingle_words) for text in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": found.view(np.int64)})

    found = docs.select(id_text("doc_id"), "text").mapInPandas(hashed, "doc_id string, bits long")
    return found.select(F.col("doc_id").cast("long"), "bits")


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit ``i`` is set if it is set in over half of the hashes of the text's shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 65_536):
        chunk = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(chunk, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def correlated_parts(together: np.ndarray, total: int, parts: int, bits: Sequence[int] = range(BITS)) -> list[list[int]]:
    """Deal ``bits`` into parts of near equal size, each around the bits that go together most.

    ``together[i, j]`` counts fingerprints with both bits set.
    """
    share = together / max(total, 1)
    single = np.diag(share)
    spread = np.sqrt(np.maximum(single * (1 - single), 1e-12))
    tie = np.abs(share - np.outer(single, single)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    left, dealt = list(bits), []
    for i in range(parts):
        part = [max(left, key=lambda b: (tie[b, left].sum(), -b))]
        left.remove(part[0])
        while len(part) < (len(bits) + i) // parts:
            part.append(max(left, key=lambda b: (tie[b, part].sum(), -b)))
            left.remove(part[-1])
        dealt.append(part)
    return dealt


def allocate_thresholds(candidates: Sequence[Sequence[float]], widths: Sequence[int], max_bits: int) -> list[int]:
    """The thresholds with the least work whose sum is ``max_bits - parts + 1``.

    ``candidates[i][t]`` is the expected number of fingerprints within ``t``
    bits of one in part ``i``. A threshold also costs the buckets it probes.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for near, width in zip(candidates, widths):
        costs = {-1: 0.0} | {t: near[t] + sum(math.comb(width, k) for k in range(t + 1)) for t in range(max_bits + 1)}
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in costs.items():
                if used + t not in following or cost + more < following[used + t][0]:
                    following[used + t] = (cost + more, [*chosen, t])
        best = following
    return best[max_bits - len(widths) + 1][1]


def _candidates(distinct: DataFrame, max_bits: int, parts: int) -> DataFrame:
    """The fingerprints that share a probed bucket with another one.

    Shared buckets are marked in a map of ``MAP_BITS`` bits, whatever the number
    of documents. Two buckets on one bit only cause needless verification.
    """
    probes = _probes(distinct, max_bits, parts)
    value = lambda fixed, flips: F.col("bits").bitwiseAND(F.lit(fixed)).bitwiseXOR(F.lit(flips))
    probe = (F.struct(F.lit(k).alias("part"), value(f, x).alias("value"), F.lit(not x).alias("own")) for k, f, x in probes)
    buckets = distinct.select(F.explode(F.array(*probe)).alias("probe")).select("probe.*")
    shared = buckets.groupBy("part", "value").agg(F.count("*").alias("n"), F.bool_or("own").alias("own")).where("n > 1 and own")
    place = lambda part, value: F.pmod(F.xxhash64(part, value), F.lit(MAP_BITS))
    pages = (
        shared.select(place("part", "value").alias("place"))
        .groupBy(F.expr(f"place div {PAGE_BITS}").alias("page"))
        .agg(F.bitmap_construct_agg(F.col("place") % PAGE_BITS).alias("bits"))
        .collect()
    )
    marked = np.zeros((MAP_BITS // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for row in pages:
        marked[row.page] = np.frombuffer(row.bits, np.uint8)
    sent = distinct.sparkSession.sparkContext.broadcast(marked.reshape(-1))

    def meeting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch.iloc[:, 2:].to_numpy()
            yield batch.iloc[:, :2][((sent.value[at >> 3] >> (at & 7)) & 1).any(axis=1)]

    places = (place(F.lit(k), value(f, x)).alias(f"place{i}") for i, (k, f, x) in enumerate(probes))
    return distinct.select("bits", "first_id", *places).mapInPandas(meeting, "bits long, first_id long")


def _probes(distinct: DataFrame, max_bits: int, parts: int) -> list[tuple[int, int, int]]:
    """``(part, fixed bits, flipped bits)`` of every bucket that a fingerprint probes."""
    together, total = _bits_together(distinct)
    outer = correlated_parts(together, total, parts)
    limits = allocate_thresholds(
        _expected_candidates(distinct, [((), 0, part) for part in outer], max_bits), [len(p) for p in outer], max_bits
    )
    used = [(part, limit) for part, limit in zip(outer, limits) if limit >= 0]
    inner = [correlated_parts(together, total, parts, sorted(set(range(BITS)) - set(part))) for part, _ in used]
    near = _expected_candidates(distinct, [(p, t, sub) for (p, t), subs in zip(used, inner) for sub in subs], max_bits)
    probes = []
    for i, ((part, limit), subs) in enumerate(zip(used, inner)):
        sub_limits = allocate_thresholds(near[i * parts : (i + 1) * parts], [len(s) for s in subs], max_bits)
        for j, (sub, sub_limit) in enumerate(zip(subs, sub_limits)):
            fixed = _mask([*part, *sub])
            probes += [(i * parts + j, fixed, x ^ y) for x in _flips(part, limit) for y in _flips(sub, sub_limit)]
    return probes


def _links(candidates: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` between first ids, joining all fingerprints within ``max_bits`` of each other."""
    middles = F.explode(F.array(*(F.col("bits").bitwiseXOR(F.lit(m)) for m in _flips(range(BITS), max_bits // 2))))
    smallest = F.expr("min(b) over (partition by middle)")
    return candidates.select(F.col("first_id").alias("b"), middles.alias("middle")).select(smallest.alias("a"), "b").where("a < b")


def _flips(bits: Sequence[int], most: int) -> list[int]:
    """All masks with at most ``most`` of ``bits`` set; none for -1."""
    return [_mask(chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _mask(bits: Sequence[int]) -> int:
    """The bits as a signed 64-bit integer."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _bits_together(distinct: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints have bits i and j set, for all i and j, and how many there are."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((BITS, BITS))
        for batch in batches:
            rows = np.unpackbits(batch["bits"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            rows = rows.astype(np.float32)
            sums += rows.T @ rows
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": sums.reshape(-1).astype(np.int64)})

    found = np.zeros(BITS * BITS)
    for row in distinct.select("bits").mapInPandas(counted, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        found[row.pair] = row.n
    return found.reshape(BITS, BITS), distinct.count()


def _expected_candidates(
    distinct: DataFrame, cases: Sequence[tuple[Sequence[int], int, Sequence[int]]], max_bits: int
) -> list[list[float]]:
    """For each case and threshold, how many fingerprints lie that near to one of ``PROBES`` evenly drawn ones.

    A case ``(outer, limit, part)`` counts distances in ``part`` among those
    within ``limit`` in ``outer``.
    """
    drawn = np.array([r.bits for r in distinct.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(PROBES).collect()], np.int64)
    masks = [(np.int64(_mask(outer)), limit, np.int64(_mask(part))) for outer, limit, part in cases]

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near = np.zeros((len(masks), max_bits + 1), np.int64)
        for batch in batches:
            for start in range(0, len(batch), 4096):
                apart = batch["bits"].to_numpy()[start : start + 4096, None] ^ drawn
                for i, (outer, limit, part) in enumerate(masks):
                    within = apart if not outer else apart[_distance(apart, outer) <= limit]
                    far = _distance(within, part)
                    near[i] += [np.count_nonzero(far <= t) for t in range(max_bits + 1)]
        yield pd.DataFrame({"cell": np.arange(near.size), "n": near.reshape(-1)})

    found = np.zeros(len(masks) * (max_bits + 1))
    for row in distinct.select("bits").mapInPandas(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        found[row.cell] = row.n
    return (found.reshape(len(masks), -1) / max(len(drawn), 1)).tolist()


def _distance(apart: np.ndarray, mask: np.int64) -> np.ndarray:
    return np.bitwise_count((apart & mask).view(np.uint64))
