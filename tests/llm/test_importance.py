import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from huarache.llm import importance, radix
from huarache.llm.jobs import documents_like_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain(docs, target, percent=25):
    """The same draw, one document after the other."""
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    s = Counter(bucket(r) for _, text in docs for r in runs(text)[1])
    t = Counter(bucket(r) for text in target for r in runs(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = []
    for doc_id, text in docs:
        n, found = runs(text)
        weight = sum(gain(bucket(r)) for r in found) // len(found) if found else 0
        score = None
        if doc_id is not None:
            u = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
            score = weight + math.floor(-1000 * math.log(-math.log(u)))
        rows.append((doc_id, n, len(found), weight, score))
    best = sorted((r for r in rows if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(best[: percent * len(best) // 100])}
    return Counter((*r[:1], *r[2:], ranks.get(id(r))) for r in rows)


@pytest.fixture
def short_pieces(monkeypatch):
    monkeypatch.setattr(importance, "PIECE_BYTES", 40)


def test_matches_a_plain_draw(spark, documents, short_pieces):
    # Made-up texts.
    texts = [" ".join(f"Wort{(i * k) % 17}" for k in range(i % 45)) + " ñandú, o'clock\x0b€5" for i in range(60)]
    rows = [*enumerate(texts), (100, None), (101, ""), (102, "  --  "), (103, "x" * 1000), (-5, texts[44]), (None, texts[44]), (7, texts[7]), (2**62, texts[44])]
    target = ["wort3 wort6 wort9", None, "WORT5"]
    found = importance.drawn(documents(rows), spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(tuple(r) for r in found.collect()) == plain(rows, target)


def test_job_matches_a_plain_draw(spark, data_root):
    base = f"{data_root}/odd"
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(*columns).collect()]
    expected = plain(read("documents", "doc_id", "text"), [t for (t,) in read("benchmark", "text")])
    assert Counter(tuple(r) for r in documents_like_benchmark(spark, base).collect()) == expected


def test_no_documents(spark, documents):
    assert importance.drawn(documents([]), spark.createDataFrame([], "text string")).collect() == []


def test_radix_ranks_follow_the_keys(spark, monkeypatch):
    monkeypatch.setattr(radix, "BLOCK_ROWS", 7)
    keys = [(k * 7919 % 13 - 6, v) for k, v in enumerate([5, -(2**63), 2**63 - 1, 0, 70_000, 5, 5, -1] * 9)]
    found = radix.ranked(spark.createDataFrame(keys, "a long, b long").repartition(3), ["a", "b"]).orderBy("position").collect()
    assert [r.position for r in found] == list(range(len(keys)))
    assert [(r.a, r.b) for r in found] == sorted(keys)
