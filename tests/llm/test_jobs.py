"""The corpus jobs choose the rows and columns that they say, and the pipeline's stages take effect."""

import math
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from huarache.llm import jobs

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, base):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def repeated_words(found):
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})


def test_quality_follows_its_base_rules(spark, base, texts):
    rows = jobs.document_quality(spark, base).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        found = WORD.findall(texts[r.doc_id])
        assert (r.n_words, r.n_repeat_words) == (len(found), repeated_words(found))
        assert r.base_failed == (len(found) < 50 or 100 * r.n_repeat_words > 50 * len(found))
        assert not (r.base_failed and r.kept)
    kept = sum(r.kept for r in rows)
    assert {r.kept for r in jobs.quality_rule_ablation(spark, base).where("policy = 'standard' and version = 2").collect()} == {kept}


def test_nearest_vectors_of_every_hundredth(spark, base):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect() if usable(r.embedding)}
    expected = set()
    for q in (i for i in rows if i % 100 == 0):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))[:10]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, base).collect()} == expected


def test_pipeline_encodes_the_mix_of_good_documents_without_copies(spark, base, texts):
    found = corpus_pipeline.run(spark, base).collect()
    good = {r.doc_id for r in jobs.document_quality(spark, base).where("kept").collect()}
    taken = Counter(r.doc_id for r in found)
    assert taken and set(taken) <= good and max(taken.values()) <= 2
    groups = {r.doc_id: r.fingerprint for r in jobs.near_duplicate_documents(spark, base).collect()}
    assert len({groups[i] for i in taken}) == len(taken)
    n_tokens = {r.doc_id: r.n_tokens for r in jobs.byte_bpe_round_trip(spark, base).collect()}
    assert all(len(r.ids) == n_tokens[r.doc_id] for r in found)
