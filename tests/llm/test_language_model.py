import math
import random
from collections import Counter

import pytest

from huarache.llm import language_model as lm


def plain_losses(rows, chosen):
    """Both losses of every document, counted with dictionaries over all others."""
    words = [(text or "").encode().lower().split() for _, text in rows]
    vocabulary = len({w for text in words for w in text})
    found = []
    for i, text in enumerate(words):
        losses = []
        for target in (True, False):
            others = [w for j, w in enumerate(words) if j != i and (rows[j][0] in chosen) == target]
            single = Counter(w for o in others for w in o)
            pairs = Counter(p for o in others for p in zip(o, o[1:]))
            even = lambda w: (single[w] + 1) / (sum(single.values()) + vocabulary + 1)
            chances = [even(text[0])] if text else []
            chances += [(pairs[a, b] + lm.PRIOR * even(b)) / (single[a] + lm.PRIOR) for a, b in zip(text, text[1:])]
            losses.append(-sum(map(math.log, chances)) / len(text) if text else None)
        found.append((rows[i][0], len(text), *losses))
    return found


def made_up_rows():
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices(["shoe", "Sandal", "boot", "the", "the", "é"], k=draw.randint(1, 40)))) for i in range(40)]
    rows += [(i, " ".join(draw.choices(["the", "rain", "RAIN", "cloud"], k=draw.randint(1, 40)))) for i in range(40, 70)]
    return [*rows, (70, None), (71, ""), (72, " \n"), (73, "unseen"), (74, rows[0][1])]


def test_matches_models_counted_in_one_place(documents, spark, monkeypatch):
    rows, chosen = made_up_rows(), {*range(0, 30), 71, 999}
    targets = spark.createDataFrame([(i,) for i in [*chosen, 3, None]], "doc_id long")
    expected = {r[0]: r for r in plain_losses(rows, chosen)}
    # One block, then several, then several that reach the parts over one relay and over more.
    for least, most in ((lm.LEAST_BLOCK_BYTES, lm.MOST_CELLS), (500, lm.MOST_CELLS), (500, 4), (500, 2)):
        monkeypatch.setattr(lm, "LEAST_BLOCK_BYTES", least)
        monkeypatch.setattr(lm, "MOST_CELLS", most)
        found = lm.scored(documents(rows), targets).collect()
        assert len(found) == len(rows)
        for r in found:
            _, n_tokens, target, background = expected[r.doc_id]
            assert r.n_tokens == n_tokens
            if n_tokens:
                assert (r.target_loss, r.background_loss) == pytest.approx((target, background))
                assert r.loss_difference == pytest.approx(target - background)
            else:
                assert r.target_loss is r.background_loss is r.loss_difference is None


def test_messages_of_a_block_do_not_grow_with_the_corpus():
    for blocks in (1, 2, 4096, 4097, 50_000, 25_000_000, 10**9):
        fan = lm.fan_out(blocks)
        steps = next(n for n in range(1, 9) if fan**n >= blocks)
        assert fan <= lm.MOST_CELLS and steps <= 3


def test_held_out_documents_are_told_apart(documents, spark):
    rows = made_up_rows()[:70]
    targets = spark.createDataFrame([(i,) for i in range(0, 40, 2)], "doc_id long")
    found = {r.doc_id: r.loss_difference for r in lm.scored(documents(rows), targets).collect()}
    held_out = [found[i] for i in range(1, 40, 2)]
    assert sum(found[i] for i in range(40, 70)) / 30 > sum(held_out) / len(held_out) + 0.5


def test_odd_tables(documents, spark):
    none = spark.createDataFrame([], "doc_id long")
    assert lm.scored(documents([]), none).count() == 0
    found = lm.scored(documents([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)]), none).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 2), (1, 2), (1, 2), (2, 0)]
    assert [r.loss_difference for r in lm.scored(documents([(2, None)]), none).collect()] == [None]
