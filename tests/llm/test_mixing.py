from fractions import Fraction

import numpy as np
import pytest

from huarache.llm import mixing


def mix(docs, **options):
    return {r.doc_id: r for r in mixing.mixed(docs, **options).collect()}


def test_every_source_meets_its_target(documents):
    rows = [(i, "w " * (1 + i * i % 37), s) for i, s in enumerate(["b"] * 300 + ["a"] * 200 + ["\U0001f45f"] * 90 + [None] * 60)]
    docs = documents(rows).repartition(3)
    found = mix(docs)
    assert len(found) == len(rows)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in found.values())
    by_source = {}
    for i, text, source in rows:
        total = by_source.setdefault(source, [0, 0, found[i].target, found[i].source_size])
        total[0] += len(text.split())
        total[1] += found[i].taken
    assert all(abs(taken - target) <= 1 and size == words for words, taken, target, size in by_source.values())
    assert sum(t for _, _, t, _ in by_source.values()) == pytest.approx(1.5 * sum(w for w, *_ in by_source.values()))
    assert {k: r.taken for k, r in mix(docs.repartition(5)).items()} == {k: r.taken for k, r in found.items()}
    assert {k: r.taken for k, r in mix(docs, seed=8).items()} != {k: r.taken for k, r in found.items()}


def word_targets(words, weights, budget, most_passes):
    """The same targets, set one source after the other."""
    left, open_ = min(budget, Fraction(most_passes)) * sum(words), set(range(len(words)))
    targets, weight = [Fraction(0)] * len(words), [weights[i % len(weights)] for i in range(len(words))]
    while open_:
        whole = sum(weight[i] for i in open_)
        full = {i for i in open_ if left * weight[i] >= most_passes * words[i] * whole}
        for i in full or open_:
            targets[i] = Fraction(most_passes * words[i]) if full else left * weight[i] / whole
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def set_targets(spark, words, weights, budget, most_passes, names=None):
    sources = spark.createDataFrame(list(zip(names or [f"{i:06}" for i in range(len(words))], words)), "source string, source_size long")
    rows = mixing.with_targets(sources, weights, budget, most_passes).orderBy("source").collect()
    assert all(r.source_size * r.passes + r.rest == pytest.approx(r.target, abs=0.5001) and r.passes <= most_passes for r in rows)
    return [r.target for r in rows]


def test_weights_go_by_code_point_with_null_last(spark, documents):
    # No source reaches its limit here.
    names = ["0Z", "0a", "0\uffff", "0\U0001f45f"]
    found = set_targets(spark, [800] * 4, (5, 2, 1), Fraction(1, 2), 2, names)
    assert found == [pytest.approx(1600 * w / 13) for w in (5, 2, 1, 5)]
    last = mix(documents([(1, "w " * 800, None), (2, "w " * 800, "Z"), (3, "w " * 800, "a")]), budget=Fraction(1, 2))
    assert [last[i].target for i in (2, 3, 1)] == [pytest.approx(150 * w) for w in (5, 2, 1)]


def test_targets_stop_at_the_limit_and_pass_on_the_excess(spark):
    # The first source stops at 200; the other two share the remaining 2950 words two to one.
    assert set_targets(spark, [100, 1000, 1000], (5, 2, 1), Fraction(3, 2), 2) == [200, pytest.approx(5900 / 3), pytest.approx(2950 / 3)]
    assert set_targets(spark, [0, 0], (5, 2, 1), Fraction(3, 2), 2) == [0, 0]
    assert set_targets(spark, [], (5, 2, 1), Fraction(3, 2), 2) == []
    draw = np.random.default_rng(3)
    for most in (10, 10**12):
        words = [int(w) for w in draw.integers(0, most, 400) // draw.integers(1, 50, 400)]
        for budget in (Fraction(3, 2), Fraction(7, 4), Fraction(5)):
            assert set_targets(spark, words, (5, 2, 1), budget, 2) == [pytest.approx(float(t)) for t in word_targets(words, (5, 2, 1), budget, 2)]


def test_budget_is_hit_exactly_where_a_subset_can():
    draw = np.random.default_rng(2)
    for _ in range(200):
        sizes = np.unique(draw.integers(0, 40, 6))
        counts = draw.integers(0, 5, len(sizes))
        sums = {0}
        for s, c in zip(sizes, counts):
            sums = {t + k * s for t in sums for k in range(c + 1)}
        budget = int(draw.integers(0, 300))
        taken = mixing.fit_budget(sizes, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        reached = int(taken @ sizes)
        assert reached <= budget
        if budget < 2 * sizes.max():
            assert reached == max(t for t in sums if t <= budget)


def test_odd_rows(documents):
    docs = documents([(1, None, "a"), (1, None, "a"), (2, "", None), (3, " ", None), (None, "x y", "a"), (4, "x", "a"), (4, "x", "a")])
    found = mixing.mixed(docs).collect()
    assert len(found) == 7 and sum(r.taken for r in found) == 6
    mixture = mixing.mixture(docs)
    assert mixture.columns == docs.columns and {r.doc_id for r in mixture.collect()} <= {4}
    assert mixing.mixed(documents([])).count() == 0


def test_a_document_taken_twice_appears_twice(documents):
    docs = documents([(i, f"a b {i}", s) for i, s in enumerate("abcabcabc")])
    taken = {k: r.taken // r.size for k, r in mix(docs).items()}
    found = [r.doc_id for r in mixing.mixture(docs).collect()]
    assert {i: found.count(i) for i in taken} == taken and max(taken.values()) == 2
