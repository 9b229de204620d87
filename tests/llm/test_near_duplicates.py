import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from huarache.llm import near_duplicates as nd
from huarache.llm.components import connected_components


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def made_up_texts():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Émile", "ÀB", "ZZ"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(60)]
    base = draw.choices(vocabulary, k=900)
    for _ in range(60):  # near copies with one or two words changed
        copy = list(base)
        for _ in range(draw.randint(0, 2)):
            copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
        texts.append(" \n".join(copy))
    return [*texts, None, "", " \t\n", "one", "One", "one two", texts[0], texts[0].upper(), "\x1c\u00a0 x"]


def test_matches_comparing_all_pairs(documents):
    texts = made_up_texts()
    rows = [(500 - i, t) for i, t in enumerate(texts)]
    prints = {i: plain_simhash(t) for i, t in rows}
    linked = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = plain_components(prints, linked)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in nd.near_duplicate_components(documents(rows)).collect()}
    assert found == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(set(expected.values())) < len(texts) - 20


def test_rows_without_id_and_repeated_rows(documents):
    docs = documents([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "other words here"), (9, "A b c d")])
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in nd.near_duplicate_components(docs).collect())
    assert found == [(0, 0), (0, 4), (4, 4), (4, 4), (9, 4)]
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "a b c d"), (0, "other words here"), (4, "a b c d")]


def test_empty_table(documents):
    assert nd.near_duplicate_components(documents([])).count() == 0
    assert nd.without_near_duplicates(documents([])).count() == 0


def test_links_are_found_over_any_two_bits(spark):
    start = 0x0123456789ABCDEF
    masks = [0, 1 << 63, 3, (1 << 40) | (1 << 5), 7 << 20]
    values = [int(np.array(start ^ m, np.uint64).view(np.int64)) for m in masks]
    distinct = spark.createDataFrame(list(zip(values, range(5))), "bits long, first_id long")
    candidates = nd._candidates(distinct, 2, 3)
    assert {r.first_id for r in candidates.collect()} >= {0, 1, 2, 3}
    labels = {r.node: r.component for r in connected_components(nd._links(candidates, 2)).collect()}
    # 7 << 20 differs from the start in three bits and from the others in more.
    assert labels == {0: 0, 1: 0, 2: 0, 3: 0}


def test_a_crowded_part_is_left_out():
    # Every fingerprint agrees in the first part, so probing it would return all of them.
    assert nd.allocate_thresholds([[1e6, 1e6, 1e6], [0.1, 0.5, 9], [5e3, 5e4, 1e5]], [21, 21, 22], 2)[0] == -1
    assert nd.allocate_thresholds([[1, 2, 3]] * 3, [21, 21, 22], 2) == [0, 0, 0]


def test_bits_that_go_together_share_a_part():
    rows = np.random.default_rng(1).integers(0, 2, (2000, 64)).astype(float)
    rows[:, 50] = rows[:, 3]
    rows[:, 17] = 1 - rows[:, 3]
    parts = nd.correlated_parts(rows.T @ rows, len(rows), 3)
    assert sorted(b for p in parts for b in p) == list(range(64))
    assert any({3, 17, 50} <= set(p) for p in parts)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(1, 200).select((F.col("id") * 7 % 200).alias("a"), ((F.col("id") + 1) * 7 % 200).alias("b"))
    star = spark.range(1001, 1400).select(F.col("id").alias("a"), F.lit(1000).cast("long").alias("b"))
    found = {r.node: r.component for r in connected_components(chain.union(star)).collect()}
    assert {v for k, v in found.items() if k < 1000} == {0}
    assert {v for k, v in found.items() if k >= 1000} == {1000}


def test_odd_distance_is_refused(documents):
    with pytest.raises(ValueError):
        nd.near_duplicate_components(documents([(1, "a")]), max_bits=1)
