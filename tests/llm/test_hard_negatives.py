import math

import numpy as np
import pytest

from huarache.llm import hard_negatives
from huarache.llm.hard_negatives import RTree


def plain(rows, every):
    """The same search over all pairs."""
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if None not in (i, label) and usable(v)}
    found = set()
    for a in (i for i in whole if i % every == 0):
        label, vector = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != a and len(v) == len(vector) and v)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(i, s) for s, i, other in scored if other != label and -50 * p <= -100 * s <= -95 * p][:3]
            found |= {(a, positive, rank + 1, i, -p, -s) for rank, (i, s) in enumerate(near)}
    return found


@pytest.fixture
def rows():
    # Made-up vectors: clusters with ties and copies, and rows that take no part.
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(8, 12))
    rows = [(i, i * 7 % 4, (centres[i % 8] + draw.normal(size=12) * 0.6).tolist()) for i in range(400)]
    rows += [(i, i % 4, rows[3][2]) for i in range(400, 440)]
    odd = [(None, 1, rows[0][2]), (440, None, rows[0][2]), (450, 1, None), (460, 1, [math.nan] * 12), (470, 1, [None] * 12), (480, 1, []), (490, 2, [1.0, 2.0]), (491, 2, [1.0, 3.0]), (492, 3, [0.5, 1.5])]
    return rows + odd


def test_matches_scoring_every_pair(spark, monkeypatch, rows):
    vectors = lambda rows: spark.createDataFrame([(*r, "size") for r in rows], "vec_id long, label int, embedding array<double>, size string").repartition(3)
    mined = lambda rows: [tuple(r) for r in hard_negatives.mined(vectors(rows), "vec_id % 10 = 0").collect()]
    for name, value in {"LEAF_ROWS": 8, "TILE_ROWS": 90, "ANCHORS_PER_BLOCK": 11}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    found = mined(rows + rows[:5])
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 10)
    large = [(i, label, v and [x and x * 2.0**20 for x in v]) for i, label, v in rows[:60]]
    assert set(mined(large)) == plain(large, 10)
    assert mined([]) == []


def test_bounds_hold_and_leave_out_most_leaves(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 32)
    draw = np.random.default_rng(6)
    labels = np.repeat(np.arange(40), 50)
    values = np.floor(256 * (draw.normal(size=(40, 16))[labels] + draw.normal(size=(2000, 16)) * 0.05))
    tree = RTree(np.arange(2000), labels % 5, values)
    anchors = values[::100]
    low, high = tree.bounds(anchors)
    scores = np.sort(anchors @ values.T, axis=1)
    assert (low[:, 0] <= scores[:, 0]).all() and (scores[:, -1] <= high[:, 0]).all()
    for i, anchor in enumerate(anchors):
        tree.search(anchor, 100 * i, 100 * i // 50 % 5, True, [hard_negatives.ANY_SCORE], 5, (low[i], high[i]))
    assert tree.leaves_read < 0.2 * len(anchors) * 2000 / 32
