"""Customers found by fragments, and registered twice under other spellings."""

import itertools
import random

from builders import address, db_of, shopper

from huarache.operators.components import linked_groups
from huarache.operators.similar_text import close_pairs
from huarache.plans import shopper_search
from huarache.sources.snapshot import SnapshotStore


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_pairs_match_all_comparisons(spark):
    draw = random.Random(4)
    # Made-up strings of two letters, among them very short ones, so that many are close.
    texts = sorted({(b, "".join(draw.choices("ab", k=draw.randrange(0, 11)))) for b in ("x", "y") for _ in range(90)})
    for edits in (1, 2):
        found = {frozenset(((r.block, r.text), (r.block, r.other))) for r in close_pairs(spark.createDataFrame(texts, "block string, text string"), edits).collect()}
        assert found == {frozenset((a, b)) for a, b in itertools.combinations(texts, 2) if a[0] == b[0] and distance(a[1], b[1]) <= edits}


def test_linked_groups(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, (5, 3), (3, 9), (7, 7), (200, 160)], "a long, b long")
    found = {r.id: r.group_id for r in linked_groups(links).collect()}
    assert found == {**dict.fromkeys([*range(100, 161), 200], 100), 3: 3, 5: 3, 9: 3}
    assert linked_groups(links.limit(0)).isEmpty()


def test_people_registered_twice(spark):
    people = [
        shopper(1, "Ana  María", "Peña"), shopper(2, "ANA MARIA", "Pena"), shopper(3, "Ana Mari", "Penna"), shopper(4, "Luis", "Peña"),
        (5, "Ana Maria", "Peña", "Diaz", None, "55-1111-1111", "F", None, None), (6, "Ana Maria", "Peña", "Diaz", shopper_search.UNKNOWN_BIRTH, "-", "F", None, None),
        (7, "Ana Maria", "Peña", "Diaz", shopper_search.UNKNOWN_BIRTH, "", "F", None, None),
    ]
    found = {tuple(r) for r in shopper_search.misspelt_shoppers(db_of(spark, shoppers=[*people, people[0]])).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (5, 1)}


def test_fragments_of_names_and_addresses(spark, tmp_path):
    people = [
        shopper(1, "José  Luis", " ", "Nuñez", addr=address(street="Calle  Sáenz 4", neighbourhood="El Luján")),
        shopper(2, "Ana", "Lu", None, addr=address(street=None, neighbourhood="Norte")), shopper(3, "Eva", "Paz", "Gil", addr=None),
    ]
    db, store = db_of(spark, shoppers=[*people, people[0]]), SnapshotStore(spark, str(tmp_path))
    terms = ["LÚ", "lu", "luis nu", "lle sa", "u", "paz gil", "gil ", "norte", "lusi", "xyz", "", "nuñez", "l%"]
    found = {(r.term, r.shopper_id): (r.in_name, r.in_address) for r in shopper_search.find_shoppers(db, store, terms).collect()}
    two, everybody = {1: (True, True), 2: (True, False)}, {1: (True, True), 2: (True, True), 3: (True, False)}
    expected = {"LÚ": two, "lu": two, "luis nu": {1: (True, False)}, "lle sa": {1: (False, True)}, "u": two, "paz gil": {3: (True, False)},
                "norte": {2: (False, True)}, "": everybody, "nuñez": {1: (True, False)}}
    assert found == {(term, i): where for term, rows in expected.items() for i, where in rows.items()}
