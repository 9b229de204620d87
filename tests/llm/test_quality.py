import random
import re
from collections import Counter

from pyspark.sql import functions as F

from huarache.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(text):
    text = text or ""
    found = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


def made_up_texts():
    draw = random.Random(5)
    pieces = ["a", "bb", "é#", "𝄞", "x|y", "\n", " ", "\t", "\r\n", "\x0b", "\u00a0", "a b a", "\nsame line\n"]
    texts = ["".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(draw.randint(0, 90))) for _ in range(150)]
    return [*texts, None, "", " ", "a", "a b", "a b c", "a a a a", "a a a", "x " * 30_000, "line\nline\nline", "\n\n\n"]


def test_measurements_match_a_plain_count(documents):
    rows = list(enumerate(made_up_texts()))
    found = {r.doc_id: r.asDict() for r in quality.ledger(documents(rows)).collect()}
    for doc_id, text in rows:
        expected = plain(text)
        assert {k: found[doc_id][k] for k in expected} == expected, repr(text)[:80]


def test_policies_and_ablation_read_the_bits_alone(documents):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, "too short"), (3, "again and again " * 40), (4, good.replace(" ", " $$ ")), (5, None), (5, None)]
    docs = documents(rows)
    assert [r.doc_id for r in quality.passing(docs).collect()] == [1]
    assert sorted(r.doc_id for r in quality.passing(docs, "base").collect()) == [1, 4]
    assert quality.passing(docs).columns == docs.columns
    entries = quality.ledger(docs)
    found = {(r.policy, r.version, r.rule): (r.kept, r.kept_without_rule) for r in quality.ablation(entries).collect()}
    for (policy, version, rule), (kept, without) in found.items():
        all_ = quality.mask(policy, version)
        less = all_ & ~(1 << list(quality.RULES).index(rule))
        assert kept == entries.where(F.col("failed").bitwiseAND(F.lit(all_)) == 0).count()
        assert without == entries.where(F.col("failed").bitwiseAND(F.lit(less)) == 0).count()
    assert found["base", 1, "few_words"] == (2, 5)
    assert quality.mask("standard") == quality.mask("standard", 2) == (1 << len(quality.RULES)) - 1


def test_empty_table(documents):
    assert quality.ledger(documents([])).count() == 0
    assert quality.ablation(quality.ledger(documents([]))).count() == 0


def test_runs_without_python_workers(documents):
    plan = quality.ledger(documents([(1, "a")]).coalesce(1))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
