"""Quality rules over documents, evaluated once and kept as a ledger of bits.

``ledger`` measures every text and stores one failure bit for each rule
beside the measurements. Policies are named sets of rules: whether a document
passes one is a single bitwise test on the ledger, and so is the question how
many documents a rule alone keeps out (``ablation``). A policy can change
without reading a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huarache.llm.text import let, words

# A rule names what fails, given the measurements. Bits follow this order, so
# new rules go at the end. Ratios are compared as products, which a text
# without words passes.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "short_words": lambda m: m.word_chars < 2 * m.n_words,
    "long_words": lambda m: m.word_chars > 15 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
}

# The rules that each version of a policy applies. A version in use is never
# changed: new ones are added, and the last one holds where none is asked for.
POLICIES: dict[str, dict[int, tuple[str, ...]]] = {
    "base": {1: ("few_words", "repeated_words")},
    "standard": {
        1: ("few_words", "repeated_words", "short_words", "long_words", "symbols"),
        2: ("few_words", "repeated_words", "short_words", "long_words", "symbols", "repeated_lines"),
    },
}

SYMBOLS = "#*$%&|<>"


def measurements(text: Column) -> Column:
    """A struct of counts over the whole text; all zero for null.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one) and ``n_repeat_words`` (words within a 3-word window that the text has
    twice or more, first occurrences included).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    symbols = F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))

    def counts(found: Column) -> Column:
        return let(
            lines,
            lambda line: F.struct(
                F.size(found).cast("long").alias("n_words"),
                F.char_length(F.array_join(found, "")).cast("long").alias("word_chars"),
                symbols.cast("long").alias("n_symbols"),
                F.size(line).cast("long").alias("n_lines"),
                (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
                _repeated_words(found).cast("long").alias("n_repeat_words"),
            ),
        )

    return let(words(text), counts)


def failed_rules(measured: Column) -> Column:
    """The rules that fail as bits, the first rule lowest."""
    bits = (F.when(fails(measured), F.lit(1 << i)).otherwise(0) for i, fails in enumerate(RULES.values()))
    return sum(bits, F.lit(0)).cast("long")


def mask(policy: str, version: int | None = None) -> int:
    """The bits of the rules of one version of a policy, the last one by default."""
    rules = POLICIES[policy][version or max(POLICIES[policy])]
    return sum(1 << i for i, rule in enumerate(RULES) if rule in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed`` (rule bits) for every row of ``docs``.

    Null texts count as empty and fail ``few_words``. Repeated rows are
    returned as often as given; other columns of ``docs`` are not read.
    """
    entry = let(measurements(F.col("text")), lambda m: F.struct(m.alias("measured"), failed_rules(m).alias("failed")))
    return docs.select("doc_id", entry.alias("entry")).select("doc_id", "entry.measured.*", "entry.failed")


def passing(docs: DataFrame, policy: str = "standard", version: int | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule of the policy."""
    return docs.where(let(measurements(F.col("text")), failed_rules).bitwiseAND(F.lit(mask(policy, version))) == 0)


def ablation(entries: DataFrame) -> DataFrame:
    """For each version of a policy and each of its rules: documents kept, and kept without that rule.

    Reads only the ledger's bits: documents are counted by failure pattern
    first, of which there are at most two to the number of rules.
    """
    versions = [(p, v, rules) for p, versions in POLICIES.items() for v, rules in versions.items()]
    cases = [(p, v, r, mask(p, v), mask(p, v) & ~(1 << i)) for p, v, rules in versions for i, r in enumerate(RULES) if r in rules]
    case = F.explode(F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(("policy", "version", "rule", "all", "less"), c))) for c in cases)))
    kept = lambda bits: F.sum(F.when(F.col("failed").bitwiseAND(F.col(bits)) == 0, F.col("count")).otherwise(0))
    patterns = entries.groupBy("failed").count().select("failed", "count", case.alias("case")).select("failed", "count", "case.*")
    return patterns.groupBy("policy", "version", "rule").agg(kept("all").alias("kept"), kept("less").alias("kept_without_rule"))


def _repeated_words(found: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice.

    Windows are compared by 64-bit hash. Sorting them with their places puts
    equal ones side by side, so the work stays near linear in the text.
    """
    places = F.when(F.size(found) > 3, F.sequence(F.lit(0), F.size(found) - 3))
    hashes = F.transform(places, lambda i: F.xxhash64(found[i], found[i + 1], found[i + 2]))

    def covered(hashed: Column) -> Column:
        placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        beside = lambda s: F.filter(s, lambda x, k: ((k > 0) & (F.get(s, k - 1).h == x.h)) | (F.get(s, k + 1).h == x.h))
        reach = lambda x: F.array(x.i, x.i + 1, x.i + 2)
        return F.size(F.array_distinct(F.flatten(F.transform(let(placed, beside), reach))))

    some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return F.coalesce(let(hashes, some), F.lit(0))
