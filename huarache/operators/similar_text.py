"""Pairs of texts that are a few edits apart, found without comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def close_pairs(texts: DataFrame, edits: int = 2) -> DataFrame:
    """``(block, text, other)`` for texts of one block that are at most ``edits`` insertions, deletions or replacements apart.

    ``texts(block, text)`` holds distinct rows. A text is cut into one part more than
    there may be edits, so one part stands unchanged in any text that is close enough,
    moved by no more than the edits allow. Each text is entered under its parts and looked up
    under those that a shorter or equally long one could have; only pairs that meet are compared.
    """
    parts = edits + 1
    length = F.char_length("text")
    # Part i of a text of n characters starts at n * i div parts.
    cut = lambda n, i: F.floor(n * i / parts).cast("int")
    entry = lambda n, i, start: F.struct(n.alias("n"), F.lit(i).alias("part"), F.substring("text", start + 1, cut(n, i + 1) - cut(n, i)).alias("piece"))
    entered = texts.select("block", "text", F.explode(F.array(*(entry(length, i, cut(length, i)) for i in range(parts)))).alias("key"))

    looked_up = []
    for fewer in range(edits + 1):
        n = length - fewer
        for i in range(parts):
            for moved in range(-((edits - fewer) // 2), (edits + fewer) // 2 + 1):
                start = cut(n, i) + moved
                looked_up.append(F.when((n >= 0) & (start >= 0) & (start + cut(n, i + 1) - cut(n, i) <= length), entry(n, i, start)))
    asked = texts.select("block", F.col("text").alias("other"), F.explode(F.array_distinct(F.array(*looked_up))).alias("key"))
    met = entered.join(asked.where("key is not null"), ["block", "key"]).where("text <> other").select("block", "text", "other").distinct()
    return met.where(F.levenshtein("text", "other", edits) >= 0)
