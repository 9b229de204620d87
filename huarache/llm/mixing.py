"""A training mix in which every source takes its share of the words.

Each source has a weight, and the mix a budget in words. A source takes all
its documents as often as its target allows; what is left of the target is a
subset-sum problem. Documents of equal length are alike to it, so it is solved
on counts by exact length: most of the rest is spread over all lengths in
proportion, and a bounded-knapsack search fills the last part. Documents are
then drawn by seeded hash, so many of each length.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huarache.llm.skew import lookup, written
from huarache.llm.text import WORD_PATTERN

WEIGHTS = (5, 2, 1)
BUDGET = Fraction(3, 2)
MOST_PASSES = 2
SEED = 7
SLICES = 1024


def mixed(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, budget: Fraction = BUDGET, most_passes: int = MOST_PASSES, seed: int = SEED
) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    ``size`` is the number of words (null: 0), ``taken`` how many of them the
    mix takes, repeats counted. Sources in code-point order, null last, weigh
    ``weights`` in turn and share ``budget`` times all words; none gets more
    than ``most_passes`` times its own, and the excess goes to the others by
    weight. The draw depends on ``seed`` and the doc_ids alone. Where rows
    repeat a doc_id, which of them is drawn is open. An empty table gives no rows.

    Any number of sources will do; their targets are set by a few sums over all of
    them. A source's lengths are fitted in one task, in memory that grows with its longest text.
    """
    sizes = written(
        docs.select(
            F.col("doc_id").cast("long"),
            # A key that is never null and puts rows without a source last.
            F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")).alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("draw", F.xxhash64("doc_id", F.lit(seed))),
        "sizes",
    )
    lengths = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    words = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    sources = with_targets(words, weights, budget, most_passes)

    wanted = lengths.join(sources, "source").groupBy("source").applyInPandas(_fit, "source string, size long, wanted long")
    # Equal lengths can hold a large share of all rows (copies do), so their draw is sliced by hash.
    drawn = lookup(sizes, sources, "source").withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    slices = drawn.groupBy("source", "size", "slice").agg(F.count("*").alias("n"))
    wanted = wanted.select(F.col("source").alias("s"), F.col("size").alias("l"), "wanted")
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice")) - F.col("n")
    quotas = slices.withColumn("before", before).join(wanted, F.expr("source = s and size = l")).select(
        F.col("source").alias("s"), F.col("size").alias("l"), F.col("slice").alias("k"), (F.col("wanted") - F.col("before")).alias("quota")
    )
    placed = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("draw", "doc_id"))
    rows = drawn.join(quotas.where("quota > 0"), F.expr("source = s and size = l and slice = k"), "left").withColumn("place", placed)
    once = F.when(F.col("place") <= F.col("quota"), 1).otherwise(0)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("passes") + once)).alias("taken"))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as the mix takes it.

    Documents without words add nothing and go. Rows that repeat a doc_id
    are taken alike; rows without a doc_id cannot be drawn and go.
    """
    times = (F.col("taken") / F.col("size")).cast("int")
    plan = mixed(docs, **options).where("taken > 0").groupBy("doc_id").agg(F.max(times).alias("times"))
    plan = plan.select(F.col("doc_id").alias("drawn_id"), F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    return docs.join(plan, docs.doc_id == plan.drawn_id).select(*(docs[c] for c in docs.columns))


def with_targets(words: DataFrame, weights: Sequence[int], budget: Fraction, most_passes: int) -> DataFrame:
    """``words(source, source_size)`` with the words that the mix takes of each source.

    Adds ``target``, and what it means: ``passes`` over the whole source and ``rest`` words more. Sources that
    reach ``most_passes`` are full; each round of sums shares what they leave among the
    others, until no more become full. Whole numbers of any size keep this exact.
    """
    order = written(words.repartitionByRange("source").withColumn("part", F.spark_partition_id()), "sources")
    # One row for each partition.
    parts = order.groupBy("part").agg(F.count("*").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy("source")) - 1
    weight = F.get(F.lit(list(weights)), (place % len(weights)).cast("int"))
    big = lambda number: (F.lit(str(number)) if isinstance(number, int) else number).cast("decimal(38, 0)")
    weighed = written(order.join(F.broadcast(parts), "part").select("source", "source_size", weight.alias("weight")), "weights")

    share = min(budget, Fraction(most_passes))
    total = share.numerator * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    # A source is full if its words are at most level / step for each unit of weight; words count in parts of the share.
    level, step, full_sources = 0, 1, -1
    while True:
        full = big(F.col("source_size")) * big(step) <= big(F.col("weight")) * big(level)
        n, taken, open_weight = weighed.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        left = total - share.denominator * most_passes * taken
        if n == full_sources or not open_weight:
            break
        full_sources, level, step = n, left, share.denominator * most_passes * open_weight
    part, unit = big(F.col("weight")) * big(left), big(share.denominator * max(open_weight, 1))
    div = lambda a, b: F.call_function("div", a, b)
    own = unit * big(F.col("source_size"))
    shared = weighed.withColumn("full", full).withColumn("passes", F.when(F.col("full"), F.when(F.col("source_size") > 0, most_passes).otherwise(0)).otherwise(div(part, own)))
    over = part - big(F.col("passes")) * own
    return written(
        shared.select(
            "source", "source_size",
            F.when(F.col("full"), F.col("source_size") * float(most_passes)).otherwise(part.cast("double") / unit.cast("double")).alias("target"),
            F.col("passes").cast("int").alias("passes"),
            F.when(F.col("full"), 0).otherwise(div(2 * over + unit, 2 * unit)).cast("long").alias("rest"),
        ),
        "targets",
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget``, or just below it.

    All but about two of the longest documents' worth of the budget is taken
    from every size in proportion. For what remains, ``last[s]`` notes the item
    that first reached the sum ``s``; following it back gives the choice.
    """
    taken = np.zeros(len(sizes), np.int64)
    order = np.flatnonzero((sizes > 0) & (counts > 0))
    if budget <= 0 or not len(order):
        return taken
    total, most = sum(int(s) * int(c) for s, c in zip(sizes[order], counts[order])), int(sizes[order].max())
    if budget >= total:
        taken[order] = counts[order]
        return taken
    bulk = max(0, budget - 2 * most)
    left = bulk
    for i in order:
        taken[i] = int(counts[i]) * bulk // total
        left -= int(taken[i]) * int(sizes[i])
    for i in order[np.argsort(-sizes[order], kind="stable")]:
        if sizes[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(sizes[i])
    left += budget - bulk

    last = np.full(left + 1, -1, np.int64)
    last[0] = 0
    items: list[tuple[int, int]] = [(0, 0)]
    for i in order[np.argsort(taken[order] - counts[order], kind="stable")]:
        free, size = min(int(counts[i] - taken[i]), left // int(sizes[i])), int(sizes[i])
        step = 1
        while free > 0 and last[left] < 0:
            step = min(step, free)
            new = (last[: left + 1 - step * size] >= 0) & (last[step * size :] < 0)
            last[step * size :][new] = len(items)
            items.append((i, step))
            free, step = free - step, 2 * step
        if last[left] >= 0:
            break
    at = int(np.flatnonzero(last >= 0)[-1])
    while at:
        i, step = items[last[at]]
        taken[i] += step
        at -= step * int(sizes[i])
    return taken


def _fit(lengths: pd.DataFrame) -> pd.DataFrame:
    lengths = lengths.sort_values("size", ignore_index=True)
    taken = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), int(lengths["rest"][0]))
    return lengths[["source", "size"]].assign(wanted=taken)
