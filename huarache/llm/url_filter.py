"""Looking up URLs in a list of blocked and allowed places.

A listed place is a host and a path, such as ``example.net/en/``. It covers
the host with all its subdomains, and the paths that start with its own. A URL
therefore has a few canonical forms, one for each parent domain and listed path
length, and is covered by those that are listed.

Most forms are not. A blocked Bloom filter of the list, 256 bits for each
block and one bit in each of its eight words, settles those where the URL is
read. The rest meet the list itself in a hash join, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from huarache.llm.skew import lookup, written
from huarache.llm.text import id_text

# (place, verdict): the list used where none is given.
PLACES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

SEED = 42
WORDS = 8
PLACES_PER_BLOCK = 16
MOST_BLOCKS = 1 << 18
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judged(pages: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``places(place, verdict)`` lists what to block and allow; the longest place
    that covers a URL decides, and of equal ones a block. ``rule`` is that place.
    URLs that no place covers have none and are allowed. The host follows the
    first ``://`` in lower case and the path goes up to ``?`` or ``#``; both are empty
    for null and for URLs without ``://``. Repeated rows are returned as often as given.
    """
    if places is None:
        places = pages.sparkSession.createDataFrame(list(PLACES), "place string, verdict string")
    places = places.where("place is not null").groupBy("place").agg(F.max("verdict").alias("verdict"))
    host, path = split_url(F.col("url"))
    urls = pages.select(id_text("page_id"), host.alias("host"), path.alias("path"))
    probed = _possible(urls, places).withColumn("row", F.monotonically_increasing_id())
    forms = written(probed.select("row", "page_id", "host", "path", F.explode_outer("possible").alias("place")), "url-forms")
    hits = lookup(forms, places, "place").withColumn(
        "hit", F.when(F.col("verdict").isNotNull(), F.struct(F.length("place").alias("length"), "verdict", "place"))
    )
    best = hits.groupBy("row", "page_id", "host", "path").agg(F.max("hit").alias("hit"))
    return best.select(F.col("page_id").cast("long"), "host", "path", F.col("hit.place").alias("rule"), F.coalesce("hit.verdict", F.lit("allow")).alias("verdict"))


def split_url(url: Column) -> tuple[Column, Column]:
    """The host and the path of a URL."""
    url = F.coalesce(url, F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _possible(urls: DataFrame, places: DataFrame) -> DataFrame:
    """``urls`` with the canonical forms that pass the filter, as ``possible``."""
    # The filter has at most MOST_BLOCKS blocks (8 MB); beyond that more false hits reach the join.
    blocks = min(MOST_BLOCKS, places.count() // PLACES_PER_BLOCK + 1)
    digest = F.xxhash64("place")
    bits = (F.expr(f"bit_or(1L << cast((digest >> {5 * i}) & 31 as int))").alias(f"w{i}") for i in range(WORDS))
    block = (F.shiftrightunsigned("digest", 40) % blocks).alias("block")
    table = np.zeros((blocks, WORDS), np.int64)
    for row in places.select(digest.alias("digest")).groupBy(block).agg(*bits).collect():
        table[row[0]] = row[1:]
    lengths = places.select(F.length(F.regexp_extract("place", "(?s)/.*", 0)).alias("n")).distinct().collect()
    most_labels = places.agg(F.max(F.size(F.split(F.substring_index("place", "/", 1), r"\.")))).first()[0] or 0
    sent = urls.sparkSession.sparkContext.broadcast((table, sorted(r.n for r in lengths), most_labels))

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, path_lengths, labels = sent.value
        rows = words.tolist()

        def listed(form: str) -> bool:
            digest = xxhash.xxh64_intdigest(form.encode(), SEED)
            return all(word >> (digest >> 5 * i & 31) & 1 for i, word in enumerate(rows[(digest >> 40) % blocks]))

        for batch in batches:
            yield batch.assign(
                possible=[
                    [f for f in canonical_forms(host, path, path_lengths, labels) if listed(f)] for host, path in zip(batch["host"], batch["path"])
                ]
            )

    return urls.mapInPandas(passing, "page_id string, host string, path string, possible array<string>")


def canonical_forms(host: str, path: str, path_lengths: list[int], most_labels: int) -> Iterator[str]:
    """The host and its parent domains of up to ``most_labels`` labels, with the path cut to each length.

    No listed host has more labels, so the work does not grow with the length of the host.
    """
    host = ".".join(host.rsplit(".", most_labels)[-most_labels:]) if most_labels else ""
    while host:
        yield from (host + path[:n] for n in path_lengths if n <= len(path))
        host = host.partition(".")[2]
