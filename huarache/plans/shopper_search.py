"""Finding customers: by a fragment of their name or address, or registered twice under another spelling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huarache.functions.text import fold_ci_ai, fold_text
from huarache.operators.components import linked_groups
from huarache.operators.similar_text import close_pairs
from huarache.session import stored
from huarache.sources.snapshot import SnapshotStore, new_version
from huarache.sources.tables import RetailTables

TERMS = ("mari", "lú", "o gen", "calle sa", "norte")
UNKNOWN_BIRTH = dt.date(1900, 1, 1)
GRAM = 3
TEXTS = "shopper_texts"
GRAMS = "shopper_grams"


def plain_text(text: Column) -> Column:
    """Lower-case text without accent marks, with single spaces."""
    return F.regexp_replace(fold_ci_ai(text), r"\s+", " ")


def full_name() -> Column:
    """First name and surnames joined by single spaces, without missing and blank ones."""
    parts = F.array("first_name", "surname1", "surname2")
    return F.trim(plain_text(F.array_join(F.filter(parts, lambda part: part.rlike(r"\S")), " ")))


def build_search_index(db: RetailTables, store: SnapshotStore) -> None:
    """Write every shopper's searchable texts, and under each run of three characters the texts that hold it.

    Runs at the end of a text are shorter, so every character begins one. The runs
    are stored in order, so a search reads only the files and row groups of its own.
    """
    texts = F.array(
        F.struct(F.lit("name").alias("field"), full_name().alias("text")),
        F.struct(F.lit("street").alias("field"), plain_text(F.col("address.street")).alias("text")),
        F.struct(F.lit("neighbourhood").alias("field"), plain_text(F.col("address.neighbourhood")).alias("text")),
    )
    version = new_version()
    rows = db.shoppers.select("shopper_id", F.inline(texts)).where("text <> ''")
    paths = {TEXTS: store.write(TEXTS, rows, version)}
    starts = F.transform(F.sequence(F.lit(1), F.char_length("text")), lambda i: F.substring("text", i, F.lit(GRAM)))
    grams = db.spark.read.schema(rows.schema).parquet(paths[TEXTS]).select(F.explode(F.array_distinct(starts)).alias("gram"), "shopper_id", "field")
    paths[GRAMS] = store.write(GRAMS, grams.repartitionByRange("gram", "shopper_id").sortWithinPartitions("gram"), version)
    store.publish(version, paths)


def find_shoppers(db: RetailTables, store: SnapshotStore, terms: Sequence[str] = TERMS) -> DataFrame:
    """``(term, shopper_id, in_name, in_address)``: all shoppers with a term anywhere in their name or address.

    Case, accents and the number of spaces do not matter. Builds the index if the store has none. A
    text is a candidate if it holds every run of three characters of a term (a shorter
    term: a run that begins with it); candidates are then searched.
    """
    if store.snapshot(GRAMS) is None:
        build_search_index(db, store)
    grams = store.snapshot(GRAMS)
    found = None
    for term in dict.fromkeys(terms):
        text = " ".join(f"|{fold_text(term)}|".split())[1:-1]
        runs = sorted({text[i : i + GRAM] for i in range(max(1, len(text) - GRAM + 1))})
        held = grams.where(F.col("gram").isin(runs) if len(text) >= GRAM else F.col("gram").startswith(text))
        held = held.groupBy("shopper_id", "field").agg(F.count_distinct("gram").alias("n")).where(F.col("n") >= (len(runs) if len(text) >= GRAM else 1))
        held = held.select(F.lit(term).alias("term"), F.lit(text).alias("wanted"), "shopper_id", "field")
        found = held if found is None else found.unionByName(held)
    if found is None:
        return db.spark.createDataFrame([], "term string, shopper_id long, in_name boolean, in_address boolean")
    sure = store.snapshot(TEXTS).join(found, ["shopper_id", "field"]).where(F.col("text").contains(F.col("wanted")))
    is_name = F.col("field") == "name"
    return sure.groupBy("term", "shopper_id").agg(F.bool_or(is_name).alias("in_name"), F.bool_or(~is_name).alias("in_address"))


def misspelt_shoppers(db: RetailTables, edits: int = 2) -> DataFrame:
    """``(shopper_id, person_id)`` of everybody who is registered more than once; ``person_id`` is their lowest id.

    Two registrations are one person if their names are at most ``edits`` single characters
    apart and they share a birth date or phone number, or if others link them. Missing
    values, the placeholder birth date and phones without digits are shared by nobody.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    born = F.when(F.col("birth_date") != F.lit(UNKNOWN_BIRTH), F.concat(F.lit("born "), F.col("birth_date").cast("string")))
    shared = F.array(born, F.when(digits != "", F.concat(F.lit("phone "), digits)))
    people = db.shoppers.select("shopper_id", full_name().alias("text"), F.explode(shared).alias("block")).where("block is not null")
    # Equal names in a block are one text, however many there are.
    texts = people.groupBy("block", "text").agg(F.min("shopper_id").alias("first"))
    several = stored(texts.withColumn("texts", F.count("*").over(Window.partitionBy("block"))), "names")
    close = close_pairs(several.where("texts > 1").select("block", "text"), edits)
    named = several.select("block", "text", "first")
    links = close.join(named, ["block", "text"]).withColumnRenamed("first", "a").join(named.withColumnRenamed("text", "other"), ["block", "other"])
    same = people.join(named, ["block", "text"]).select(F.col("shopper_id").alias("a"), F.col("first").alias("b"))
    groups = linked_groups(links.select("a", F.col("first").alias("b")).unionByName(same))
    return groups.select(F.col("id").alias("shopper_id"), F.col("group_id").alias("person_id"))
