"""One ``(spark, base_dir)`` entry point per corpus job.

``base_dir`` holds the tables as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huarache.llm import byte_bpe, importance, language_model, mixing, near_duplicates, personal_data, piece_count, quality, sharding, url_filter, vector_search, web_archive
from huarache.llm.skew import written


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id that it reaches over near copies."""
    return near_duplicates.near_duplicate_components(_table(spark, base_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count with digests of its ids and of the bytes they decode to."""
    return byte_bpe.round_trips(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measurements, its failed rules as bits, and whether the standard policy keeps it."""
    entries = quality.ledger(_table(spark, base_dir, "documents"))
    fails = lambda policy: F.col("failed").bitwiseAND(F.lit(quality.mask(policy))) != 0
    return entries.withColumn("base_failed", fails("base")).withColumn("kept", ~fails("standard"))


def quality_rule_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many documents each version of a policy keeps, and would keep without each of its rules, from a stored ledger."""
    return quality.ablation(written(quality.ledger(_table(spark, base_dir, "documents")), "quality-ledger"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of sources by weight takes."""
    return mixing.mixed(_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard after one more is added."""
    return sharding.placed(_table(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which listed place."""
    return url_filter.judged(_table(spark, base_dir, "pages"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context length."""
    return piece_count.token_counts(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def page_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from WARC archives that hold each payload once."""
    return web_archive.round_trips(_table(spark, base_dir, "pages"))


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more every document reads like those labelled good than like the rest."""
    good = _table(spark, base_dir, "labels").where("quality = 1 and toxic = 0")
    return language_model.scored(_table(spark, base_dir, "documents"), good)


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's weight as benchmark-like text, and its place in a draw of a quarter of them."""
    return importance.drawn(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's personal data: numbers by pattern, a digest of what patterns find, and all spans as text."""
    found = personal_data.with_personal_data(_table(spark, base_dir, "documents"))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    by_pattern = F.filter("spans", lambda s: s.by_pattern)
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.PATTERNS), F.sha2(as_text(by_pattern), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
