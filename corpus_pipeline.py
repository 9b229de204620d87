"""From raw documents to token ids: filter, drop near copies, mix sources, encode.

``STAGES`` lists the steps. Each is a function of ``(spark, docs, base_dir)``
that works on all rows its predecessor kept; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huarache.llm import byte_bpe, mixing, near_duplicates, quality
from huarache.llm.skew import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass every rule of the standard quality policy."""
    return quality.passing(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mixture(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``(doc_id, ids)``: token ids ready for training."""
    return byte_bpe.encoded(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result before the next one reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
