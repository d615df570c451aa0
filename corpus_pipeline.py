"""Prepares the documents of a folder for training, from language identification to packed sequences.

Every stage takes what the one before it kept and is written before the next
one begins, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicstat.llm.language_centroids import drop_unidentified
from civicstat.llm.secret_scan import redact_secrets
from civicstat.llm.sequence_packing import pack_documents
from civicstat.llm.shingle_join import drop_near_duplicates
from civicstat.llm.storage import stored
from civicstat.llm.suffix_arrays import drop_contaminated


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts whose language can't be told."""
    return drop_unidentified(spark, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def keep_benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat passages of the benchmark."""
    return drop_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets within the texts."""
    return redact_secrets(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fills training sequences with the texts."""
    return pack_documents(spark, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_benchmark_free),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
