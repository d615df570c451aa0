"""Ready-made jobs over the text tables of a folder, one for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.bilinear_model import score_documents
from civicstat.llm.chat_format import format_chats
from civicstat.llm.hamming_search import nearest_codes, sign_codes
from civicstat.llm.host_reputation import judge_urls
from civicstat.llm.importance_resampling import resample_documents
from civicstat.llm.language_centroids import identify_languages
from civicstat.llm.secret_scan import scan_secrets
from civicstat.llm.sequence_packing import pack_documents
from civicstat.llm.shingle_join import shingle_components
from civicstat.llm.source_divergence import source_divergence
from civicstat.llm.suffix_arrays import benchmark_matches
from civicstat.llm.text_density import extract_articles

#: Which sites are allowed or blocked whatever their reputation.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A fixed share of documents, spread evenly by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)), F.lit(0))


def _good_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours by sign code of every 50th embedding, among all."""
    codes = sign_codes(_table(spark, folder, "embeddings"))
    return nearest_codes(spark, codes, codes.where("vec_id % 50 = 0"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good and not toxic."""
    return resample_documents(spark, _table(spark, folder, "documents"), _good_labels(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third is held out from training to measure accuracy."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 3) == 1
    found = identify_languages(spark, docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page; a page's outcome is the label of the document that its URL ends with."""
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)([.]html)?/?([?#].*)?$', 1) as bigint)")
    pages = _table(spark, folder, "pages").select("page_id", "url", number.alias("doc_id"))
    labels = _good_labels(spark, folder).groupBy("doc_id").agg(F.min("good").alias("good"))
    return judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of those that known patterns find."""
    found = scan_secrets(spark, _table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("finds", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    spans = lambda finds: F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans(F.filter("finds", lambda f: f["kind"] != "random")), 256).alias("base_sha256"),
                        spans(F.col("finds")).alias("spans"), count("random"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return shingle_components(spark, _table(spark, folder, "documents"), length=4, percent=85)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a seventh is held out from training."""
    held_out = _fold(F.col("doc_id"), 7) == 2
    return score_documents(spark, _table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 8,192 characters."""
    return pack_documents(spark, _table(spark, folder, "documents"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation once, rendered for training."""
    return format_chats(_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = benchmark_matches(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "longest_match", "longest_at")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and the words that set each apart."""
    return source_divergence(spark, _table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(spark, _table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
