"""Choosing the documents most like good ones by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.counters import SCHEMA, sliced, summed
from civicstat.llm.storage import documents_only, stored
from civicstat.llm.words import PLAIN, SPACED, hash_words, mix
from civicstat.session import ship_package

BUCKETS = 1 << 18
#: Pseudo-counts that draw the ratio of rare n-grams towards 1.
SMOOTHING = 5.0
#: Standard deviations by which a count must differ from chance; other ratios are 1.
DEVIATIONS = 4.0


#: Bytes of symbols, which stand between words.
SYMBOLS = SPACED & ~PLAIN


def ngram_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, with bucket and row of every word, pair of neighbouring words and run of symbols."""
    for batch in batches:
        runs = zip(hash_words(iter([batch]), PLAIN), hash_words(iter([batch]), SYMBOLS), strict=True)
        for words, symbols in runs:
            pairs = np.flatnonzero(words.doc[1:] == words.doc[:-1])
            both = mix(words.hashes[pairs] * np.uint64(3) + words.hashes[pairs + 1])
            buckets = np.concatenate((words.hashes, both, symbols.hashes)) & np.uint64(BUCKETS - 1)
            yield words.rows, buckets.astype(np.int64), np.concatenate((words.doc, words.doc[pairs], symbols.doc))


def _drawn_ids(rows: pa.RecordBatch, seed: int) -> np.ndarray:
    """Random bits of every document, the same wherever it is read."""
    return mix(mix(rows["doc_id"].fill_null(0).to_numpy().view(np.uint64) + np.uint64(seed)) + np.uint64(1))


def _count(seed: int):
    """n-gram counts of the target documents of either half, then of all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, BUCKETS), np.int64)
        for rows, buckets, doc in ngram_buckets(batches):
            target, half = rows["target"].to_numpy(zero_copy_only=False)[doc], (_drawn_ids(rows, seed) & np.uint64(1))[doc]
            for k in range(2):
                total[k] += np.bincount(buckets[target & (half == k)], minlength=BUCKETS)
            total[2] += np.bincount(buckets, minlength=BUCKETS)
        yield sliced(total.ravel())
    return run


def _weigh(ratios, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, buckets, doc in ngram_buckets(batches):
            drawn = _drawn_ids(rows, seed)
            other = (~drawn & np.uint64(1)).astype(np.int64)
            weight = np.bincount(doc, ratios.value[other[doc], buckets], minlength=rows.num_rows)
            gumbel = -np.log(-np.log(((drawn >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52))
            yield pa.record_batch({"doc_id": rows["doc_id"], "log_weight": pa.array(weight), "drawn": pa.array(weight + gumbel)})
    return run


def largest(rows: DataFrame, column: str, count: int) -> DataFrame:
    """The ``count`` rows with the largest values, and any equal to the last of them.

    Narrows the cut down by histograms, so no task sorts or holds them all.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or count <= 0:
        return rows.limit(0)
    above = 0
    while low < high:
        step = (high - low) / 1_000
        if low + step == low or high - step == high:
            break
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        bins = (rows.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("place")).collect())
        for row in bins:
            if above + row["n"] >= count:
                break
            above += row["n"]
        low, high = row["low"], row["high"]
        if above + row["n"] == count:
            break
    return rows.where(F.col(column) >= low)


def resample_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, share: float | None = None,
                       target_documents: int = 20_000, seed: int = 7) -> DataFrame:
    """A sample of the documents, drawn without replacement by their likeness to good ones.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``good``. Two models of hashed words, word pairs and symbols are counted:
    one over up to ``target_documents`` good documents, chosen by a hash, and
    one over all. A document's weight is the ratio of its probabilities under
    both. The good ones are counted in two halves, and a document is weighed
    by the half that it is not in, so that none vouches for itself.
    Gumbel noise is added to its logarithm, and the largest sums are kept:
    ``share`` of all documents, by default the share of good ones among the
    labelled. Texts without words, null ones too, have the neutral weight 1.

    Returns ``doc_id``, ``log_weight`` and ``drawn``, the sum with the noise.
    """
    ship_package(spark)
    docs = documents_only(docs, "doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    if share is None:
        share = labels.agg(F.avg(F.col("good").cast("double"))).first()[0]
        share = 1.0 if share is None else share
    good = (labels.where("good and doc_id is not null").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(target_documents).withColumn("target", F.lit(True)))
    marked = docs.join(F.broadcast(good), "doc_id", "left").select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = summed(marked.mapInArrow(_count(seed), SCHEMA), 3 * BUCKETS).astype(np.float64).reshape(3, BUCKETS)
    target, every = counts[:2], counts[2]
    expected = every * (target.sum(axis=1, keepdims=True) / max(every.sum(), 1))
    real = np.abs(target - expected) > DEVIATIONS * np.sqrt(expected + 1)
    ratios = spark.sparkContext.broadcast(np.where(real, np.log((target + SMOOTHING) / (expected + SMOOTHING)), 0))
    weighed = stored(docs.mapInArrow(_weigh(ratios, seed), "doc_id bigint, log_weight double, drawn double"), "weights")
    return largest(weighed, "drawn", round(share * weighed.count()))
