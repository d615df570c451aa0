"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed byte trigrams. Document frequencies and
centroids come from all labelled texts: spherical k-means reads them once a
round, and each task sends only its sums. Beginnings of the same texts show how near texts of a length come to their
centroids, and so from where on a text is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.storage import documents_only
from civicstat.llm.words import LOWER, text_runs
from civicstat.session import ship_package

DIMENSIONS = 4096
#: Vectors are summed in whole numbers of this fraction, so that the order of the texts can't change a sum.
FRACTION = 2.0**-20
#: Most times that the centroids are moved, and the move under which they stay.
ROUNDS, LEAST_MOVE = 10, 0.01
#: Language of texts that have no letter.
UNDETERMINED = "und"
#: Lengths in bytes at which the least score of a language is measured, each twice the one before.
LENGTHS = tuple(2**k for k in range(3, 14))

_LETTERS = np.where(((LOWER >= 97) & (LOWER <= 122)) | (LOWER >= 128), LOWER, 32).astype(np.uint32)


def trigram_counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Hashed trigram counts of every document between two spaces; what isn't a letter counts as a space."""
    count = len(offsets) - 1
    doc = np.repeat(np.arange(count), np.diff(offsets))
    letters = np.full(len(data) + 2 * count, 32, np.uint32)
    letters[np.arange(len(data)) + 2 * doc + 1] = _LETTERS[data]
    grams = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
    bucket = (grams * np.uint32(2654435761)) >> np.uint32(20)
    doc = np.repeat(np.arange(count), np.diff(offsets) + 2)
    whole = (doc[:-2] == doc[2:]) & (grams != 0x202020)
    cells = np.bincount((doc[:-2] * DIMENSIONS + bucket)[whole], minlength=count * DIMENSIONS)
    return cells.reshape(count, DIMENSIONS).astype(np.float32)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of logarithmic term frequency times inverse document frequency."""
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _small_runs(batches: Iterator[pa.RecordBatch]):
    """Runs of few documents, whose dense vectors fit in memory."""
    for rows, offsets, data in text_runs(batches):
        for at in range(0, rows.num_rows, 256):
            part = offsets[at : at + 257]
            yield rows.slice(at, 256), part - part[0], data[part[0] : part[-1]]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, seen = np.zeros(DIMENSIONS, np.int64), 0
    for rows, offsets, data in _small_runs(batches):
        total += (trigram_counts(offsets, data) > 0).sum(axis=0)
        seen += rows.num_rows
    yield pa.record_batch({"bucket": pa.array(range(DIMENSIONS + 1), pa.int32()), "n": pa.array(np.append(total, seen))})


def _centroid_sums(model):
    """Sums of the texts nearest to each centroid of their own language: first the nearer ones, then those further off than ``apart``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centres, apart, weights = model.value
        sums = np.zeros((2 * len(centres), DIMENSIONS + 1))
        for rows, offsets, data in _small_runs(batches):
            vectors = _vectors(trigram_counts(offsets, data), weights)
            own = np.array(rows["lang"].to_pylist(), object)[:, None] == np.array(languages, object)
            likeness = np.where(own, vectors @ centres.T, -2)
            best = likeness.argmax(axis=1)
            part = 2 * best + (likeness.max(axis=1) < apart[best])
            order = np.argsort(part, kind="stable")
            parts, starts, counts = np.unique(part[order], return_index=True, return_counts=True)
            sums[parts, :-1] += np.add.reduceat(np.rint(vectors[order] / np.float32(FRACTION)), starts, axis=0, dtype=np.float64)
            sums[parts, -1] += counts
        for k in np.flatnonzero(sums[:, -1]):
            yield pa.record_batch({"part": pa.array([k] * (DIMENSIONS + 1), pa.int32()), "bucket": pa.array(range(DIMENSIONS + 1), pa.int32()),
                                   "total": pa.array(sums[k])})
    return run


def _find_centroids(labelled: DataFrame, weights: np.ndarray, clusters: int) -> tuple[list[str], np.ndarray]:
    """Up to ``clusters`` centroids of each language by spherical k-means over all its texts.

    Each language begins with its mean. In each round, the centroid whose texts
    lie furthest apart gives way to two: the mean of its nearer texts and that of the others.
    """
    spark = labelled.sparkSession
    languages = [row["lang"] for row in labelled.select("lang").distinct().orderBy("lang").collect()]
    centres, apart = np.zeros((len(languages), DIMENSIONS), np.float32), np.full(len(languages), -1.0)
    for _ in range(ROUNDS if languages else 0):
        model = spark.sparkContext.broadcast((languages, centres, apart, weights))
        found = (labelled.select("text", "lang").mapInArrow(_centroid_sums(model), "part int, bucket int, total double")
                 .groupBy("part", "bucket").agg(F.sum("total").alias("total")).toArrow())
        sums = np.zeros((2 * len(centres), DIMENSIONS + 1))
        sums[found["part"].to_numpy(), found["bucket"].to_numpy()] = found["total"].to_numpy()
        whole = sums[::2] + sums[1::2]
        norms, counts = np.linalg.norm(whole[:, :-1], axis=1) * FRACTION, whole[:, -1]
        names, parts = [], []
        for lang in dict.fromkeys(languages):
            own = [k for k, name in enumerate(languages) if name == lang]
            widest = max(own, key=lambda k: counts[k] - norms[k])
            split = len(own) < clusters and sums[2 * widest, -1] > 0 and sums[2 * widest + 1, -1] > 0
            for k in own:
                parts += [sums[2 * k], sums[2 * k + 1]] if split and k == widest else [whole[k]] if counts[k] else []
            names += [lang] * (len(parts) - len(names))
        totals = np.array(parts)
        lengths = np.linalg.norm(totals[:, :-1], axis=1)
        moved = (totals[:, :-1] / np.maximum(lengths, 1e-12)[:, None]).astype(np.float32)
        settled = len(moved) == len(centres) and np.linalg.norm(moved - centres, axis=1).max() < LEAST_MOVE
        # The length of a sum of unit vectors is the sum of their cosines to its direction.
        languages, centres, apart = names, moved, lengths * FRACTION / totals[:, -1]
        if settled:
            break
    return languages, centres


def _beginning_scores(model):
    """Scores of the labelled texts' beginnings, by length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, centres, weights = model.value
        for rows, offsets, data in _small_runs(batches):
            for length in LENGTHS:
                long = np.flatnonzero(np.diff(offsets) >= length)
                if len(long):
                    begun = data[(offsets[long][:, None] + np.arange(length)).ravel()]
                    vectors = _vectors(trigram_counts(np.arange(len(long) + 1) * length, begun), weights)
                    yield pa.record_batch({"lang": rows["lang"].take(pa.array(long)), "length": pa.array([length] * len(long), pa.int32()),
                                           "score": pa.array((vectors @ centres.T).max(axis=1).astype(np.float64))})
    return run


def _least_scores(least: np.ndarray, best: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The least score for each text's nearest centroid and length, between the measured lengths in proportion."""
    place = np.clip(np.log2(np.maximum(lengths, 1) / LENGTHS[0]), 0, len(LENGTHS) - 1)
    below = np.minimum(place.astype(np.int64), len(LENGTHS) - 2)
    return least[best, below] + (place - below) * (least[best, below + 1] - least[best, below])


def _predict(model, least: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centres, weights = model.value
        for rows, offsets, data in _small_runs(batches):
            letters = rows["has_letter"].to_numpy(zero_copy_only=False)
            if len(languages):
                likeness = _vectors(trigram_counts(offsets, data), weights) @ centres.T
                best = likeness.argmax(axis=1)
                score = np.where(letters, np.clip(likeness.max(axis=1), 0, 1), 0).astype(np.float64)
                far = likeness.max(axis=1) < _least_scores(least, best, np.diff(offsets))
                named = [languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), letters, strict=True)]
            else:
                score, named, far = np.zeros(rows.num_rows), [UNDETERMINED] * rows.num_rows, np.ones(rows.num_rows, bool)
            yield pa.record_batch({"doc_id": rows["doc_id"], "lang_pred": pa.array(named, pa.string()), "score": pa.array(score),
                                   "rejected": pa.array(far | ~letters)})
    return run


def identify_languages(spark: SparkSession, docs: DataFrame, training: Column | None = None, clusters: int = 4,
                       rejected_share: float = 0.005) -> DataFrame:
    """The language of every text, learned from the labelled rows that ``training`` selects (all by default).

    ``docs`` has ``doc_id``, ``text`` and ``lang``. All training rows teach,
    except those without text or language.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the cosine to the nearest
    centroid, 0 to 1) and ``rejected``: true if the nearest centroid is further
    away than from all but ``rejected_share`` of its language's labelled texts
    when cut to the same length. A text that is null or without a
    letter is ``und`` with score 0 and rejected, as is all if nothing could be learned.
    """
    ship_package(spark)
    labelled = docs.where("text is not null and lang is not null")
    labelled = documents_only(labelled if training is None else labelled.where(training), "doc_id", "text", "lang")
    counts = (labelled.select("text").mapInArrow(_document_frequencies, "bucket int, n bigint")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    frequency = np.zeros(DIMENSIONS + 1)
    for row in counts:
        frequency[row["bucket"]] = row["n"]
    weights = np.log((1 + frequency[-1]) / (1 + frequency[:-1])).astype(np.float32) + np.float32(0.01)

    languages, centres = _find_centroids(labelled, weights, clusters)
    model = spark.sparkContext.broadcast((languages, centres, weights))
    least = np.zeros((len(centres), len(LENGTHS)))
    if languages:
        scores = (labelled.select("text", "lang").mapInArrow(_beginning_scores(model), "lang string, length int, score double").groupBy("lang", "length")
                  .agg(F.percentile_approx("score", F.lit(rejected_share), F.lit(10_000)).alias("least"),
                       F.count("*").alias("texts")).orderBy("length").collect())
        for k, lang in enumerate(languages):
            known = [row for row in scores if row["lang"] == lang]
            # Of a length that few texts reach, the least typical one can't be told; the next shorter length counts there.
            enough = min(1 / max(rejected_share, 1e-9), max((row["texts"] for row in known), default=0))
            own = [(row["length"], row["least"]) for row in known if row["texts"] >= enough]
            if own:
                least[k] = np.interp(np.log2(LENGTHS), np.log2([length for length, _ in own]), [score for _, score in own])
    texts = documents_only(docs, "doc_id", "text").withColumn("has_letter", F.coalesce(F.expr(r"text rlike '\\p{L}'"), F.lit(False)))
    return texts.mapInArrow(_predict(model, least), "doc_id bigint, lang_pred string, score double, rejected boolean")


def drop_unidentified(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents whose language could be told; all columns stay."""
    rejected = identify_languages(spark, docs).where("rejected").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")
