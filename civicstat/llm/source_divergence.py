"""How far the sources of a language differ in their use of words.

Each source of a language is a column of counts over the language's common
words. Words are reordered so that equal counts come together, and each column
is run-length encoded. Two columns are then compared run by run: where the
borders of both cut the vocabulary, every word of a piece has the same two
counts, so one difference is worked out and multiplied by the piece's length.

The vocabulary is dealt out by hash, so a task sees all sources for a limited
number of words; differences are sums over words and add up across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.llm.storage import documents_only, stored
from civicstat.llm.words import LOWER, split_words, text_runs
from civicstat.session import ship_package

SCALE = 1_000_000_000
#: Words that a task compares at a time, and the limit of sources times words.
WORDS = 2_000
CELLS = 20_000_000

_BYTES = np.arange(256)
LETTERS = ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)
COUNTED = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word, and documents with it, for each group in a run of documents."""
    for rows, offsets, data in text_runs(batches, block_bytes=8_000_000):
        starts, ends = split_words(offsets, data, LETTERS)
        if not len(starts):
            continue
        borders = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        inside = pa.py_buffer(LOWER[data[LETTERS[data]]])
        terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(borders), inside).dictionary_encode()
        size = len(terms.dictionary)
        doc = np.repeat(np.arange(rows.num_rows), np.diff(np.searchsorted(starts, offsets)))
        cells, n = np.unique(doc * size + terms.indices.to_numpy(), return_counts=True)
        groups = pa.StructArray.from_arrays([rows["lang"], rows["source"]], ["lang", "source"])
        names = {}
        group = np.array([names.setdefault(tuple(g.values()), len(names)) for g in groups.to_pylist()])
        cells, back, docs = np.unique(group[cells // size] * size + cells % size, return_inverse=True, return_counts=True)
        of = pa.array(cells // size)
        yield pa.record_batch({
            "lang": pa.array([lang for lang, _ in names], pa.string()).take(of),
            "source": pa.array([source for _, source in names], pa.string()).take(of),
            "term": terms.dictionary.take(pa.array(cells % size)),
            "n": pa.array(np.bincount(back, weights=n).astype(np.int64)), "docs": pa.array(docs, pa.int64())})


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed share of each count in billionths, exact for totals of any size."""
    known, back = np.unique(counts, return_inverse=True)
    values = [1 + SCALE * (count + 2) // (total + 2 * terms) for count in known.tolist()]
    return np.array(values, np.int64)[back.reshape(counts.shape)]


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def run_starts(column: np.ndarray) -> np.ndarray:
    """First place of every run of equal values."""
    new = np.ones(len(column), bool)
    new[1:] = column[1:] != column[:-1]
    return np.flatnonzero(new)


def pair_sums(columns: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each column, the summed differences from all later ones."""
    order = np.lexsort(columns[::-1]) if columns.size else np.zeros(0, np.int64)
    runs = []
    for column in columns:
        column = column[order]
        starts = run_starts(column)
        runs.append((starts, column[starts]))
    for k, (starts, values) in enumerate(runs):
        sums = np.zeros(len(runs) - k - 1, np.int64)
        for j, (others, other_values) in enumerate(runs[k + 1:]):
            cuts = np.union1d(starts, others)
            lengths = np.diff(cuts, append=len(order))
            p = values[np.searchsorted(starts, cuts, side="right") - 1]
            q = other_values[np.searchsorted(others, cuts, side="right") - 1]
            sums[j] = (difference(p, q) * lengths).sum()
        yield k, sums


def _compare(top: int):
    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All sources of a language on one share of its words; rows without a word give the totals of each source."""
        rows = pa.Table.from_batches(batches)
        heads = rows.filter(pc.is_null(rows["term"])).sort_by("source")
        cells = rows.filter(pc.is_valid(rows["term"]))
        if not cells.num_rows and key[1].as_py():
            return
        sources, words = heads["source"].combine_chunks(), cells["term"].combine_chunks().dictionary_encode()
        row, word = pc.index_in(cells["source"].combine_chunks(), sources).to_numpy(), words.indices.to_numpy()
        counts = np.zeros((len(sources), len(words.dictionary)), np.int64)
        counts[row, word] = cells["n"].to_numpy()

        def found(source: pa.Array, part: str, item: pa.Array, value: pa.Array | np.ndarray) -> pa.RecordBatch:
            return pa.record_batch({"lang": pa.repeat(key[0], len(item)), "source": source, "part": pa.repeat(part, len(item)),
                                    "item": item, "value": value})

        terms = heads["terms"][0].as_py()
        columns = np.stack([shares(own, total, terms) for own, total in zip(counts, heads["total"].to_pylist(), strict=True)])
        for k, sums in pair_sums(columns):
            own, others = pa.repeat(sources[k], len(sums)), sources[k + 1:]
            yield found(own, "pair", others, sums)
            yield found(others, "pair", own, sums)

        usual = shares(counts.sum(axis=0), heads["lang_total"][0].as_py(), terms)
        p, q = columns[row, word], usual[word]
        more = np.flatnonzero(p > q)
        best = pa.table({"row": row[more], "value": difference(p[more], q[more]), "item": words.dictionary.take(pa.array(word[more]))})
        best = best.sort_by([("row", "ascending"), ("value", "descending"), ("item", "ascending")]).combine_chunks()
        own = best["row"].to_numpy()
        best = best.filter(pa.array(np.arange(len(own)) - np.searchsorted(own, own) < top))
        for batch in best.to_batches():
            yield found(sources.take(batch["row"]), "term", batch["item"], batch["value"])
    return compare


def source_divergence(spark: SparkSession, docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the words that set each source apart.

    Uses columns ``text``, ``lang`` and ``source``; null counts as empty.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` has a row for every other source of the language, part
    ``term`` the ``top`` words that the source uses more than its language
    does. Only words in at least ``least_docs`` documents of the language
    count. Sources without such words are compared too; a language without
    any has distances of 0. Equal values rank by item. An empty table gives
    an empty result.
    """
    ship_package(spark)
    docs = documents_only(docs, "text", "lang", "source").fillna("")
    counted = stored(docs.mapInArrow(_count, COUNTED).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
                     "word-counts")
    common = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    cells = stored(counted.join(common, ["lang", "term"]).select("lang", "source", "term", "n"), "common-word-counts")

    of_lang = cells.groupBy("lang").agg(F.sum("n").alias("lang_total")).join(
        cells.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms")), "lang")
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    heads = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left")
                   .fillna(0, ["total", "lang_total", "terms"]), "source-totals")
    sizes = heads.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms")).agg(F.max("sources"), F.max("terms")).first()
    words = max(1, min(WORDS, CELLS // (sizes[0] or 1)))
    last_share = (sizes[1] or 0) // words

    rows = (cells.withColumn("share", F.pmod(F.xxhash64("term"), F.lit(last_share + 1)))
            .unionByName(heads.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(last_share)))), allowMissingColumns=True))
    found = (rows.groupBy("lang", "share").applyInArrow(_compare(top), FOUND)
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
