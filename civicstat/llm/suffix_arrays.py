"""Verbatim benchmark passages in training documents, found with suffix arrays.

Every task sorts the word suffixes of the documents it holds, a shard at a
time, and looks up all benchmark suffixes in that order by binary search. The
documents never move; the benchmark travels to them in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.storage import documents_only
from civicstat.llm.words import PLAIN, hash_words
from civicstat.session import ship_package

SHARD_BYTES = 4_000_000
#: Words of benchmark items sent to the executors at a time.
BLOCK_WORDS = 1_000_000

FOUND = ("doc_id bigint, n_words bigint, hits array<struct<start: int, end: int>>, items array<string>, "
         "longest_match bigint, longest_at bigint")


def suffix_array(words: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Word positions in the order of the suffixes that begin there.

    ``ends`` has the end of each position's document, where its suffix stops.
    Suffixes are told apart by their first ``depth`` words at least, with a
    word's own value as its order and the end of a document before any word.
    """
    count = len(words)
    order = np.argsort(words, kind="stable")
    rank, reach = _ranks(words[order], order), 1
    while reach < depth and rank.max(initial=0) < count:
        after = np.arange(count) + reach
        inside = after < ends
        following = np.zeros(count, np.int64)
        following[inside] = rank[after[inside]]
        key = rank * (count + 1) + following
        order = np.argsort(key, kind="stable")
        rank, reach = _ranks(key[order], order), 2 * reach
    return order


def _ranks(ordered: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks from 1 of all positions, equal for equal values."""
    new = np.ones(len(ordered), np.int64)
    new[1:] = ordered[1:] != ordered[:-1]
    rank = np.empty(len(ordered), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def search(order: np.ndarray, words: np.ndarray, ends: np.ndarray, tests: np.ndarray, starts: np.ndarray,
           lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of ``order`` whose suffixes begin with ``lengths`` words of ``tests`` from each of ``starts``."""
    def bound(after_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(order), np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            suffix, test, length = order[middle], starts[open_], lengths[open_]
            smaller = np.full(len(open_), after_equal)
            todo = np.arange(len(open_))
            for k in range(int(length.max())):
                todo = todo[k < length[todo]]
                at = suffix[todo] + k
                over = at >= ends[suffix[todo]]
                mine, theirs = words[np.minimum(at, len(words) - 1)], tests[test[todo] + k]
                less, equal = over | (mine < theirs), ~over & (mine == theirs)
                smaller[todo[~equal]] = less[~equal]
                todo = todo[equal]
                if not len(todo):
                    break
            low[open_[smaller]] = middle[smaller] + 1
            high[open_[~smaller]] = middle[~smaller]
        return low
    return bound(False), bound(True)


def _find(block, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tests, item, starts, lengths = block.value
        for shard in hash_words(batches, PLAIN, block_bytes=SHARD_BYTES):
            words, doc, first = shard.hashes, shard.doc, shard.first
            n_docs = shard.rows.num_rows
            ends = first[doc + 1]
            known = np.sort(words)
            present = np.zeros(len(tests) + 1, np.int64)
            if len(words):
                np.cumsum(known[np.minimum(np.searchsorted(known, tests), len(known) - 1)] == tests, out=present[1:])
            likely = np.flatnonzero(present[starts + lengths] - present[starts] == lengths)
            if len(likely):
                order = suffix_array(words, ends, int(lengths.max()))
                low, high = search(order, words, ends, tests, starts[likely], lengths[likely])
            else:
                order, low, high = words[:0].astype(np.int64), likely, likely
            times = high - low
            test = np.repeat(likely, times)
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            place = order[np.repeat(low, times) + within]

            change = np.bincount(place, minlength=len(words) + 1) - np.bincount(place + lengths[test], minlength=len(words) + 1)
            hit = np.cumsum(change)[:-1] > 0
            begins, stops = hit.copy(), hit.copy()
            begins[1:] &= ~hit[:-1] | (doc[1:] != doc[:-1])
            stops[:-1] &= ~hit[1:] | (doc[1:] != doc[:-1])
            begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
            base = first[doc[begins]]
            pairs = np.unique(doc[place] * len(names) + item[test])
            longest, longest_at = _longest(place, starts[test], lengths[test], doc, first, n_docs)
            yield pa.record_batch({
                "doc_id": shard.rows["doc_id"], "n_words": pa.array(np.diff(first), pa.int64()),
                "hits": pa.ListArray.from_arrays(
                    np.searchsorted(begins, first).astype(np.int32),
                    pa.StructArray.from_arrays([pa.array(begins - base, pa.int32()), pa.array(stops - base, pa.int32())],
                                               ["start", "end"])),
                "items": pa.ListArray.from_arrays(
                    np.searchsorted(pairs, np.arange(n_docs + 1) * len(names)).astype(np.int32),
                    pa.array([names[k] for k in (pairs % len(names)).tolist()], pa.string())),
                "longest_match": pa.array(longest, pa.int64()),
                "longest_at": pa.array(longest_at, pa.int64(), mask=longest == 0)})
    return run


def _longest(place, test, length, doc, first, n_docs) -> tuple[np.ndarray, np.ndarray]:
    """Length and place of every document's longest verbatim match.

    Windows that follow each other word by word in both texts are one match.
    """
    longest, at = np.zeros(n_docs, np.int64), np.zeros(n_docs, np.int64)
    if not len(place):
        return longest, at
    order = np.lexsort((place, place - test))
    place, test, length = place[order], test[order], length[order]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1] + 1) | (test[1:] != test[:-1] + 1)
    begin = np.flatnonzero(new)
    total = np.diff(np.append(begin, len(place))) - 1 + length[begin]
    owner = doc[place[begin]]
    order = np.lexsort((-place[begin], total))
    longest[owner[order]] = total[order]
    at[owner[order]] = (place[begin] - first[owner])[order]
    return longest, at


def _blocks(benchmark: DataFrame, window: int) -> Iterator[tuple]:
    """Benchmark items in blocks: names, words, and each window's item, start and length."""
    held, count = [], 0
    rows = benchmark.select(F.coalesce(benchmark["item_id"].cast("string"), F.lit("")).alias("name"), "text").toLocalIterator()
    for name, text in rows:
        batch = pa.record_batch({"text": pa.array([text], pa.string())})
        words = next(hash_words(iter([batch]), PLAIN)).hashes
        if len(words):
            held.append((name, words))
            count += len(words)
        if count >= BLOCK_WORDS:
            yield _block(held, window)
            held, count = [], 0
    yield _block(held, window)


def _block(items: list[tuple[str, np.ndarray]], window: int) -> tuple:
    sizes = np.array([len(words) for _, words in items], np.int64)
    windows = np.maximum(1, sizes - window + 1)
    item = np.repeat(np.arange(len(items)), windows)
    starts = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    starts += np.repeat(np.cumsum(sizes) - sizes, windows)
    tests = np.concatenate([words for _, words in items]) if items else np.zeros(0, np.uint64)
    return [name for name, _ in items] or [""], tests, item, starts, np.minimum(sizes, window)[item]


def benchmark_matches(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents repeat benchmark items word for word.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Words are runs of digits, letters and non-ASCII characters,
    lower-cased in A-Z. Any ``window`` words in a row of an item count as a
    match, or all of a shorter item. Null texts and items without words match
    nothing; an item without an id has the empty name.

    Returns one row a document: ``doc_id``, ``n_words``, ``hits`` (ranges of
    matched words), ``items`` (ids, sorted as strings), ``n_hit`` (matched
    words), and the length and first word of its longest match.
    """
    ship_package(spark)
    docs = documents_only(docs, "doc_id", "text")
    found = [docs.mapInArrow(_find(spark.sparkContext.broadcast(block), window), FOUND) for block in _blocks(benchmark, window)]
    every = reduce(DataFrame.unionByName, found)
    if len(found) > 1:
        best = F.max(F.struct("longest_match", "longest_at"))
        every = (every.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"),
                                             F.flatten(F.collect_list("items")).alias("items"), best.alias("best"))
                 .select("doc_id", "n_words", "hits", "items", "best.*"))
    # Ranges in order: each adds the words beyond the furthest end before it.
    n_hit = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, h: F.struct((a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], a["upto"]))).alias("n"),
                              F.greatest(a["upto"], h["end"]).alias("upto")), lambda a: a["n"].cast("bigint"))
    return every.withColumn("n_hit", n_hit).withColumn("items", F.array_sort(F.array_distinct("items")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that repeat no benchmark window; all columns stay."""
    hit = benchmark_matches(spark, docs, benchmark, window).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")
