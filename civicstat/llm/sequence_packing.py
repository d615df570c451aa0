"""Packing documents into training sequences of fixed capacity by best fit."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.session import ship_package

#: Pieces that are packed together. They are dealt out by hash, so no key gathers more.
SHARD_PIECES = 8_000


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of every piece, longest pieces first.

    Bins are ordered by the room they have left. From the tightest that fits,
    the search goes on to the next until a bin has neither the piece's source
    nor its duplicate cluster; bitmaps of both tell. If none is left, a new
    bin opens. A negative cluster conflicts with nothing.
    """
    bins = [0] * len(lengths)
    room: list[tuple[int, int]] = []
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        length, source = lengths[k], 1 << sources[k]
        cluster = 1 << clusters[k] if clusters[k] >= 0 else 0
        at = bisect_left(room, (length, -1))
        while at < len(room) and (source_bits[room[at][1]] & source or cluster_bits[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        source_bits[chosen] |= source
        cluster_bits[chosen] |= cluster
        bins[k] = chosen
        if left > length:
            insort(room, (left - length, chosen))
    return bins


def _cut(capacity: int):
    """Texts in pieces of at most ``capacity`` characters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows, numbers, starts, pieces = batch.slice(at, 1_000), [], [], []
                for k, text in enumerate(rows["text"].to_pylist()):
                    for start in range(0, len(text), capacity):
                        numbers.append(k)
                        starts.append(start)
                        pieces.append(text[start : start + capacity])
                taken = rows.drop_columns(["text"]).take(pa.array(numbers, pa.int64()))
                yield (taken.append_column("start", pa.array(starts, pa.int64()))
                       .append_column("length", pa.array([len(p) for p in pieces], pa.int64()))
                       .append_column("text", pa.array(pieces, rows["text"].type)))
    return run


def _pack(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["item", "start"], ignore_index=True)
        sources = pd.factorize(pieces["source"], use_na_sentinel=False)[0]
        cluster, known = pd.factorize(pieces["cluster"])
        repeated = np.bincount(cluster, minlength=len(known)) > 1
        cluster = np.where(repeated[cluster], np.cumsum(repeated)[cluster] - 1, -1)
        bins = best_fit(pieces["length"].tolist(), sources.tolist(), cluster.tolist(), capacity)
        return pd.DataFrame({"item": pieces["item"], "start": pieces["start"],
                             "sequence_id": pieces["shard"].astype("int64") * 2**32 + np.array(bins, np.int64)})
    return run


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = 8_192, cluster: str | None = None) -> DataFrame:
    """Fill sequences of at most ``capacity`` characters with whole texts.

    ``docs`` has ``doc_id``, ``text`` and ``source``. A longer text is cut; its
    full pieces have a sequence each and the rest is packed like a document.
    No sequence holds two pieces of one source or two equal texts, so a
    sequence mixes sources and repeats nothing. ``cluster`` may name a column
    with groups of near copies, of which a sequence then holds one at most;
    where it is null, only equal texts are kept apart. A missing source is a source
    of its own. Null and empty texts fill nothing and are in no sequence.
    Equal rows count once.

    Returns one row a sequence: ``sequence_id``, ``n_chars``, ``doc_ids``,
    ``starts`` (the first character of each piece in its document) and
    ``lengths``, and ``text``, the pieces joined without a separator, in the
    order of ``doc_ids``. The lengths tell where a piece ends, so that
    attention can be kept within it.
    """
    ship_package(spark)
    item = F.coalesce(docs["doc_id"].cast("bigint"), F.xxhash64(docs["text"]))
    texts = (docs.select(item.alias("item"), docs["doc_id"].cast("bigint").alias("doc_id"), docs["source"].cast("string").alias("source"),
                         (F.when(docs[cluster].isNotNull(), F.xxhash64(docs[cluster])) if cluster else F.lit(None).cast("bigint")).alias("near"),
                         docs["text"]).where("length(text) > 0"))
    pieces = texts.mapInArrow(_cut(capacity), "item bigint, doc_id bigint, source string, near bigint, start bigint, length bigint, text string")
    total = texts.select(F.sum(F.ceil(F.length("text") / capacity))).first()[0] or 0
    shards = max(1, -(-int(total) // SHARD_PIECES))
    sizes = pieces.select("item", "start", "length", "source", F.coalesce("near", F.xxhash64("text")).alias("cluster"),
                          F.pmod(F.xxhash64("item", "start"), F.lit(shards)).alias("shard")).distinct()
    placed = sizes.groupBy("shard").applyInPandas(_pack(capacity), "item bigint, start bigint, sequence_id bigint")
    piece = F.struct(-F.length("text"), "doc_id", "start", "text").alias("piece")
    return (pieces.join(placed, ["item", "start"]).groupBy("sequence_id")
            .agg(F.array_sort(F.collect_set(piece)).alias("pieces"))
            .select("sequence_id", F.length(F.array_join("pieces.text", "")).cast("bigint").alias("n_chars"),
                    F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.start").alias("starts"),
                    F.transform("pieces.text", lambda t: F.length(t).cast("bigint")).alias("lengths"),
                    F.array_join("pieces.text", "").alias("text")))
