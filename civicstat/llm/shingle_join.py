"""Self-join of documents on the Jaccard similarity of their word shingles.

Documents whose shingle sets are equal are one class from the start. Of each
class, only the rarest shingles are dealt out: two sets that are similar
enough always share one of them. Every group of classes with a common rare
shingle goes through a signature tree on small bitmaps, which yields the
classes that may be similar. Those meet again with bitmaps as large as their
sets need, and what is left with the whole sets, on which the tree decides
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.components import connected_components
from civicstat.llm.counters import SCHEMA, sliced, summed
from civicstat.llm.signature_tree import link_groups
from civicstat.llm.storage import documents_only, group_starts, stored, whole_groups
from civicstat.llm.words import SPACED, Words, hash_words, mix
from civicstat.session import ship_package

#: Counters of shingle frequencies; rare shingles may share one.
COUNTERS = 1 << 20
#: Small bitmaps have 2 ** (LEVEL + 1) bits, two for each shingle of a set of 2 ** LEVEL.
LEVEL = 9
BITS = 2 << LEVEL
#: A group of more classes or shingles is dealt out in parts of this size.
PART_CLASSES, PART_SHINGLES = 4096, 1_000_000
#: One class in so many of a part's is an exemplar, which all parts of its group have.
EXEMPLAR_SHARE = 64
#: Parts in which the documents of a class learn their component.
COPY_PARTS = 256
#: Rows and shingles of groups that a task holds at a time.
GROUP_ROWS, GROUP_SHINGLES = 50_000, 500_000


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every document, ascending, and where each document's begin.

    A document of fewer words has one shingle, its whole sequence.
    """
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    rolled = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        rolled = rolled * np.uint64(0x9FB21C651E98DF25) + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    pieces = []
    for d, n in enumerate(counts.tolist()):
        if n >= length:
            own = np.sort(rolled[first[d] : first[d + 1] - length + 1])
            pieces.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            value = np.array([n], np.uint64)
            for k in range(first[d], first[d + 1]):
                value = mix(value + hashes[k : k + 1])
            pieces.append(value)
        else:
            pieces.append(hashes[:0])
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).astype(np.int64)
    return np.concatenate(pieces) if pieces else hashes[:0], bounds


def _count_shingles(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for words in hash_words(batches, SPACED):
            shingles, _ = shingle_sets(words, length)
            total += np.bincount((shingles & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield sliced(total)
    return run


LARGE = pa.list_(pa.struct([("level", pa.int32()), ("bitmap", pa.binary())]))


def _large_bitmaps(shingles: np.ndarray, small: bytes, percent: int) -> list[dict]:
    """Bitmaps by level, the size of sets that it suits; similar sets have a level in common."""
    size = len(shingles)
    level = max(LEVEL, (size - 1).bit_length())
    levels = [level] if 100 * size < percent << level else [level, level + 1]
    found = []
    for k in levels:
        if k > LEVEL:
            flags = np.zeros(2 << k, np.uint8)
            flags[(shingles >> np.uint64(63 - k)).astype(np.int64)] = 1
        found.append({"level": k, "bitmap": np.packbits(flags, bitorder="little").tobytes() if k > LEVEL else small})
    return found


def _describe(length: int, percent: int, frequencies):
    """Size, class, bitmap and rare shingles of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequencies.value.astype(np.uint64) << np.uint64(40)
        for words in hash_words(batches, SPACED):
            shingles, bounds = shingle_sets(words, length)
            sizes = np.diff(bounds)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            flags = np.zeros((len(sizes), BITS), np.uint8)
            flags[doc, (shingles >> np.uint64(54)).astype(np.int64)] = 1
            small = [b.tobytes() for b in np.packbits(flags, axis=1, bitorder="little")]
            large = [_large_bitmaps(shingles[a:b], bitmap, percent)
                     for a, b, bitmap in zip(bounds[:-1], bounds[1:], small, strict=True)]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)))
            # The count first, then bits of the hash: rare shingles come first in one order for all sets.
            ranked = common[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)] | (shingles >> np.uint64(24))
            kept = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
            rare = [np.partition(ranked[a:b], k - 1)[:k] if k < b - a else ranked[a:b]
                    for a, b, k in zip(bounds[:-1].tolist(), bounds[1:].tolist(), kept.tolist(), strict=True)]
            ends = np.concatenate(([0], np.cumsum([len(r) for r in rare]))).astype(np.int32)
            yield pa.record_batch({
                "doc_id": words.rows["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                "class": pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                "bitmap": pa.array(small, pa.binary()), "large": pa.array(large, LARGE),
                "rare": pa.ListArray.from_arrays(ends, np.concatenate(rare).view(np.int64) if rare else [])})
    return run


GROUP = ["level", "grp", "part"]


def _may_be_similar(percent: int):
    """Links between classes of a group whose bitmaps leave room for enough overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mixed in whole_groups(batches, GROUP, GROUP_ROWS):
            bounds = np.append(group_starts(mixed, GROUP[:1]), mixed.num_rows)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):  # bitmaps of one level are equally long
                table = mixed.slice(a, b - a)
                bits = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint64).reshape(b - a, -1)
                sizes, classes = table["n_shingles"].to_numpy(), table["class"].to_numpy()
                slack = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
                yield _links(classes, link_groups(group_starts(table, GROUP), sizes, bits, slack, percent))
    return run


def _links(classes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Every class linked with the first of its component, each pair once."""
    linked = labels != np.arange(len(labels))
    pairs = np.unique(np.stack((classes[linked], classes[labels[linked]]), axis=1), axis=0)
    return pa.record_batch({"class": pa.array(pairs[:, 0]), "linked": pa.array(pairs[:, 1])})


def _are_similar(length: int, percent: int):
    """Links between classes of a group whose whole sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP, 200):
            starts = np.append(group_starts(table, GROUP), table.num_rows)
            ends = np.concatenate(([0], np.cumsum(table["n_shingles"].to_numpy())))[starts]
            at = 0
            while at < len(starts) - 1:  # as many groups as a task can hold at a time
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + GROUP_SHINGLES, side="right")) - 1)
                rows = table.slice(starts[at], starts[to] - starts[at])
                found = [shingle_sets(words, length) for words in hash_words(iter(rows.to_batches()), SPACED)]
                sizes = np.concatenate([np.diff(bounds) for _, bounds in found])
                own = starts[at:to] - starts[at]
                bits = _exact_bitmaps(np.concatenate([sets for sets, _ in found]), sizes, own)
                yield _links(rows["class"].to_numpy(), link_groups(own, sizes, bits, np.zeros(len(sizes), np.int64), percent))
                at = to
    return run


def _exact_bitmaps(shingles: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bitmaps with a bit of its own for each shingle that several sets of a group have."""
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(sizes))))
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((shingles, group[row]))
    value, owner, row = shingles[order], group[row][order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    number = np.cumsum(new) - 1
    shared = np.bincount(number) > 1
    rank = np.cumsum(shared) - 1
    owners = owner[new]
    before = np.concatenate(([0], np.cumsum(np.bincount(owners[shared], minlength=len(starts)))))[:-1]
    column = rank - before[owners]
    use = shared[number]
    columns = column[number][use]
    width = int(columns.max(initial=0)) // 64 + 1
    bits = np.zeros((len(sizes), width), np.uint64)
    np.bitwise_or.at(bits, (row[use], columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64))
    return bits


def _joined(grouped: DataFrame, compare) -> DataFrame:
    """The links that a comparison finds within groups."""
    return (grouped.repartition(*GROUP).sortWithinPartitions(*GROUP)
            .mapInArrow(compare, "class bigint, linked bigint").distinct())


def _links_within(members: DataFrame, shingles: str, compare, filled=lambda dealt: dealt) -> DataFrame:
    """Links that connect all similar classes of each group.

    ``members`` has ``level``, ``grp`` and ``class``; ``shingles`` is how many of
    them a member brings, and ``filled`` adds the columns to compare. A large
    group is dealt out in parts that have its exemplars in common, which is
    enough to connect near copies. Members that are still apart from the
    group's largest component then meet all others, so no link is missed.
    """
    key = ["level", "grp"]
    parts = F.greatest(F.ceil(F.col("classes") / PART_CLASSES), F.ceil(F.col("shingles") / PART_SHINGLES))
    sizes = members.groupBy(*key).agg(F.count("*").alias("classes"), F.sum(F.expr(shingles)).alias("shingles"), F.min("class").alias("first"))
    sizes = stored(sizes.where("classes > 1").select(*key, "classes", "first", parts.alias("parts")), "groups")
    own = F.pmod(F.xxhash64("class"), "parts")
    every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    exemplar = (F.col("class") == F.col("first")) | (F.pmod(F.xxhash64("class", F.lit("exemplar")), F.col("parts") * EXEMPLAR_SHARE) == 0)
    dealt = members.join(sizes, key).withColumn("part", F.explode(F.when(exemplar, every).otherwise(F.array(own))))
    links = stored(_joined(filled(dealt.drop("classes", "first", "parts")), compare), "links")
    large = sizes.where("parts > 1").drop("first")
    if large.isEmpty():
        return links

    found = connected_components(links, "class", "linked").withColumnRenamed("node", "class")
    placed = (members.join(large, key).join(found, "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    largest = (placed.groupBy(*key, "component").agg(F.count("*").alias("n"))
               .groupBy(*key).agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("all"))
               .where("most.n < all")
               .select(*key, F.col("most.component").alias("largest"), (F.col("all") - F.col("most.n")).alias("apart")))
    # Blocks of members that are apart, in as many parts as their share of the group asks for.
    blocks = F.ceil(F.col("parts") * F.col("apart") / F.col("classes"))
    block = F.pmod(F.xxhash64("class", F.lit("block")), "blocks")
    met = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: F.col("own") * F.col("blocks") + b)
    meets = F.transform(every, lambda p: p * F.col("blocks") + F.col("block"))
    dealt = (placed.join(largest, key).withColumn("blocks", blocks).withColumn("own", own).withColumn("block", block)
             .withColumn("part", F.explode(F.when(F.col("component") == F.col("largest"), met).otherwise(F.array_union(met, meets))))
             .drop("classes", "parts", "component", "largest", "apart", "blocks", "own", "block"))
    return links.unionByName(_joined(filled(dealt), compare))


def _blocks(links: DataFrame) -> DataFrame:
    """Every linked class with its component as a group."""
    found = connected_components(links, "class", "linked").select(F.col("node").alias("class"), F.col("component").alias("grp"))
    return found.unionByName(found.select(F.col("grp").alias("class"), "grp").distinct())


def shingle_components(spark: SparkSession, docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by the similarity of their shingle sets.

    ``docs`` has unique ``doc_id`` and ``text``. A document's set has the
    distinct runs of ``length`` words, lower-cased in A-Z and cut at white
    space; one of fewer words has its whole sequence. Two documents link when
    100 times the size of their sets' intersection reaches ``percent`` times
    that of their union. Documents without words or text link with nothing.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links. Rows without ``doc_id`` return as they are.
    """
    ship_package(spark)
    docs = documents_only(docs, "doc_id", "text")
    counted = docs.select("text").mapInArrow(_count_shingles(length), SCHEMA)
    frequencies = spark.sparkContext.broadcast(np.minimum(summed(counted, COUNTERS), 2**24 - 1).astype(np.int32))

    described = stored(docs.mapInArrow(
        _describe(length, percent, frequencies),
        "doc_id bigint, n_shingles bigint, class bigint, bitmap binary, "
        "large array<struct<level: int, bitmap: binary>>, rare array<bigint>"), "shingles")
    filled = described.where("n_shingles > 0")
    classes = filled.groupBy("class", "n_shingles").agg(F.min("doc_id").alias("first_id"))

    # One row a class: that of its first document.
    leaders = stored(filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "classes")
    rare = leaders.select("class", F.lit(0).alias("level"), F.explode(F.array_distinct("rare")).alias("grp"))
    small = leaders.select("class", "n_shingles", "bitmap")
    blocks = _blocks(_links_within(rare, "0", _may_be_similar(percent), lambda dealt: dealt.join(small, "class")))

    large = (leaders.join(blocks, "class").select("class", "grp", "n_shingles", F.explode("large").alias("own"))
             .select("class", "grp", "n_shingles", "own.*"))
    blocks = _blocks(_links_within(large, "0", _may_be_similar(percent)))

    members = leaders.select("doc_id", "class", "n_shingles", F.lit(0).alias("level")).join(blocks, "class")
    links = _links_within(members, "n_shingles", _are_similar(length, percent),
                          lambda dealt: dealt.join(docs, "doc_id").select(*GROUP, "class", "n_shingles", "text"))
    firsts = leaders.select("class", F.col("doc_id").alias("first_id"))
    links = (links.join(firsts, "class").withColumnRenamed("first_id", "one").drop("class")
             .join(firsts.withColumnRenamed("class", "linked"), "linked"))
    merged = connected_components(links, "one", "first_id")
    found = (classes.join(merged.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("class", "n_shingles", F.coalesce("component", "first_id").alias("component")))
    # Copies of one text are spread over parts; each part looks its class up once.
    copies = described.select("doc_id", "n_shingles", "class", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).alias("part"))
    found = copies.select("class", "n_shingles", "part").distinct().join(found, ["class", "n_shingles"])
    return (copies.join(found, ["class", "n_shingles", "part"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that have a near duplicate of a smaller ``doc_id``; all columns stay."""
    copies = shingle_components(spark, docs, length, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
