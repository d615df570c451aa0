"""Prefix trie of conversations, built by halving its depth again and again.

Every place in a conversation stands for a node: the sequence of turns up to
there. Conversations are cut at half depth and the prefixes above the cut are
named; the upper half and all lower halves are then cut in the same way, all at
once, until every place has its node's name. Two places have the same name if
and only if the turns before them are equal.

Totals of subtrees go the opposite way. Neighbouring levels are joined first,
then pairs of levels, then fours: each time, the totals of the lower trees are
grafted onto the nodes above the cut. A trie of depth d takes log2(d) steps,
and neither a long conversation nor a common first turn gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.llm.storage import documents_only, stored
from civicstat.session import ship_package

#: Turns numbered together; longer conversations are numbered in several groups.
BLOCK = 1_000
#: Ids joined into one text before a digest reads them.
IDS = 65_536
#: A node with more than this share of all nodes as children is looked up by broadcast; there can't be more such nodes than this.
WIDE = 1_000


@dataclass
class PrefixTrie:
    """``nodes`` has a row for each node; ``ends`` tells for each ``conv_id`` the ``node`` of its last turn."""

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """Adds ``place``, the position of each turn in its conversation from 1; a null ``turn`` comes first.

    Equal turns are ordered by the columns ``ties``.
    """
    turns = turns.withColumn("block", F.coalesce(F.expr(f"turn div {BLOCK}"), F.lit(-2**63)))
    up_to = F.sum("count").over(Window.partitionBy("conv_id").orderBy("block"))
    before = turns.groupBy("conv_id", "block").count().select("conv_id", "block", (up_to - F.col("count")).alias("before"))
    within = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), *ties)
    return (turns.withColumn("place", F.row_number().over(within)).join(before, ["conv_id", "block"])
            .withColumn("place", F.col("place") + F.col("before")).drop("block", "before"))


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _named_places(lengths: DataFrame, turns: DataFrame, levels: int) -> DataFrame:
    """The node at every place of every conversation: columns ``conv_id``, ``depth`` and ``node``."""
    runs = [turns.select("conv_id", (F.col("place") - 1).alias("run"), F.col("content").alias("name"))]
    for _ in range(levels - 1):
        pairs = runs[-1].groupBy("conv_id", F.expr("run div 2").alias("run"))
        pairs = pairs.agg(_name(F.min_by("name", "run"), F.max_by("name", "run")).alias("name"), F.count("*").alias("halves"))
        runs.append(stored(pairs.where("halves = 2").drop("halves"), "turn-runs"))
    places = lengths.select("conv_id", F.lit(0).cast("bigint").alias("run"), F.unhex(F.lit("")).alias("node"))
    for upper in reversed(runs):
        cut = upper.select("conv_id", F.expr("run div 2").alias("run"), "name").where(upper["run"] % 2 == 0)
        lower = F.when(F.col("name").isNotNull(), F.struct((2 * F.col("run") + 1).alias("run"), _name("node", "name").alias("node")))
        halves = F.array_compact(F.array(F.struct((2 * F.col("run")).alias("run"), "node"), lower))
        places = places.join(cut, ["conv_id", "run"], "left").select("conv_id", F.inline(halves))
    return places.withColumnRenamed("run", "depth")


def _with_parents(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """Adds each node's number of children and its parent's smallest member."""
    above = places.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = stored(nodes.join(above, ["conv_id", "depth"], "left"), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    wide = F.broadcast(parents.where(F.col("n_children") * WIDE > nodes.count()).drop("n_children"))
    return nodes.join(wide, "parent").unionByName(
        nodes.join(wide, "parent", "left_anti").join(parents.drop("n_children"), "parent", "left"))


def _graft(totals: DataFrame, places: DataFrame, height: int) -> DataFrame:
    """Add the totals of trees that start below a cut to the ``height`` levels above it."""
    lower = totals.where(F.col("depth") % (2 * height) == height)
    lower = lower.groupBy(F.col("parent_conv_id").alias("conv_id"), F.expr(f"(depth - 1) div {height}").alias("levels"))
    lower = lower.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    upper = places.select("conv_id", F.expr(f"depth div {height}").alias("levels"), "node")
    grafts = lower.join(upper, ["conv_id", "levels"]).groupBy("node").agg(F.sum("more_leaves").alias("more_leaves"),
                                                                         F.sum("more_saved").alias("more_saved"))
    return totals.join(grafts, "node", "left").fillna(0, ["more_leaves", "more_saved"]).withColumns(
        {"n_leaves": F.col("n_leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved")}).drop("more_leaves", "more_saved")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations' turns (role and text).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id``, which take part without any turn. Null roles
    and texts count as empty, a null turn comes first, equal turns have a fixed
    order, repeated rows are turns of their own, and rows without a ``conv_id``
    belong to no conversation. An empty table has no nodes, not even a root.

    Nodes have ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``
    (null for the root), ``n_convs`` (conversations that start with it),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree) and ``saved``:
    characters of its subtree that needn't be read again when conversations
    share their prefixes.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turns = documents_only(turns, "conv_id", "turn", "role", "text").where("conv_id is not null").select(
        "conv_id", "turn", _name(F.length(role).cast("string"), F.lit(":"), role, text).alias("content"), F.length(text).alias("chars"))
    turns = stored(number_turns(turns, "content").drop("turn"), "numbered-turns")
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("last"))
    if conversations is not None:
        also = documents_only(conversations, "conv_id").where("conv_id is not null").distinct()
        lengths = lengths.join(also, "conv_id", "full").fillna(0, ["last"])
    levels = max(1, int(turns.agg(F.max("place")).first()[0] or 0).bit_length())

    places = _named_places(lengths, turns, levels).join(
        turns.select("conv_id", F.col("place").alias("depth"), "chars"), ["conv_id", "depth"], "left")
    places = stored(places, "trie-places")
    nodes = places.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                                       F.coalesce(F.max("chars"), F.lit(0)).alias("chars"))
    nodes = _with_parents(nodes, places)
    totals = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("bigint"), "saved": (F.col("n_convs") - 1) * F.col("chars")})
    for level in range(levels):
        totals = stored(_graft(totals, places, 2**level), "trie-totals")
    ends = places.join(lengths.withColumnRenamed("last", "depth"), ["conv_id", "depth"]).select("node", "conv_id")
    return PrefixTrie(totals.drop("parent", "chars"), ends)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of equal nodes, read piece by piece."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if name == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, sha256()
            digest.update(ids.encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.binary()), "digest": pa.array([d for _, d in done], pa.string())})
    if node is not None:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "digest": pa.array([digest.hexdigest()])})


def digest_ends(spark: SparkSession, ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and with commas between: columns ``node`` and ``digest``.

    Ids are joined into pieces of limited length by many tasks, so a digest of any number of ids needs little memory.
    """
    ship_package(spark)
    pieces = ends.groupBy("node", F.expr(f"conv_id div {IDS}").alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        _digest, "node binary, digest string")
