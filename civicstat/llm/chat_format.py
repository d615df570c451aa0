"""Chat transcripts for training: cumulative snapshots collapsed, then rendered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers in one part of a conversation. Parts are worked on apart, so no task needs a whole one.
PART_TURNS = 256


def _numbered(conversations: DataFrame) -> DataFrame:
    """Distinct turns with the part of the conversation they belong to; a missing turn number counts as -1."""
    c = conversations
    number = F.coalesce(c["turn"].cast("bigint"), F.lit(-1))
    return (c.select(c["conv_id"], number.alias("number"), F.coalesce(c["role"], F.lit("unknown")).alias("role"),
                     F.coalesce(c["text"], F.lit("")).alias("text"))
            .where("conv_id is not null").distinct()
            .withColumn("part", F.floor((F.col("number") + 1) / PART_TURNS)))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """A hash of each conversation up to each of its turn numbers, and whether more turns follow.

    The hash joins one hash per turn by XOR, so running values can be taken
    within parts and shifted by what the parts before add up to.
    """
    steps = (turns.groupBy("conv_id", "part", "number")
             .agg(F.bit_xor(F.xxhash64("number", "role", "text")).alias("hash"), F.count("*").alias("turns")))
    parts = steps.groupBy("conv_id", "part").agg(F.bit_xor("hash").alias("hash"), F.sum("turns").alias("turns"))
    order = Window.partitionBy("conv_id").orderBy("part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", F.coalesce(F.bit_xor("hash").over(before), F.lit(0)).alias("hash_before"),
                         F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"),
                         F.lead(F.lit(True), 1, False).over(order).alias("more_parts"))
    order = Window.partitionBy("conv_id", "part").orderBy("number")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.select("conv_id", "part", "number", F.bit_xor("hash").over(upto).alias("hash"),
                           F.sum("turns").over(upto).alias("turns"), F.lead(F.lit(True), 1, False).over(order).alias("more"))
    return running.join(parts, ["conv_id", "part"]).select(
        "conv_id", "number", F.col("hash").bitwiseXOR(F.col("hash_before")).alias("hash"),
        (F.col("turns") + F.col("turns_before")).alias("turns"), (F.col("more") | F.col("more_parts")).alias("more"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of conversations that are no beginning of a longer one; of equal ones the smallest."""
    key = ["number", "turns", "hash"]
    hashes = prefix_hashes(turns)
    ends = hashes.where(~F.col("more")).groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    longer = hashes.where("more").select(*key).distinct()
    return ends.join(longer, key, "left_anti").select("conv_id")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render each conversation once, leaving out logged snapshots that a longer one continues.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Equal
    rows count once; several texts under one turn number stay together, in
    the order of role and text. A missing role reads ``unknown``, a missing
    text is empty, and rows without ``conv_id`` belong to no conversation.

    Returns ``conv_id``, ``part``, ``n_turns`` and ``text``, with each turn as
    ``<|im_start|>role``, its text and ``<|im_end|>``. Markers inside a text
    lose their bar. A conversation with turn numbers beyond 254 continues in
    further parts, to be read in order.
    """
    turns = _numbered(conversations)
    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    plain = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "<$1>")
    lines = F.transform(F.array_sort(F.collect_list(F.struct("number", "role", "text"))), lambda t: F.concat(
        F.lit("<|im_start|>"), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit("<|im_end|>\n")))
    return kept.groupBy("conv_id", "part").agg(F.count("*").alias("n_turns"), F.array_join(lines, "").alias("text"))
