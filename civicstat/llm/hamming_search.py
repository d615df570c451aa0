"""Exact nearest neighbours of binary codes with multi-index hashing.

A code is cut into segments of 16 bits, and each segment has a table of the
codes by its value. A search tries all values within a growing radius of the
query's segments. Codes it has not met yet differ in every segment by more
than the radius tried there, so it ends as soon as the k-th distance found is
no larger than what that covers.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.session import ship_package

SEGMENT_BITS = 16
#: Codes and queries that one task holds.
SHARD_CODES, BLOCK_QUERIES = 200_000, 2_000
#: Table entries looked up at once.
STEP = 1_000_000


def sign_codes(embeddings: DataFrame, bits: int = 64) -> DataFrame:
    """``vec_id`` and a binary ``code`` with a bit for each of the first ``bits`` components: set if positive.

    Missing and null components give 0; rows without a vector or an id have no code.
    """
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            flags = np.zeros((batch.num_rows, -(-bits // 64) * 64), np.uint8)
            for k, vector in enumerate(batch["embedding"]):
                values = vector.values.to_numpy(zero_copy_only=False)[:bits]
                flags[k, : len(values)] = values > 0
            packed = np.packbits(flags, axis=1, bitorder="little")
            yield pa.record_batch({"vec_id": batch["vec_id"], "code": pa.array([p.tobytes() for p in packed], pa.binary())})

    known = embeddings.where(embeddings["vec_id"].isNotNull() & embeddings["embedding"].isNotNull())
    return known.select(known["vec_id"].cast("bigint").alias("vec_id"), known["embedding"]).mapInArrow(run, "vec_id bigint, code binary")


def search_codes(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, id and distance of the ``k`` nearest codes of each query, the smaller id first among equals.

    ``codes`` and ``queries`` have a row of 64-bit words each; the id in ``own`` is no neighbour of its query.
    """
    parts = codes.view(np.uint16).reshape(len(codes), -1)
    asked = queries.view(np.uint16).reshape(len(queries), -1)
    segments = parts.shape[1]
    orders = [np.argsort(parts[:, j], kind="stable") for j in range(segments)]
    tables = [np.searchsorted(parts[o, j], np.arange(2**SEGMENT_BITS + 1)) for j, o in enumerate(orders)]
    met = np.zeros((len(queries), 64 * codes.shape[1] + 1), np.int64)
    active, found = np.arange(len(queries)), []
    limit = np.full(len(queries), 64 * codes.shape[1])
    for radius in range(SEGMENT_BITS + 1):
        masks = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT_BITS), radius)], np.uint16)
        for j in range(segments):
            for at in range(0, len(active), max(1, STEP // len(masks))):
                q = active[at : at + max(1, STEP // len(masks))]
                keys = (asked[q, j][:, None] ^ masks).astype(np.int64)
                low = tables[j][keys].ravel()
                times = tables[j][keys + 1].ravel() - low
                query = np.repeat(np.repeat(q, len(masks)), times)
                code = orders[j][np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
                apart = np.bitwise_count(parts[code] ^ asked[query])
                # Met before if an earlier table or a smaller radius has led there.
                new = (apart[:, :j] > radius).all(axis=1) & (apart[:, j + 1 :] >= radius).all(axis=1) & (ids[code] != own[query])
                distance = apart.sum(axis=1, dtype=np.int64)
                new &= distance <= limit[query]
                query, code, distance = query[new], code[new], distance[new]
                np.add.at(met, (query, distance), 1)
                reached = met[q].cumsum(axis=1) >= k
                limit[q] = np.where(reached.any(axis=1), reached.argmax(axis=1), limit[q])
                found.append((query, ids[code], distance))
            done = (met[active].cumsum(axis=1)[:, -1] >= k) & (limit[active] <= segments * radius + j)
            active = active[~done]
    query, near, distance = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((near, distance, query))
    query, near, distance = query[order], near[order], distance[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], near[rank < k], distance[rank < k]


def nearest_codes(spark: SparkSession, codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, exactly.

    Both frames have ``vec_id`` and ``code``, binary of one length, a multiple
    of 8 bytes. A query's own id is left out; among equal distances the
    smaller id comes first. Equal rows count once. Of one code shared by many
    ids only the ``k + 1`` smallest ids can be in any answer, so only they are searched.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``distance``.
    """
    ship_package(spark)
    smallest = Window.partitionBy("code").orderBy("vec_id")
    points = codes.select("vec_id", "code").distinct().withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1).drop("n")
    queries = queries.select(F.col("vec_id").alias("query_id"), "code").distinct()
    shards = max(1, -(-codes.count() // SHARD_CODES))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    points = (points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "distance": []}, dtype="int64")
        words = lambda c: np.frombuffer(b"".join(c), np.uint64).reshape(len(c), -1)
        own = asked["query_id"].to_numpy()
        query, near, distance = search_codes(words(points["code"]), points["vec_id"].to_numpy(), words(asked["code"]), own, k)
        return pd.DataFrame({"query_id": own[query], "vec_id": near, "distance": distance})

    found = points.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        search, "query_id bigint, vec_id bigint, distance bigint")
    best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
