"""Latest versions, exact-repeat removal and merges into keyed tables.

Spark has no MERGE for plain Parquet, so a keyed table is kept as numbered
snapshots under one folder: a merge reads the newest complete snapshot,
combines it with the new rows by a deterministic "latest wins" aggregation,
and writes the next snapshot. A snapshot is complete once its ``_SUCCESS``
marker exists, so a failed write is never read; merging the same rows again
yields the same content, and a replay writes a new attempt folder instead of
removing anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_version_rows(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Rows whose version equals the greatest version of their key, exact repeats once.

    The window shuffles by the key; the following distinct groups by all
    columns, which include the key, so it reuses that partitioning and adds
    no second shuffle.
    """
    w = Window.partitionBy(*keys)
    latest = df.withColumn("_latest", F.max(version).over(w))
    return latest.filter(F.col(version) == F.col("_latest")).drop("_latest").distinct()


def latest_row_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest version.

    ``max`` of a struct led by the version compares the remaining columns on
    ties, so the pick is deterministic; it aggregates partially before the
    shuffle, so each task sends one row per key it holds.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version), *[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in [version] + others]) \
        .select(*df.columns)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def numbered_attempts(spark: SparkSession, table_dir: str, prefix: str, marker: str) -> dict[int, str]:
    """Complete attempts under ``table_dir``: number -> path, one attempt per number.

    Attempt folders are named ``<prefix>=<number>-<id>`` and count once their
    ``marker`` file exists; where a replay left several complete attempts of
    one number (all with the same content), the greatest name is taken.
    """
    fs, root, jvm = _jvm_fs(spark, table_dir)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(prefix + "="):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
            continue
        number = int(name.split("=", 1)[1].split("-", 1)[0])
        path = f"{table_dir.rstrip('/')}/{name}"
        if number not in found or path > found[number]:
            found[number] = path
    return dict(sorted(found.items()))


def new_attempt(table_dir: str, prefix: str, number: int) -> str:
    """A new attempt folder for ``number``; earlier attempts are left in place."""
    return f"{table_dir.rstrip('/')}/{prefix}={number:012d}-{uuid.uuid4().hex[:12]}"


def list_snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete snapshots of a keyed table, ascending."""
    return list(numbered_attempts(spark, table_dir, "snapshot", "_SUCCESS"))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def read_current(spark: SparkSession, table_dir: str, schema) -> DataFrame | None:
    """The newest complete snapshot, or None for a table not yet written."""
    snaps = numbered_attempts(spark, table_dir, "snapshot", "_SUCCESS")
    if not snaps:
        return None
    return spark.read.schema(schema).parquet(snaps[max(snaps)])


def read_before(spark: SparkSession, table_dir: str, number: int, schema) -> DataFrame | None:
    """The newest complete snapshot numbered below ``number``."""
    snaps = {n: p for n, p in numbered_attempts(spark, table_dir, "snapshot", "_SUCCESS").items() if n < number}
    if not snaps:
        return None
    return spark.read.schema(schema).parquet(snaps[max(snaps)])


def read_appended(spark: SparkSession, table_dir: str, below: int, schema: T.StructType) -> DataFrame:
    """Rows of all snapshots numbered under ``below``, for tables where each adds rows of its own."""
    paths = [p for n, p in numbered_attempts(spark, table_dir, "snapshot", "_SUCCESS").items() if n < below]
    if not paths:
        return spark.createDataFrame([], schema)
    named = T.StructType([*schema.fields, T.StructField("snapshot", T.StringType())])
    return spark.read.option("basePath", table_dir).schema(named).parquet(*paths).select(*schema.names)


def write_snapshot(df: DataFrame, table_dir: str, number: int, partition_by: Sequence[str] = ()) -> str:
    """Write snapshot ``number`` into a new attempt folder and return its path.

    A replayed batch writes another attempt of the same number with the same
    content; nothing already written is removed.
    """
    path = new_attempt(table_dir, "snapshot", number)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def merge_latest(spark: SparkSession, table_dir: str, updates: DataFrame, keys: Sequence[str],
                 version: str, number: int | None = None, touched_by: str | None = None) -> DataFrame:
    """Merge rows into a keyed table so each key keeps its greatest version.

    ``number`` names the snapshot to write (a stream passes its batch id);
    by default it is one past the newest. The base is always the newest
    snapshot below ``number``, so replaying a merge rewrites the same result.
    ``touched_by`` names a key column (such as the year): base rows whose
    value no update carries pass through without a shuffle, and only the
    touched values are re-aggregated. Returns the new current table.
    """
    snaps = list_snapshots(spark, table_dir)
    if number is None:
        number = (snaps[-1] + 1) if snaps else 0
    base = read_before(spark, table_dir, number, updates.schema)
    if base is None:
        merged = latest_row_per_key(updates, keys, version)
    elif touched_by is not None and touched_by in keys:
        touched = updates.select(F.col(touched_by).alias("_touched")).distinct()
        on = base[touched_by].eqNullSafe(touched["_touched"])
        changed = base.join(touched, on, "left_semi").unionByName(updates)
        kept = base.join(touched, on, "left_anti")
        merged = latest_row_per_key(changed, keys, version).unionByName(kept)
    else:
        merged = latest_row_per_key(base.unionByName(updates), keys, version)
    path = write_snapshot(merged, table_dir, number)
    return spark.read.schema(updates.schema).parquet(path)
