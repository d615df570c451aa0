"""Snapshot sinks for ``foreachBatch``: each micro-batch writes snapshot ``batch_id``.

Spark replays an unfinished batch with the same id after a restart; writing
the snapshot of that id again (from the newest snapshot below it) gives the
same content, so a replay never double-counts. Readers take the newest
complete snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators.versions import read_before, read_current, write_snapshot


def replace_snapshot(table_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each batch's full result (complete mode) as a snapshot."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        write_snapshot(out, table_dir, batch_id)
    return sink


def add_deltas(spark: SparkSession, table_dir: str, deltas: DataFrame, keys: Sequence[str],
               measures: Sequence[str], batch_id: int, live: str) -> None:
    """Add signed deltas to the previous snapshot and write snapshot ``batch_id``.

    Rows whose ``live`` measure falls to 0 are removed.
    """
    base = read_before(spark, table_dir, batch_id, deltas.schema)
    combined = deltas if base is None else base.unionByName(deltas)
    summed = combined.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    write_snapshot(summed.filter(F.col(live) != 0), table_dir, batch_id)


def current(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    df = read_current(spark, table_dir, schema)
    return df if df is not None else spark.createDataFrame([], schema)
