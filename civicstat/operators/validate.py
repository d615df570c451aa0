"""Row-local validation with a quarantine, written in a single pass.

Rules are checked in order and the first that fails names the reason. Clean
and quarantined rows are written by one job into two sibling tables
(``outcome=clean`` and ``outcome=quarantine``), so the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.operators.versions import path_exists

# The 27 Brazilian state codes.
STATE_CODES = ("AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
               "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO")


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose condition is not true; null when all pass."""
    expr = None
    for reason, ok in rules:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def normalise_state(c: str | Column) -> Column:
    """Trim white space at both ends and upper-case a state code."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def write_validated(spark: SparkSession, df: DataFrame, rules: Sequence[tuple[str, Column]],
                    out_dir: str, partition_by: str,
                    keep: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write clean rows and quarantined rows (with ``reason``) in one job.

    ``out_dir`` must be a new folder. ``keep`` lists the output columns when
    the rules need helper columns.
    Returns the written clean table (those columns, in order) and the quarantine.
    """
    columns = list(keep) if keep else df.columns
    tagged = df.withColumn("reason", first_failure(rules)).select(*columns, "reason")
    tagged = tagged.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    # Rebalance by the output partitions so each writes a few files; AQE splits a skewed one.
    (tagged.hint("rebalance", "outcome", partition_by)
     .write.partitionBy("outcome", partition_by).parquet(out_dir))
    schema = T.StructType([df.schema[c] for c in columns])
    clean = spark.read.schema(schema).parquet(f"{out_dir}/outcome=clean").select(*columns) \
        if path_exists(spark, f"{out_dir}/outcome=clean") else spark.createDataFrame([], schema)
    quarantine_schema = T.StructType(schema.fields + [T.StructField("reason", T.StringType(), True)])
    quarantine = spark.read.schema(quarantine_schema).parquet(f"{out_dir}/outcome=quarantine") \
        .select(*columns, "reason") if path_exists(spark, f"{out_dir}/outcome=quarantine") \
        else spark.createDataFrame([], quarantine_schema)
    return clean, quarantine
