"""Pearson correlation overall, per group and as a matrix, in one aggregation pass each."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstat.functions.stats import ols_intercept, ols_slope, pair_count, pearson


def pearson_overall(df: DataFrame, x: str, y: str, n: str = "n", r: str = "r") -> DataFrame:
    """One row: the number of complete (x, y) pairs and their Pearson r."""
    return df.agg(pair_count(x, y).cast("bigint").alias(n), pearson(x, y).alias(r))


def pearson_by_group(df: DataFrame, groups: Sequence[str] | str, x: str, y: str,
                     n: str = "n", r: str = "r", count_rows: bool = True) -> DataFrame:
    """One row per group with its row count (or pair count) and Pearson r.

    All groups come from one grouped aggregation; there is no loop over groups.
    """
    keys = [groups] if isinstance(groups, str) else list(groups)
    count = F.count(F.lit(1)) if count_rows else pair_count(x, y)
    return df.groupBy(*keys).agg(count.cast("bigint").alias(n), pearson(x, y).alias(r))


def ols_by_group(df: DataFrame, groups: Sequence[str] | str, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x per group; constant x gives slope 0 and the mean of y."""
    keys = [groups] if isinstance(groups, str) else list(groups)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        ols_slope(x, y).alias("slope"),
        ols_intercept(x, y).alias("intercept"),
    )


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair of distinct measures, from one aggregation.

    Each unordered pair is computed once and emitted in both orders, so
    r(a, b) equals r(b, a) exactly.
    """
    pairs = list(combinations(measures, 2))
    aggs = [F.count(F.lit(1)).cast("bigint").alias("_n")]
    aggs += [pearson(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)]
    row = df.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"_r{i}").alias("r")))
        entries.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"_r{i}").alias("r")))
    return (row.select("_n", F.explode(F.array(*entries)).alias("_e"))
            .select(F.col("_e.a").alias("a"), F.col("_e.b").alias("b"),
                    F.col("_n").alias("n"), F.col("_e.r").alias("r")))


def average_rank(group: list[str], value: str) -> Column:
    """1-based rank of value within its group, ties sharing the mean of their ranks."""
    first = F.rank().over(Window.partitionBy(*group).orderBy(value))
    ties = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
    return first + (ties - 1) / 2.0


def spearman_by_group(df: DataFrame, groups: Sequence[str] | str, x: str, y: str,
                      n: str = "n", rho: str = "rho") -> DataFrame:
    """Spearman's rho per group: Pearson's r of the average ranks of x and y.

    Rows with a null x or y are left out before ranking. The rank windows
    partition by group, so this suits per-group rows that are aggregates
    (one per state or municipality), not raw facts.
    """
    keys = [groups] if isinstance(groups, str) else list(groups)
    complete = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    ranked = complete.select(*keys, average_rank(keys, x).alias("_rx"), average_rank(keys, y).alias("_ry"))
    return ranked.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(n), pearson("_rx", "_ry").alias(rho))

