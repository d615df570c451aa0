"""Exact percentiles and the percentile cuts that trim upper tails.

Percentiles interpolate linearly between order statistics: for n values in
ascending order v0..v(n-1) and rank h = p (n - 1), the result is
v(floor h) + (h - floor h) (v(floor h + 1) - v(floor h)).

Exact percentiles are computed in two steps so that a hot group does not
land in one task as raw rows: values are first counted per (group, value)
with a partial aggregation before the shuffle, and the percentile aggregate
then reads only those distinct values with their frequencies.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _from_all_values(df: DataFrame, value: str, probabilities: Sequence[float], names: Sequence[str],
                     keys: Sequence[str]) -> DataFrame:
    """Percentiles from (group, value) counts: memory per group is its number of distinct values."""
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_freq"))
    aggs = [F.percentile(F.col(value), float(p), F.col("_freq")).alias(name)
            for p, name in zip(probabilities, names)]
    used = F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("_freq"))), F.lit(0)).cast("bigint")
    return counted.groupBy(*keys).agg(used.alias("_n"), *aggs)


def _value_slice(value: Column) -> Column:
    """A whole number that never falls as the value grows: about 16 slices each time it doubles."""
    return (F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * 16)).cast("bigint")


def _from_slices(df: DataFrame, value: str, probabilities: Sequence[float], names: Sequence[str],
                 keys: Sequence[str]) -> DataFrame:
    """Percentiles from (group, value) counts, with a group's values dealt out by value slice.

    The totals of the slices tell which of them hold the order statistics.
    Only their values are ranked, each slice on its own.
    """
    counted = (df.groupBy(*keys, value).agg(F.count(value).alias("_c"))
               .withColumn("_slice", _value_slice(F.col(value))))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = counted.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_in_slice")).select(
        *keys, "_slice", "_in_slice", F.sum("_in_slice").over(group).alias("_n"),
        F.coalesce(F.sum("_in_slice").over(earlier), F.lit(0)).alias("_before"))

    def rank(p: float) -> Column:
        return (F.col("_n") - 1).cast("double") * float(p)

    def covers(first: Column, count: Column, k: Column) -> Column:
        return (first <= k) & (k < first + count)

    # The slice of the nulls stays, so that a group without values keeps its row.
    needed = F.col("_slice").isNull()
    for p in probabilities:
        for k in (F.floor(rank(p)), F.ceil(rank(p))):
            needed = needed | covers(F.col("_before"), F.col("_in_slice"), k)
    needed = slices.filter(needed).select(*[F.col(k).alias(f"_of_{k}") for k in [*keys, "_slice"]], "_n", "_before")
    within = Window.partitionBy(*keys, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    same_slice = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_slice"]])
    ranked = (counted.join(needed, same_slice)
              .withColumn("_first", F.col("_before") + F.coalesce(F.sum("_c").over(within), F.lit(0))))
    order_statistics = []
    for p, name in zip(probabilities, names):
        for side, k in (("_low", F.floor(rank(p))), ("_high", F.ceil(rank(p)))):
            found = F.when(covers(F.col("_first"), F.col("_c"), k), F.col(value))
            order_statistics.append(F.max(found).alias(name + side))
    picked = ranked.groupBy(*keys).agg(F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("_n"), *order_statistics)

    def interpolated(p: float, name: str) -> Column:
        h, low, high = rank(p), F.col(name + "_low"), F.col(name + "_high")
        between = (F.ceil(h) - h) * low + (h - F.floor(h)) * high
        return F.when(F.floor(h) == F.ceil(h), low).otherwise(between).alias(name)

    return picked.select(*keys, "_n", *[interpolated(p, name) for p, name in zip(probabilities, names)])


def exact_percentiles(df: DataFrame, value: str, probabilities: Sequence[float],
                      names: Sequence[str], groups: Sequence[str] = (),
                      count_name: str | None = "n", sliced: bool = True) -> DataFrame:
    """Exact interpolated percentiles of a column, per group (or overall).

    Null values are skipped; a group without values keeps its row with null
    percentiles. ``count_name`` adds the number of values used.

    The rows are read once and counted per value. ``sliced=False`` then leaves
    all distinct values of a group to one task, for inputs that have few by
    nature (one total per precinct, one statistic per replicate).
    """
    keys = list(groups)
    rows = df.select(*keys, F.col(value).cast("double").alias("_v"))
    out = (_from_slices if sliced else _from_all_values)(rows, "_v", probabilities, names, keys)
    return out.select(*keys, *([F.col("_n").alias(count_name)] if count_name else []), *names)


def percentile_cut(df: DataFrame, value: str, probability: float, sliced: bool = False) -> Column:
    """The exact percentile of a column as a scalar subquery column.

    Cuts are taken over per-key totals (one value per precinct), so by
    default all distinct values are used directly; pass ``sliced=True``
    for a cut over raw facts.
    """
    return exact_percentiles(df, value, [probability], ["_cut"], count_name=None, sliced=sliced).scalar()


def filter_below_percentile(df: DataFrame, value: str, probability: float,
                            sliced: bool = False) -> DataFrame:
    """Rows strictly below the column's own percentile; ties at the cutoff go."""
    return df.filter(F.col(value) < percentile_cut(df, value, probability, sliced))


def trim_sequential(df: DataFrame, cuts: Sequence[tuple[str, float]]) -> DataFrame:
    """Apply percentile cuts one after the other, each over the survivors of the last."""
    out = df
    for column, probability in cuts:
        out = filter_below_percentile(out, column, probability)
    return out
