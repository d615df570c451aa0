"""Projections, filters, grouped sums, the equi-join and rankings.

Every function takes and returns a DataFrame and leaves physical planning to
Catalyst: filters and projections reach the Parquet scan, grouped sums run
as partial aggregation before the shuffle, and joins between two aggregated
sides are turned into broadcast joins by AQE once their real sizes are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstat.functions.stats import exact_sum_to_cent, sum_or_zero

# A dimension table is broadcast only when it is proven this small.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for a dimension table after checking its row count.

    Above the bound the table is joined by a shuffle join, where AQE's skew
    handling splits hot keys. Only use this on tables that are small by
    nature (manifests, registers, code lists): the count runs a job.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Rows that one task holds in memory at once, whatever the size of the table.
ROWS_PER_TASK = 500_000


def spread_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal rows by their keys before an aggregation that keeps most of them.

    Aggregating such rows before the shuffle saves nothing and takes memory
    for all rows of a file split. Above ``ROWS_PER_TASK`` rows a task, there
    are more tasks than the session's setting asks for. The count runs a job.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly (case, spaces and accents matter)."""
    return df.filter(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(column).isin(list(values)))


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows where every predicate is true."""
    cond = predicates[0]
    for p in predicates[1:]:
        cond = cond & p
    return df.filter(cond)


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
           drop_null_keys: bool = False, money: bool = False) -> DataFrame:
    """Sum measures per key; all-null sums are 0.

    Null keys form their own group unless ``drop_null_keys``. ``money`` sums
    exactly to the cent and returns doubles; otherwise integer sums stay long.
    """
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    agg = exact_sum_to_cent if money else sum_or_zero
    return df.groupBy(*keys).agg(*[agg(m).alias(m) for m in measures])


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Many-to-one inner equi-join on differently named keys, dropping the right key.

    Null keys never match.
    """
    return left.join(right, left[left_key] == right[right_key], "inner").drop(right[right_key])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def rank_totals(df: DataFrame, value: str, key: str, position: str = "position") -> DataFrame:
    """Number rows from 1 by value descending (nulls first), ties by key ascending (nulls first).

    The window has no partition, so it runs in one task: use it on totals
    (one row per state or group), never on fact rows.
    """
    w = Window.orderBy(F.col(value).desc_nulls_first(), F.col(key).asc_nulls_first())
    return df.select(F.row_number().over(w).cast("bigint").alias(position), *df.columns)


def rank_within_group(df: DataFrame, group: str, value: str, key: str,
                      position: str = "position") -> DataFrame:
    """Number rows from 1 within each group by value descending (nulls first), ties by key."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_first(), F.col(key).asc_nulls_first())
    return df.withColumn(position, F.row_number().over(w).cast("bigint"))


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                  position: str = "position") -> DataFrame:
    """The first k rows of each group in the given order, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w).cast("bigint"))
            .filter(F.col(position) <= k))


def first_rows(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first n rows in a total order, numbered from 1.

    ``orderBy().limit()`` plans a distributed top-k (each task keeps n rows),
    so only n rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias(position), *df.columns)


def encode_categorical(values: DataFrame, value: str = "value", code: str = "code") -> DataFrame:
    """A code table: each distinct non-null value gets its 0-based rank in byte order.

    Spark compares strings by their UTF-8 bytes, so the order is the same on
    every engine that uses binary collation. The distinct values are few
    (codes, names), so the unpartitioned numbering window is small.
    """
    distinct = values.select(F.col(value).alias(value)).filter(F.col(value).isNotNull()).distinct()
    w = Window.orderBy(F.col(value).cast("binary"))
    return distinct.select(F.col(value), (F.row_number().over(w) - 1).cast("bigint").alias(code))


def apply_codes(df: DataFrame, column: str, codes: DataFrame, value: str = "value",
                code: str = "code", output: str | None = None) -> DataFrame:
    """Replace a column's values by their codes; null stays null."""
    out = output or f"{column}_code"
    joined = df.join(codes.withColumnRenamed(code, out), df[column] == codes[value], "left")
    return joined.drop(codes[value])


def column_extents(df: DataFrame, min_of: str, max_of: str) -> DataFrame:
    """One row: the smallest value of one column and the largest of another."""
    return df.agg(F.min(min_of).alias(f"min_{min_of}"), F.max(max_of).alias(f"max_{max_of}"))
