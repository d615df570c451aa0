"""Jobs over the monthly history of each precinct: outlying months, lasting changes, revisions and a forecast."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.plans.precincts import KEY, X, Y, precincts, trimmed_out_precincts
from civicstat.session import fresh_dir, output_dir, ship_package

# Months are numbered through the years, so that neighbours differ by 1.
MONTH = "ano * 12 + mes - 1"


def latest_counts(rows: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """One row per precinct and month, with each measure's count from the latest publication."""
    return rows.filter(F.col(KEY).isNotNull()).groupBy(KEY, F.expr(MONTH).alias("month")).agg(
        *[F.max(F.struct("atualizado_em", m))[m].alias(m) for m in measures])


def current_counts(rows: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """The latest counts with a row for each measure; unknown counts are left out."""
    return latest_counts(rows, measures).unpivot([KEY, "month"], list(measures), "measure", "value").filter("value IS NOT NULL")


def year_and_month(month: Column) -> list[Column]:
    return [F.floor(month / 12).cast("bigint").alias("ano"), (month % 12 + 1).cast("bigint").alias("mes")]


# ---------------------------------------------------------------- outliers

REACH, LEAST_VALUES, WIDTH = 6, 7, 3


def median_of(values: Column) -> Column:
    """The median of an array without nulls."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2.0


def precinct_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precinct-months far from the median of the half year before and after them.

    A count is flagged if it lies more than three deviations from the median,
    where a deviation is 1.4826 times the median distance, or 1 if that is
    less. Windows with fewer than 7 counts flag nothing. ``removed_by`` names
    the percentile cut that removes the precinct from the regression study.
    """
    around = Window.partitionBy(KEY, "measure").orderBy("month").rangeBetween(-REACH, REACH)
    counts = current_counts(precincts(spark, source_dir), (X, Y)).withColumn("near", F.collect_list("value").over(around))
    judged = counts.withColumn("rolling_median", median_of(F.col("near"))).withColumn(
        "spread", median_of(F.transform("near", lambda v: F.abs(v - F.col("rolling_median")))))
    deviation = F.col("value") - F.col("rolling_median")
    flagged = judged.filter((F.size("near") >= LEAST_VALUES) &
                            (F.abs(deviation) > WIDTH * F.greatest(F.lit(1.0), 1.4826 * F.col("spread"))))
    cut = trimmed_out_precincts(spark, source_dir).select(KEY, F.col("stage").alias("removed_by"))
    return flagged.join(cut, KEY, "left").select(KEY, *year_and_month(F.col("month")), "measure", "value",
                                                 "rolling_median", deviation.alias("deviation"), "removed_by")


# ---------------------------------------------------------------- revisions

def precinct_counts_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robberies and recoveries of every month as they were known at each past month end (UTC).

    Each publication changes what is known by its difference from the one
    before it. The changes are summed by month of publication, and their
    running total is the state at each month end; no precinct is repeated for
    the months in which nothing was published.
    """
    published = F.expr("date_from_unix_date(cast(floor(unix_micros(atualizado_em) / 86400000000) as int))")
    measures = ("preliminary", X, Y)
    versions = precincts(spark, source_dir).where(F.col(KEY).isNotNull()).groupBy(KEY, "ano", "mes", "atualizado_em").agg(
        F.max((F.col("fase") == 2).cast("bigint")).alias("preliminary"), *(F.coalesce(F.max(m), F.lit(0)).alias(m) for m in (X, Y)))
    earlier = Window.partitionBy(KEY, "ano", "mes").orderBy("atualizado_em")
    change = {m: F.col(m) - F.coalesce(F.lag(m).over(earlier), F.lit(0)) for m in measures}
    change["precincts"] = (F.row_number().over(earlier) == 1).cast("bigint")
    changes = (versions.select("ano", "mes", F.last_day(published).alias("known_on"), *(c.alias(m) for m, c in change.items()))
               .groupBy("ano", "mes", "known_on").agg(*(F.sum(m).alias(m) for m in change)))
    # From here on, there is at most one row for each pair of months.
    last = changes.agg(F.max("known_on")).scalar()
    ends = changes.groupBy("ano", "mes").agg(F.trunc(F.min("known_on"), "month").alias("first")).select(
        "ano", "mes", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("start"))
    up_to = Window.partitionBy("ano", "mes").orderBy("known_on")
    known = ends.select("ano", "mes", F.last_day("start").alias("known_on")).join(changes, ["ano", "mes", "known_on"], "left")
    return known.select("ano", "mes", "known_on", *(F.sum(m).over(up_to).alias(m) for m in ("precincts", *measures)))


# ---------------------------------------------------------------- lasting changes

LEAST_SEGMENT, PENALTY = 12, 3
CHANGES = "cisp bigint, measure string, ano bigint, mes bigint, level_before double, level_after double"


def segment_starts(values: np.ndarray, least: int, penalty: float) -> list[int]:
    """First places of the segments that fit best: least squared distance from their means, plus a penalty for each cut."""
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    best, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -penalty
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        cost = best[start] + penalty + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        cut[end] = np.argmin(cost)
        best[end] = cost[cut[end]]
    starts, end = [], n
    while end:
        end = int(cut[end])
        starts.append(end)
    return starts[::-1]


def _changes(precinct: pd.DataFrame) -> pd.DataFrame:
    precinct, changes = precinct.sort_values("month"), []
    for measure in (X, Y):
        series = precinct[precinct[measure] >= 0]
        values, n = series[measure].to_numpy(float), len(series)
        if n < 2 * LEAST_SEGMENT:
            continue
        starts = segment_starts(2 * np.sqrt(values), LEAST_SEGMENT, PENALTY * log(n))[1:]
        levels = [part.mean() for part in np.split(values, starts)]
        for month, before, after in zip(series["month"].to_numpy()[starts], levels[:-1], levels[1:], strict=True):
            changes.append((precinct[KEY].iloc[0], measure, month // 12, month % 12 + 1, before, after))
    return pd.DataFrame(changes, columns=["cisp", "measure", "ano", "mes", "level_before", "level_after"])


def precinct_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a precinct's level of vehicle robberies or recoveries changed lastingly.

    Each series, one value a month, is cut where that lowers its squared
    distance from the segments' means by more than the penalty for a cut. Roots
    make months with large and small counts vary alike. Both series of a
    precinct are searched together, so that each month is shuffled as one row.
    """
    ship_package(spark)
    counts = latest_counts(precincts(spark, source_dir), (X, Y)).where((F.col(X) >= 0) | (F.col(Y) >= 0))
    return counts.groupBy(KEY).applyInPandas(_changes, CHANGES)


# ---------------------------------------------------------------- forecast

HORIZON, LEVEL_MONTHS, SEASON_MONTHS = 3, 24, 36


def forecast_counts(counts: DataFrame, last: int) -> DataFrame:
    """Expected counts of the three months after ``last``, from the counts up to it.

    A precinct's level is its mean count of the last two years, or of all
    its months if it has none there. The level is multiplied by the season:
    the mean count of that calendar month over all precincts and three years,
    against the mean of all months.
    """
    past = counts.filter(F.col("month") <= last)
    recent = F.when(F.col("month") > last - LEVEL_MONTHS, F.col("value"))
    levels = past.groupBy(KEY).agg(F.coalesce(F.avg(recent), F.avg("value")).alias("level"))
    ahead = past.sparkSession.range(last + 1, last + 1 + HORIZON).toDF("month")
    seasonal = past.filter(F.col("month") > last - SEASON_MONTHS)
    by_month = seasonal.groupBy((F.col("month") % 12).alias("of_year")).agg(F.avg("value").alias("usual"))
    season = F.coalesce(F.try_divide(F.col("usual"), seasonal.agg(F.avg("value")).scalar()), F.lit(1.0))
    # Three rows: one for each month ahead.
    months = ahead.join(by_month, ahead["month"] % 12 == by_month["of_year"], "left").select("month", season.alias("season"))
    return levels.join(F.broadcast(months)).select(
        KEY, "month", F.greatest(F.lit(0.0), F.col("level") * F.col("season")).alias("forecast"))


def forecast_precinct_recoveries(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vehicle recoveries expected in each precinct in the three months after the latest published one.

    Writes three tables: ``forecast``; ``backtest``, the forecasts of the last
    three published months from the months before them, next to the actual
    counts and those of a year earlier; and ``backtest_error``, the total
    absolute error of both over the months where both are known.
    """
    out_dir = out_dir or fresh_dir(output_dir(spark, "forecast_precinct_recoveries", source_dir))
    rows = precincts(spark, source_dir)
    last = rows.agg(F.max(F.expr(MONTH))).first()[0] or 0
    current_counts(rows, (Y,)).select(KEY, "month", "value").write.parquet(f"{out_dir}/counts")
    counts = spark.read.parquet(f"{out_dir}/counts")
    actual = counts.select(KEY, "month", F.col("value").alias("actual"))
    year_ago = counts.select(KEY, (F.col("month") + 12).alias("month"), F.col("value").alias("year_ago"))
    backtest = (forecast_counts(counts, last - HORIZON).join(actual, [KEY, "month"], "left")
                .join(year_ago, [KEY, "month"], "left"))
    backtest.select(KEY, *year_and_month(F.col("month")), "forecast", "actual", "year_ago") \
        .write.parquet(f"{out_dir}/backtest")
    known = spark.read.parquet(f"{out_dir}/backtest").dropna(subset=["actual", "year_ago"])
    known.agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
              F.sum(F.abs(F.col("year_ago") - F.col("actual"))).alias("year_ago_error")) \
        .write.parquet(f"{out_dir}/backtest_error")
    result = forecast_counts(counts, last).select(KEY, *year_and_month(F.col("month")), "forecast")
    result.write.parquet(f"{out_dir}/forecast")
    return spark.read.schema(result.schema).parquet(f"{out_dir}/forecast")
