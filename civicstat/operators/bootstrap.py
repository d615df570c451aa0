"""Poisson bootstrap of correlation and least-squares lines, fully on Spark.

Each row is copied into every replicate with a Poisson(1) weight drawn from
MD5('seed:replicate:key'), which approximates resampling with replacement
(Hanley and MacGibbon, 2006) and is repeatable anywhere. Replicate moments
come from one grouped aggregation with map-side partial sums, so the shuffle
carries one small row per replicate and task, whatever the row count.

x and y are integer counts, so weighted sums are exact longs and the
centred moments W*Sxy - Sx*Sy are formed exactly in DECIMAL(38,0): a
zero weighted variance is detected exactly rather than as rounding noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.functions.hashing import DEFAULT_SEED, hex_prefix_value, poisson1_weight, seeded_hash
from civicstat.functions.stats import pearson
from civicstat.operators.percentile import exact_percentiles

DEFAULT_REPLICATES = 1000


def weighted_replicates(df: DataFrame, key: str, replicates: int = DEFAULT_REPLICATES,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Each row once per replicate b with its Poisson weight w; rows with w = 0 are dropped."""
    exploded = df.withColumn("b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(replicates - 1).cast("bigint"))))
    h = hex_prefix_value(seeded_hash(seed, F.col("b"), F.col(key)), 8)
    return exploded.withColumn("w", poisson1_weight(h)).filter(F.col("w") > 0)


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def replicate_moments(weighted: DataFrame, x: str, y: str) -> DataFrame:
    """Per replicate: exact weighted sums and the centred cross moments."""
    # Sums of squares pass the range of a long on large tables; decimal ones stay exact.
    w, xv, yv = F.col("w"), F.col(x), F.col(y)
    sums = weighted.groupBy("b").agg(
        F.sum(w).alias("W"), F.sum(w * xv).alias("Sx"), F.sum(w * yv).alias("Sy"),
        F.sum((w * xv * xv).cast("decimal(20,0)")).alias("Sxx"), F.sum((w * xv * yv).cast("decimal(20,0)")).alias("Sxy"), F.sum((w * yv * yv).cast("decimal(20,0)")).alias("Syy"),
    )
    return sums.select(
        "b", "W", "Sx", "Sy",
        (_dec(F.col("W")) * _dec(F.col("Sxx")) - _dec(F.col("Sx")) * _dec(F.col("Sx"))).alias("Cxx"),
        (_dec(F.col("W")) * _dec(F.col("Sxy")) - _dec(F.col("Sx")) * _dec(F.col("Sy"))).alias("Cxy"),
        (_dec(F.col("W")) * _dec(F.col("Syy")) - _dec(F.col("Sy")) * _dec(F.col("Sy"))).alias("Cyy"),
    )


def bootstrap_pearson_interval(df: DataFrame, key: str, x: str, y: str,
                               replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED,
                               level: float = 0.95) -> DataFrame:
    """r over all rows, the number of usable replicates and the percentile interval of r_b.

    Replicates whose weighted variance of x or y is 0 are left out.
    """
    moments = replicate_moments(weighted_replicates(df, key, replicates, seed), x, y)
    r_b = (moments.filter((F.col("Cxx") > 0) & (F.col("Cyy") > 0))
           .select((F.col("Cxy").cast("double") /
                    F.sqrt(F.col("Cxx").cast("double") * F.col("Cyy").cast("double"))).alias("r_b")))
    tail = (1 - level) / 2
    # One value per replicate: a bounded set, resolved directly.
    interval = exact_percentiles(r_b, "r_b", [tail, 1 - tail], ["lower", "upper"], count_name="replicates",
                                 sliced=False)
    r = df.agg(pearson(x, y).alias("r"))
    return r.select("r", F.coalesce(interval.select("replicates").scalar(), F.lit(0).cast("bigint")).alias("replicates"),
                    interval.select("lower").scalar().alias("lower"),
                    interval.select("upper").scalar().alias("upper"))


def replicate_lines(df: DataFrame, key: str, x: str, y: str,
                    replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Weighted least-squares slope and intercept per replicate with non-zero x variance."""
    moments = replicate_moments(weighted_replicates(df, key, replicates, seed), x, y)
    slope = F.col("Cxy").cast("double") / F.col("Cxx").cast("double")
    return (moments.filter(F.col("Cxx") > 0)
            .select("b", slope.alias("slope"),
                    ((F.col("Sy").cast("double") - slope * F.col("Sx").cast("double")) /
                     F.col("W").cast("double")).alias("intercept")))


def grid_points(df: DataFrame, x: str, points: int = 100) -> DataFrame:
    """``points`` evenly spaced x values from min x to max x, numbered g = 0..points-1."""
    ext = df.agg(F.min(x).cast("double").alias("_lo"), F.max(x).cast("double").alias("_hi"))
    return (ext.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("g"))
            .select(F.col("g").cast("bigint").alias("g"),
                    (F.col("_lo") + F.col("g") * (F.col("_hi") - F.col("_lo")) / (points - 1)).alias("x_g")))


def trend_band(df: DataFrame, key: str, x: str, y: str, points: int = 100,
               replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED,
               level: float = 0.95) -> DataFrame:
    """Percentile band of the replicate lines' predictions at each grid point.

    The grid has a fixed number of points, so it is broadcast to the
    replicate lines; the product has points x replicates rows.
    """
    lines = replicate_lines(df, key, x, y, replicates, seed)
    grid = F.broadcast(grid_points(df, x, points))
    preds = (lines.withColumn("g", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(points - 1).cast("bigint"))))
             .join(grid, "g")
             .select("g", "x_g", (F.col("intercept") + F.col("slope") * F.col("x_g")).alias("y_b")))
    tail = (1 - level) / 2
    # One prediction per replicate and grid point: at most `replicates` values per point.
    band = exact_percentiles(preds, "y_b", [tail, 1 - tail], ["lower", "upper"], groups=["g"],
                             count_name=None, sliced=False)
    return grid.join(band, "g", "left").select("g", "x_g", "lower", "upper")
