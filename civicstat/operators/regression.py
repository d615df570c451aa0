"""Repeatable train/test splits, standard scaling, least squares and hold-out scores.

Fitted parameters are one-row DataFrames. They are applied to rows as scalar
subqueries, which Spark evaluates once and inlines, so no parameter ever
passes through the Python driver and no cross join is planned.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicstat.functions.hashing import DEFAULT_SEED, hex_prefix_value, seeded_hash
from civicstat.functions.stats import ols_intercept, ols_slope, varies

# Hash buckets used to number rows globally without a single-task window.
POSITION_BUCKETS_HEX_DIGITS = 3


def hash_positions(df: DataFrame, key: str, seed: int = DEFAULT_SEED,
                   position: str = "_position", hex_digits: int = POSITION_BUCKETS_HEX_DIGITS) -> DataFrame:
    """Number rows 0..n-1 in order of MD5('seed:key'), then key.

    A global ``row_number`` would sort every row in one task. Instead rows are
    bucketed by the first hex digits of the hash (16^digits buckets, uniform
    by construction); bucket sizes give each bucket's starting offset, and a
    ``row_number`` within each bucket completes the position. Only the bucket
    counts (at most 16^digits rows) are numbered in one task.
    """
    hashed = (df.withColumn("_h", seeded_hash(seed, key))
              .withColumn("_bucket", hex_prefix_value(F.col("_h"), hex_digits)))
    counts = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0))
                            .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_h", key)
    # Offsets have at most 16^digits rows, a fixed bound, so broadcasting them is safe.
    return (hashed.join(F.broadcast(offsets), "_bucket")
            .withColumn(position, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint"))
            .drop("_h", "_bucket", "_offset"))


def train_test_split(df: DataFrame, key: str, seed: int = DEFAULT_SEED,
                     test_fraction: float = 0.2, flag: str = "is_test") -> DataFrame:
    """Mark the first ceil(test_fraction * n) rows in hash order as test rows.

    Membership depends only on the seed and the keys, so any partitioning or
    row order gives the same split. The key must be unique and non-null.
    """
    positioned = hash_positions(df, key, seed)
    n = df.agg(F.count(F.lit(1))).scalar()
    # ceil(n * p) in exact integer arithmetic: 0.2 * 35 is 7.000000000000001 in floating point.
    frac = Fraction(test_fraction).limit_denominator(1_000_000)
    n_test = (n * frac.numerator + (frac.denominator - 1)).cast("bigint") / frac.denominator
    n_test = F.floor(n_test)
    return positioned.withColumn(flag, F.col("_position") < n_test).drop("_position")


def fold_assignment(df: DataFrame, key: str, folds: int, seed: int = DEFAULT_SEED,
                    fold: str = "fold") -> DataFrame:
    """Fold i mod k of each row's 0-based position in hash order."""
    return (hash_positions(df, key, seed).withColumn(fold, (F.col("_position") % folds).cast("bigint"))
            .drop("_position"))


def _scale(x: str) -> F.Column:
    """Population standard deviation, or 1 for a constant column; null without values."""
    spread = F.stddev_pop(F.col(x).cast("double"))
    return F.when(varies(x) | spread.isNull(), spread).otherwise(F.lit(1.0))


def scaler_fit(train: DataFrame, x: str) -> DataFrame:
    """Mean and population standard deviation of x (scale 1 when it is 0)."""
    return train.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_train"),
        F.avg(F.col(x).cast("double")).alias("mean"),
        _scale(x).alias("scale"))


def scaler_transform(df: DataFrame, scaler: DataFrame, x: str, z: str = "z") -> DataFrame:
    """z = (x - mean) / scale with the fitted parameters."""
    mean, scale = scaler.select("mean").scalar(), scaler.select("scale").scalar()
    return df.withColumn(z, (F.col(x).cast("double") - mean) / scale)


def scaler_inverse(df: DataFrame, scaler: DataFrame, z: str, out: str) -> DataFrame:
    """x = z * scale + mean with the fitted parameters."""
    mean, scale = scaler.select("mean").scalar(), scaler.select("scale").scalar()
    return df.withColumn(out, F.col(z) * scale + mean)


def ols_fit(train: DataFrame, scaler: DataFrame, z: str, y: str) -> DataFrame:
    """Least squares of y on z with an intercept, also restated in x units.

    Constant z gives slope 0 and the mean of y.
    """
    fit = train.agg(ols_slope(z, y).alias("slope_scaled"), ols_intercept(z, y).alias("intercept_scaled"))
    mean, scale = scaler.select("mean").scalar(), scaler.select("scale").scalar()
    return fit.select(
        "slope_scaled", "intercept_scaled",
        (F.col("slope_scaled") / scale).alias("slope"),
        (F.col("intercept_scaled") - F.col("slope_scaled") * mean / scale).alias("intercept"),
    )


def ols_predict(df: DataFrame, model: DataFrame, z: str, out: str = "prediction") -> DataFrame:
    slope, intercept = model.select("slope_scaled").scalar(), model.select("intercept_scaled").scalar()
    return df.withColumn(out, intercept + slope * F.col(z))


def r2_score_aggs(y: str, prediction: str) -> list:
    """Aggregates for the hold-out R²: 1 - SSE/SST, not refitted, possibly negative.

    SST = 0 scores 1 for an exact fit and 0 otherwise; fewer than two rows give null.
    """
    n = F.count(F.lit(1))
    sse = F.sum(F.pow(F.col(y) - F.col(prediction), 2))
    sst = F.var_pop(F.col(y).cast("double")) * n
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(~varies(y), F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(1 - sse / sst))
    return [n.cast("bigint").alias("n_test"), r2.alias("r2")]


def r2_holdout(predicted: DataFrame, y: str, prediction: str = "prediction") -> DataFrame:
    return predicted.agg(*r2_score_aggs(y, prediction))


def grade_r2(r2: str) -> F.Column:
    """good above 0.7, moderate from 0.5 to 0.7 inclusive, doubtful below 0.5, null stays null."""
    c = F.col(r2)
    return (F.when(c > 0.7, "good").when(c >= 0.5, "moderate").when(c < 0.5, "doubtful"))


def predict_values(scaler: DataFrame, model: DataFrame, xs: Sequence[int], x: str = "x") -> DataFrame:
    """Score what-if inputs: prediction = intercept_scaled + slope_scaled * (x - mean) / scale."""
    params = model.select("slope_scaled", "intercept_scaled",
                          scaler.select("mean").scalar().alias("mean"),
                          scaler.select("scale").scalar().alias("scale"))
    return (params.select(F.explode(F.array(*[F.lit(int(v)).cast("bigint") for v in xs])).alias(x),
                          "slope_scaled", "intercept_scaled", "mean", "scale")
            .select(x, (F.col("intercept_scaled") + F.col("slope_scaled") *
                        (F.col(x).cast("double") - F.col("mean")) / F.col("scale")).alias("prediction")))


def kfold_r2(df: DataFrame, key: str, x: str, y: str, folds: int = 5,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """Cross-validated R² of the standardised line, all folds in one set of jobs.

    Each row is copied once into every other fold's training set, so every
    fold's scaler and line come from one grouped aggregation each, and each
    fold's test rows meet their own fold's parameters by an equi-join on a
    fold table of k rows.
    """
    assigned = fold_assignment(df, key, folds, seed)
    others = F.array(*[F.lit(k) for k in range(folds)])
    train = assigned.select(F.explode(F.filter(others, lambda k: k != F.col("fold"))).alias("k"), x, y)
    scalers = (train.groupBy("k").agg(F.avg(F.col(x).cast("double")).alias("mean"),
                                      _scale(x).alias("scale")))
    # At most `folds` rows: a fixed bound.
    scalers = F.broadcast(scalers)
    zt = train.join(scalers, "k").withColumn("z", (F.col(x).cast("double") - F.col("mean")) / F.col("scale"))
    models = F.broadcast(zt.groupBy("k").agg(ols_slope("z", y).alias("slope_scaled"),
                                             ols_intercept("z", y).alias("intercept_scaled")))
    fold_table = assigned.sparkSession.range(folds).select(F.col("id").alias("k"))
    test = (assigned.withColumnRenamed("fold", "k").join(scalers, "k").join(models, "k")
            .withColumn("prediction", F.col("intercept_scaled") + F.col("slope_scaled") *
                        (F.col(x).cast("double") - F.col("mean")) / F.col("scale")))
    scores = test.groupBy("k").agg(*r2_score_aggs(y, "prediction"))
    return (fold_table.join(scores, "k", "left")
            .select(F.col("k").cast("bigint").alias("fold"),
                    F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint").alias("n_test"), "r2"))
