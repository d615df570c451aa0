"""Which monthly counts explain vehicle recoveries across precincts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators import regression as reg
from civicstat.operators.lasso import covariances, lasso, moments, squared_error, with_intercept
from civicstat.operators.relational import sum_by
from civicstat.plans.precincts import KEY, MEASURES, SEED, Y, precincts, trimmed

FEATURES = tuple(m for m in MEASURES if m != Y)
STEPS, FOLDS, TEST = 30, 5, -1
PATH = ("step bigint, measure string, penalty double, coefficient double, cv_error double, r2_test double, chosen boolean")


def _fit(sums: np.ndarray, penalty: float, start: np.ndarray | None = None) -> np.ndarray:
    return with_intercept(sums, lasso(covariances(sums), penalty, start))


def recovery_lasso_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the six other counts for recoveries, from the penalty that drops all of them to a thousandth of it.

    Uses the trimmed precincts and the split of the regression study. The
    step with the least cross-validated error is marked ``chosen``. Without
    training rows there is no path, and the result is empty.
    """
    totals = sum_by(precincts(spark, source_dir).select(KEY, *MEASURES), [KEY], list(MEASURES), drop_null_keys=True)
    rows = reg.train_test_split(trimmed(spark, source_dir).select(KEY).join(totals, KEY), KEY, SEED)
    rows = reg.hash_positions(rows, KEY, SEED, "place").checkpoint()
    train = rows.where(~F.col("is_test"))
    # One row: means and deviations of the training rows.
    scales = train.agg(F.min("place").alias("first"), F.avg(Y).alias(Y), *(s for m in FEATURES for s in (
        F.avg(m).alias(m), F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias(f"{m}_scale")))).first()
    if scales["first"] is None:
        return spark.createDataFrame([], PATH)
    scaled = [((F.col(m) - scales[m]) / scales[f"{m}_scale"] if scales[f"{m}_scale"] else F.lit(0.0)).alias(m) for m in FEATURES]
    fold = F.when(F.col("is_test"), TEST).otherwise((F.col("place") - scales["first"]) % FOLDS).alias("fold")
    by_fold = moments(rows.select(fold, *scaled, (F.col(Y) - scales[Y]).alias(Y)), "fold", [*FEATURES, Y])

    test = by_fold.pop(TEST, None)
    every = sum(by_fold.values())
    most = float(np.abs(covariances(every)[:-1, -1]).max())
    path, model = [], None
    for step in range(STEPS + 1):
        penalty = most * 10 ** (-step / 10)
        model = _fit(every, penalty, None if model is None else model[1:]) if step else with_intercept(every, np.zeros(len(FEATURES)))
        missed = [squared_error(own, _fit(every - own, penalty)) for own in by_fold.values()] if len(by_fold) > 1 else [np.nan]
        path.append((step, penalty, model, sum(missed) / every[0, 0]))
    errors = [error for *_, error in path]
    best = int(np.nanargmin(errors)) if not np.isnan(errors).all() else None
    known = lambda value: None if value is None or np.isnan(value) else float(value)
    return spark.createDataFrame(
        [(step, measure, penalty, float(b), known(error), known(_r2(test, model)), step == best)
         for step, penalty, model, error in path for measure, b in zip(FEATURES, model[1:], strict=True)], PATH)


def _r2(sums: np.ndarray | None, model: np.ndarray) -> float | None:
    """Coefficient of determination on other rows; without two rows there is none."""
    if sums is None or sums[0, 0] < 2:
        return None
    error, spread = squared_error(sums, model), covariances(sums)[-1, -1] * sums[0, 0]
    return 1 - error / spread if spread > 0 else float(error == 0)
