"""Jobs over monthly police-precinct counts: the trimmed robbery/recovery regression.

The study totals vehicle robberies (x) and recoveries (y) per precinct (T0),
cuts x at its 95th percentile (T1), then y at the 99th percentile of the
survivors (T), correlates x and y, splits T 80/20 by a seeded hash, fits a
standardised least-squares line on the training rows, scores it on the test
rows and predicts what-if scenarios.

The one large shuffle is the per-precinct aggregation; every later stage
works on the per-precinct totals (one row per precinct), with fitted
parameters applied as scalar subqueries.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.stats import ols_intercept, ols_slope, pair_count, pearson
from civicstat.operators import bootstrap as boot
from civicstat.operators import regression as reg
from civicstat.operators.correlation import correlation_matrix, ols_by_group, pearson_by_group, \
    pearson_overall
from civicstat.operators.percentile import exact_percentiles, percentile_cut
from civicstat.operators.relational import column_extents, first_rows, sum_by
from civicstat.operators.versions import latest_row_per_key, merge_latest
from civicstat.session import fresh_dir, output_dir
from civicstat.tables import read_table

X, Y, KEY = "roubo_veiculo", "recuperacao_veiculos", "cisp"
FIRST_CUT, SECOND_CUT = 0.95, 0.99
SEED = 42
SCENARIOS = (400000, 500000, 600000)
MEASURES = ("hom_doloso", "roubo_transeunte", "roubo_veiculo", "roubo_carga", "furto_veiculos",
            "recuperacao_veiculos", "registro_ocorrencias")
PRECINCT_MONTH = ("cisp", "ano", "mes")


def precincts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "precinct_monthly")


# ---------------------------------------------------------------- totals and trimming

def precinct_totals(rows: DataFrame) -> DataFrame:
    """T0: per non-null precinct, x and y summed over all rows as given (all-null is 0)."""
    t0 = sum_by(rows.select(KEY, X, Y), [KEY], [X, Y], drop_null_keys=True)
    return t0.select(KEY, F.col(X).alias("x"), F.col(Y).alias("y"))


def trim_stages(t0: DataFrame) -> tuple[DataFrame, DataFrame]:
    """T1 (x strictly below its p95 over T0) and T (y strictly below its p99 over T1)."""
    t1 = t0.filter(F.col("x") < percentile_cut(t0, "x", FIRST_CUT))
    t = t1.filter(F.col("y") < percentile_cut(t1, "y", SECOND_CUT))
    return t1, t


def trimmed(spark: SparkSession, source_dir: str, materialise: bool = True) -> DataFrame:
    """T, checkpointed by default: one row per precinct that every later stage reads
    several times (as rows and inside scalar subqueries), so its lineage is cut once."""
    t = trim_stages(precinct_totals(precincts(spark, source_dir)))[1]
    return t.checkpoint(eager=True) if materialise else t


def sum_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robbery (x) and recovery (y) totals per precinct."""
    return precinct_totals(precincts(spark, source_dir))


def percentile_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 95th percentile of precinct robbery totals, with the number of totals."""
    t0 = precinct_totals(precincts(spark, source_dir))
    return exact_percentiles(t0, "x", [FIRST_CUT], ["p95_x"], sliced=False).select("n", "p95_x")


def filter_below_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precinct totals whose robbery total is strictly below the 95th percentile."""
    t0 = precinct_totals(precincts(spark, source_dir))
    return trim_stages(t0)[0]


def trim_sequential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precinct totals after both cuts: x below its p95, then y below the survivors' p99."""
    return trimmed(spark, source_dir, materialise=False)


def trimmed_out_precincts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precincts removed by each cut, with the stage and the cutoff that removed them."""
    t0 = precinct_totals(precincts(spark, source_dir))
    t1 = t0.filter(F.col("x") < percentile_cut(t0, "x", FIRST_CUT))
    cut_x = percentile_cut(t0, "x", FIRST_CUT)
    cut_y = percentile_cut(t1, "y", SECOND_CUT)
    first = t0.filter(~(F.col("x") < cut_x)).select(KEY, "x", "y", F.lit("first").alias("stage"),
                                                    cut_x.alias("cutoff"))
    second = t1.filter(~(F.col("y") < cut_y)).select(KEY, "x", "y", F.lit("second").alias("stage"),
                                                     cut_y.alias("cutoff"))
    return first.unionByName(second)


def pearson_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of robberies and recoveries over the trimmed totals."""
    return pearson_overall(trimmed(spark, source_dir), "x", "y")


def column_extents_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest robbery total and largest recovery total among the trimmed precincts."""
    return column_extents(trimmed(spark, source_dir), "x", "y")


# ---------------------------------------------------------------- split, scaler and line

def split(t: DataFrame) -> DataFrame:
    return reg.train_test_split(t, KEY, SEED).select(KEY, "x", "y", "is_test")


def model_frames(t: DataFrame) -> dict[str, DataFrame]:
    """The regression chain over trimmed totals.

    The split (one row per precinct) is checkpointed, so the scaler, the
    line and the scores are small jobs over it rather than recomputations.
    """
    s = split(t).checkpoint(eager=True)
    train = s.filter(~F.col("is_test"))
    scaler = reg.scaler_fit(train, "x")
    z = reg.scaler_transform(s, scaler, "x")
    model = reg.ols_fit(z.filter(~F.col("is_test")), scaler, "z", "y")
    test = reg.ols_predict(z.filter(F.col("is_test")), model, "z")
    return {"split": s, "scaler": scaler, "z": z, "model": model, "test": test}


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed totals with is_test for the first ceil(20%) rows in seeded hash order."""
    return split(trimmed(spark, source_dir))


def scaler_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and population deviation of training robbery totals."""
    return model_frames(trimmed(spark, source_dir))["scaler"]


def scaler_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised robbery totals of training and test rows."""
    return model_frames(trimmed(spark, source_dir))["z"].select(KEY, "is_test", "x", "z")


def scaler_inverse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows' standardised values returned to robbery units."""
    m = model_frames(trimmed(spark, source_dir))
    test_z = m["z"].filter(F.col("is_test"))
    return reg.scaler_inverse(test_z, m["scaler"], "z", "x_restored").select(KEY, "z", "x_restored")


def ols_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of recoveries on standardised robberies, in both units."""
    return model_frames(trimmed(spark, source_dir))["model"]


def ols_predict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted recoveries for the held-out precincts."""
    return model_frames(trimmed(spark, source_dir))["test"].select(KEY, "x", "y", "prediction")


def r2_holdout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold-out R² of the trained line (not refitted, may be negative)."""
    return reg.r2_holdout(model_frames(trimmed(spark, source_dir))["test"], "y")


def r2_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hold-out R² labelled good, moderate or doubtful."""
    return r2_holdout(spark, source_dir).select("r2", reg.grade_r2("r2").alias("grade"))


def predict_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted recoveries for what-if robbery totals of 400000, 500000 and 600000."""
    m = model_frames(trimmed(spark, source_dir))
    return reg.predict_values(m["scaler"], m["model"], SCENARIOS)


def residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual minus predicted recoveries of the held-out precincts."""
    test = model_frames(trimmed(spark, source_dir))["test"]
    return test.select(KEY, "prediction", (F.col("y") - F.col("prediction")).alias("residual"))


def actual_vs_predicted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual and predicted recoveries as two labelled series over the test robbery totals."""
    test = model_frames(trimmed(spark, source_dir))["test"]
    return (test.select(KEY, "x", F.col("y").cast("double").alias("actual"), F.col("prediction").alias("predicted"))
            .unpivot([KEY, "x"], ["actual", "predicted"], "series", "value"))


def trend_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line over all trimmed precincts at 100 evenly spaced robbery totals."""
    t = trimmed(spark, source_dir)
    fit = t.agg(ols_slope("x", "y").alias("slope"), ols_intercept("x", "y").alias("intercept"))
    grid = boot.grid_points(t, "x", 100)
    return grid.select("g", "x_g", (fit.select("intercept").scalar() +
                                    fit.select("slope").scalar() * F.col("x_g")).alias("y_hat"))


def trend_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """95% band of the trend line from 1,000 Poisson-bootstrap refits."""
    return boot.trend_band(trimmed(spark, source_dir), KEY, "x", "y", points=100,
                           replicates=boot.DEFAULT_REPLICATES, seed=SEED)


def bootstrap_pearson_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """95% bootstrap interval of the trimmed robbery-recovery correlation."""
    return boot.bootstrap_pearson_interval(trimmed(spark, source_dir), KEY, "x", "y",
                                           replicates=boot.DEFAULT_REPLICATES, seed=SEED)


def kfold_r2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated R² of the standardised line over the trimmed totals."""
    return reg.kfold_r2(trimmed(spark, source_dir), KEY, "x", "y", folds=5, seed=SEED)


# ---------------------------------------------------------------- the whole study

def study_summary(t0: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The one-row model summary and the test predictions with residuals."""
    t1, t = trim_stages(t0)
    t = t.checkpoint(eager=True)
    m = model_frames(t)
    r = pearson_overall(t, "x", "y")
    r2 = reg.r2_holdout(m["test"], "y")
    preds = reg.predict_values(m["scaler"], m["model"], SCENARIOS)
    scalars = {
        "n_totals": t0.agg(F.count(F.lit(1)).cast("bigint")).scalar(),
        "cut_x": percentile_cut(t0, "x", FIRST_CUT),
        "n_first_cut": t1.agg(F.count(F.lit(1)).cast("bigint")).scalar(),
        "cut_y": percentile_cut(t1, "y", SECOND_CUT),
        "n_trimmed": t.agg(F.count(F.lit(1)).cast("bigint")).scalar(),
        "r": r.select("r").scalar(),
        "n_test": r2.select("n_test").scalar(),
        "mean": m["scaler"].select("mean").scalar(),
        "scale": m["scaler"].select("scale").scalar(),
    }
    for c in ("slope_scaled", "intercept_scaled", "slope", "intercept"):
        scalars[c] = m["model"].select(c).scalar()
    scalars["r2_test"] = r2.select("r2").scalar()
    for v in SCENARIOS:
        scalars[f"pred_{v}"] = preds.filter(F.col("x") == v).select("prediction").scalar()
    spark = t0.sparkSession
    summary = spark.range(1).select(*[c.alias(name) for name, c in scalars.items()])
    side = m["test"].select(KEY, "x", "y", "prediction",
                            (F.col("y") - F.col("prediction")).alias("residual"))
    return summary, side


def run_trimmed_regression(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Persist the per-precinct totals once, run every stage, write the summary and predictions."""
    t0 = precinct_totals(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary, side = study_summary(t0)
        side.write.parquet(f"{out_dir}/test_predictions")
        summary.write.parquet(f"{out_dir}/summary")
    finally:
        t0.unpersist()
    return spark.read.parquet(f"{out_dir}/summary")


def trimmed_regression_study(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trimmed robbery/recovery regression: cuts, r, 80/20 line, hold-out R², scenarios."""
    out_dir = out_dir or fresh_dir(output_dir(spark, "trimmed_regression_study", source_dir))
    return run_trimmed_regression(spark, precincts(spark, source_dir), out_dir)


# ---------------------------------------------------------------- regional and yearly views

def pearson_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of precinct robbery and recovery totals within each region, untrimmed."""
    rows = precincts(spark, source_dir)
    totals = sum_by(rows.select(KEY, "regiao", X, Y), [KEY, "regiao"], [X, Y], drop_null_keys=False) \
        .filter(F.col(KEY).isNotNull())
    return pearson_by_group(totals, "regiao", X, Y)


def ols_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of recoveries on robberies across each region's precincts."""
    rows = precincts(spark, source_dir)
    totals = sum_by(rows.select(KEY, "regiao", X, Y), [KEY, "regiao"], [X, Y]) \
        .filter(F.col(KEY).isNotNull())
    return ols_by_group(totals, "regiao", X, Y)


def correlation_matrix_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of the seven count measures over precinct totals."""
    rows = precincts(spark, source_dir)
    totals = sum_by(rows.select(KEY, *MEASURES), [KEY], list(MEASURES), drop_null_keys=True)
    return correlation_matrix(totals, MEASURES)


def current_precinct_months(rows: DataFrame) -> DataFrame:
    """The latest published version of each precinct-month; null precincts dropped."""
    return latest_row_per_key(rows.filter(F.col(KEY).isNotNull()), list(PRECINCT_MONTH), "atualizado_em")


def upsert_precinct_revisions(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge precinct publications into a current table keyed by (cisp, ano, mes)."""
    target_dir = target_dir or output_dir(spark, "precinct_current", source_dir)
    rows = precincts(spark, source_dir).filter(F.col(KEY).isNotNull())
    return merge_latest(spark, target_dir, rows, list(PRECINCT_MONTH), "atualizado_em")


def pearson_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r across precincts of yearly robbery and recovery totals, one row per year."""
    current = current_precinct_months(precincts(spark, source_dir))
    yearly = current.groupBy("ano", KEY).agg(F.sum(X).alias("x"), F.sum(Y).alias("y"))
    return yearly.groupBy("ano").agg(pair_count("x", "y").cast("bigint").alias("n"),
                                     pearson("x", "y").alias("r"))


def precinct_region_monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly robberies, recoveries and recovery ratio per region from current precinct-months."""
    current = current_precinct_months(precincts(spark, source_dir))
    g = current.groupBy("regiao", "ano", "mes").agg(
        F.countDistinct(KEY).cast("bigint").alias("precincts"),
        F.sum(X).alias(X), F.sum(Y).alias(Y))
    return g.withColumn("recovery_ratio", F.try_divide(F.col(Y).cast("double"), F.col(X).cast("double")))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five precinct rows by publication time, precinct (nulls first), year, month, phase."""
    rows = precincts(spark, source_dir)
    order = [F.col("atualizado_em").asc(), F.col(KEY).asc_nulls_first(), F.col("ano").asc(),
             F.col("mes").asc(), F.col("fase").asc()]
    return first_rows(rows, order, 5)
