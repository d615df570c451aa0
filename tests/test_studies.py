"""The two studies on small tables whose answers are worked out by hand."""

import pytest

from civicstat.plans import payments, precincts, studies
from fixtures import sample_runoff_votes, sample_state_payments, sample_precinct_counts, write_tables


@pytest.fixture()
def regional(spark, workdir):
    return write_tables(spark, workdir, vote_tallies=sample_runoff_votes(spark), benefit_payments=sample_state_payments(spark))


@pytest.fixture()
def regression(spark, workdir):
    return write_tables(spark, workdir, precinct_monthly=sample_precinct_counts(spark))


def test_regional_correlation(spark, regional, workdir):
    out = {r.grp: r for r in studies.regional_correlation_study(spark, regional, f"{workdir}/out").collect()}
    assert out["ÁGATA"].n == 3 and out["JOÃO"].n == 3
    assert out["ÁGATA"].r == pytest.approx(0.960523, abs=1e-6)
    assert out["JOÃO"].r == pytest.approx(0.336514, abs=1e-6)
    joined = studies.join_vote_and_payment_totals(spark, regional)
    assert joined.count() == 6 and "uf" not in joined.columns
    ranking = [tuple(r) for r in spark.read.parquet(f"{workdir}/out/payment_ranking").orderBy("position").collect()]
    assert ranking == [(1, "BA", 1200.0), (2, "SP", 1000.0), (3, "AC", 150.25), (4, "RR", 50.0)]
    votes = spark.read.parquet(f"{workdir}/out/vote_ranking")
    joao = [(r.SG_UF, r.QT_VOTOS) for r in votes.filter("NM_VOTAVEL = 'JOÃO'").orderBy("position").collect()]
    assert joao == [("SP", 120), ("AC", 30), ("BA", 30)]


def test_trimmed_regression(spark, regression, workdir):
    row = precincts.trimmed_regression_study(spark, regression, f"{workdir}/out").first()
    assert (row.n_totals, row.cut_x, row.n_first_cut, row.cut_y, row.n_trimmed) == (40, 764.0, 38, 311.0, 35)
    assert row.r == pytest.approx(0.997043, abs=1e-6)
    assert row.n_test == 7
    assert row.mean == pytest.approx(385.857143, abs=1e-6)
    assert row.scale == pytest.approx(198.185648, abs=1e-6)
    assert row.slope_scaled == pytest.approx(78.758354, abs=1e-6)
    assert row.intercept_scaled == pytest.approx(166.428571, abs=1e-6)
    assert row.slope == pytest.approx(0.397397, abs=1e-6)
    assert row.intercept == pytest.approx(13.090154, abs=1e-6)
    assert row.r2_test == pytest.approx(0.990540, abs=1e-6)
    assert (row.pred_400000, row.pred_500000, row.pred_600000) == pytest.approx((158971.83, 198711.52, 238451.21),
                                                                                abs=0.01)
    side = spark.read.parquet(f"{workdir}/out/test_predictions").filter("cisp = 3").first()
    assert (side.x, side.y) == (63, 47)
    assert side.prediction == pytest.approx(38.126156, abs=1e-6)
    assert side.residual == pytest.approx(8.873844, abs=1e-6)


def test_split_keys_and_extents(spark, regression):
    test_keys = sorted(r.cisp for r in precincts.train_test_split(spark, regression).filter("is_test").collect())
    assert test_keys == [3, 5, 6, 8, 19, 26, 27]
    ext = precincts.column_extents_trimmed(spark, regression).first()
    assert (ext.min_x, ext.max_y) == (23, 289)


def test_trend_line_and_band(spark, regression):
    line = {r.g: r for r in precincts.trend_line(spark, regression).collect()}
    assert len(line) == 100 and line[0].x_g == 23 and line[99].x_g == pytest.approx(703)
    slope = (line[99].y_hat - line[0].y_hat) / (703 - 23)
    assert slope == pytest.approx(0.396246, abs=1e-6)
    assert line[0].y_hat - slope * 23 == pytest.approx(13.162521, abs=1e-6)
    band = {r.g: r for r in precincts.trend_band(spark, regression).collect()}
    assert band[0].lower == pytest.approx(18.0748, abs=1e-4)
    assert band[0].upper == pytest.approx(26.0716, abs=1e-4)
    assert all(r.lower <= line[g].y_hat <= r.upper for g, r in band.items())


def test_trimmed_out_and_kept_partition_the_totals(spark, regression):
    kept = {r.cisp for r in precincts.trim_sequential(spark, regression).collect()}
    out = {r.cisp: r.stage for r in precincts.trimmed_out_precincts(spark, regression).collect()}
    assert kept.isdisjoint(out) and len(kept) + len(out) == 40
    assert sorted(k for k, s in out.items() if s == "second") == [36, 37, 38]


def test_kfold_covers_every_row_once(spark, regression):
    folds = precincts.kfold_r2(spark, regression).collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.n_test for r in folds) == 35
    assert all(r.r2 is not None and r.r2 > 0.9 for r in folds)


def test_bootstrap_interval_contains_r(spark, regression):
    row = precincts.bootstrap_pearson_interval(spark, regression).first()
    assert row.replicates == 1000
    assert row.lower <= row.r <= row.upper


def test_format_and_grade(spark, workdir):
    rows = spark.createDataFrame([("A", 1234567.891), ("B", -1234.5), ("D", None)],
                                 "uf string, valor_parcela double")
    folder = write_tables(spark, workdir, benefit_payments=rows)
    text = {r.uf: r.total_text for r in payments.format_locale_numbers(spark, folder).collect()}
    assert text == {"A": "1.234.567,89", "B": "-1.234,50", "D": "0,00"}
    graded = spark.createDataFrame([(0.71,), (0.7,), (0.5,), (0.49,), (None,)], "r2 double")
    from civicstat.operators.regression import grade_r2
    got = [r.g for r in graded.select(grade_r2("r2").alias("g")).collect()]
    assert got == ["good", "moderate", "moderate", "doubtful", None]
