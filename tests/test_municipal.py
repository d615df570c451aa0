"""Municipal regression, vote transfer, outliers, forecast and charset audit on small made-up tables."""

import math

import numpy as np

import fixtures
from civicstat.plans import ingest, monthly, municipal, transfer

TALLY = "NR_TURNO long, CD_MUNICIPIO long, NR_ZONA long, NR_SECAO long, NR_VOTAVEL long, QT_VOTOS long, " \
        "DT_GERACAO timestamp_ntz"


def tallies(spark, rows):
    import datetime as dt
    return spark.createDataFrame([(*r, dt.datetime(2026, 10, 4)) for r in rows], TALLY)


def regression_tables(spark, folder, towns):
    """One section, one payment and one estimate for each (code, state, votes 13, votes 22, paid, people)."""
    votes = [(2, code, 1, 1, ballot, n) for code, _, a, b, _, _ in towns for ballot, n in ((13, a), (22, b))]
    return fixtures.write_tables(
        spark, folder, vote_tallies=tallies(spark, votes),
        benefit_payments=spark.createDataFrame([(t[0], t[4]) for t in towns],
                                               "codigo_municipio_siafi long, valor_parcela double"),
        municipalities=spark.createDataFrame([(t[0], t[1]) for t in towns], "cd_municipio long, sg_uf string"),
        municipality_population=spark.createDataFrame([(t[0], t[5]) for t in towns],
                                                      "cd_municipio long, populacao long"))


def test_regression_equals_numpy_with_state_dummies(spark, workdir):
    draw = np.random.default_rng(5)
    towns = [(i, "ABC"[i % 3], int(draw.integers(1, 90)), int(draw.integers(1, 90)),
              float(draw.integers(100, 9000)), int(draw.integers(50, 5000))) for i in range(40)]
    got = {r["term"]: r for r in municipal.municipal_vote_regression(spark, regression_tables(spark, workdir, towns))
           .collect()}
    y = np.array([a / (a + b) for _, _, a, b, _, _ in towns])
    x = np.array([[paid / people, math.log(people), *(state == s for s in "ABC")] for _, state, _, _, paid, people in towns])
    beta, rss, _, _ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss[0] / (40 - 5))
    for i, term in enumerate(("payments_per_inhabitant", "log_population")):
        assert (got[term]["n"], got[term]["states"]) == (40, 3)
        assert math.isclose(got[term]["coefficient"], beta[i], rel_tol=1e-8)
        assert math.isclose(got[term]["std_error"], errors[i], rel_tol=1e-8)


def test_regression_without_a_single_solution_is_null(spark, workdir):
    # All towns are equally large, so the log of the population is constant.
    towns = [(i, "A", 10 + i, 20, 100.0 * i, 1000) for i in range(1, 8)]
    rows = municipal.municipal_vote_regression(spark, regression_tables(spark, workdir, towns)).collect()
    assert [(r["n"], r["coefficient"], r["std_error"]) for r in rows] == [(7, None, None)] * 2


def test_transfer_finds_a_fixed_mix(spark, workdir):
    # Of ballot 12's votes all go to 13; of 15's, half to 13 and half to 22.
    rows = []
    for section, (a, b) in enumerate([(10, 4), (3, 20), (8, 8), (0, 6)]):
        rows += [(1, 1, 1, section, 12, a), (1, 1, 1, section, 15, b),
                 (2, 1, 1, section, 13, a + b // 2), (2, 1, 1, section, 22, b // 2)]
    rows.append((1, 1, 1, 99, 12, 500))  # No run-off result: the section is left out.
    source = fixtures.write_tables(spark, workdir, vote_tallies=tallies(spark, rows))
    got = {(r[0], r[1]): (r[2], r[3]) for r in transfer.runoff_vote_transfer(spark, source).collect()}
    assert got == {(12, 13): (21, 1.0), (12, 22): (21, 0.0), (15, 13): (38, 0.5), (15, 22): (38, 0.5)}


def test_transfer_without_a_single_solution_is_null(spark, workdir):
    rows = [(1, 1, 1, 1, 12, 5), (1, 1, 1, 1, 15, 7), (2, 1, 1, 1, 13, 12)]
    source = fixtures.write_tables(spark, workdir, vote_tallies=tallies(spark, rows))
    assert sorted(tuple(r) for r in transfer.runoff_vote_transfer(spark, source).collect()) == [
        (12, 13, 5, None), (15, 13, 7, None)]


def test_forecast_covers_gaps_and_continues_the_calendar(spark, workdir):
    rows = [(1, y, m, 10, "2024-12-31") for y in (2022, 2023, 2024) for m in range(1, 12)]
    rows += [(2, 2020, 5, 4, "2020-06-01"), (3, 2024, 1, None, "2024-02-01"), (None, 2024, 1, 9, "2024-02-01")]
    table = spark.createDataFrame(rows, "cisp long, ano long, mes long, recuperacao_veiculos long, atualizado_em string")
    source = fixtures.write_tables(spark, workdir, precinct_monthly=table)
    got = sorted(tuple(r) for r in monthly.forecast_precinct_recoveries(spark, source).collect())
    ahead = [(2024, 12), (2025, 1), (2025, 2)]
    assert got == [(1, *when, 10.0) for when in ahead] + [(2, *when, 4.0) for when in ahead]


def test_one_invalid_line_rules_out_utf8(spark, workdir):
    files = [(1, "d", "Latin1"), (2, "d", "UTF-8"), (3, "d", None), (4, "d", "cp850"), (5, "d", "utf8")]
    lines = [(1, 1, "São".encode()), (2, 1, "São".encode()), (2, 2, "São".encode("latin-1")), (3, 1, b"plain"),
             (4, 1, b"\xb0"), (4, 2, b"x")]
    source = fixtures.write_tables(
        spark, workdir, source_files=spark.createDataFrame(files, "file_id long, dataset string, charset string"),
        raw_csv_lines=spark.createDataFrame(lines, "file_id long, line_no long, line binary"))
    out = f"{workdir}/out"
    got = sorted(tuple(r) for r in ingest.audit_file_charsets(spark, source, out).collect())
    assert got == [(1, "d", "iso-8859-1", "utf-8", 1, True), (2, "d", "utf-8", "iso-8859-1", 2, True),
                   (3, "d", "utf-8", "ascii", 0, False), (4, "d", None, "iso-8859-1", 1, True)]
    mended = {r["file_id"]: r["charset"] for r in spark.read.parquet(f"{out}/source_files").collect()}
    assert mended == {1: "utf-8", 2: "iso-8859-1", 3: None, 4: "iso-8859-1", 5: "utf8"}
