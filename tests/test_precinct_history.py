"""Change points and the lasso path against exhaustive searches, on small made-up series."""

import math
from itertools import product

import numpy as np
import pytest

import frames
from civicstat.operators.lasso import covariances, lasso, squared_error, with_intercept
from civicstat.plans import factors, monthly
from fixtures import write_tables


def every_division(n, least):
    """All ways to cut n values into segments of at least ``least``."""
    if n >= least:
        yield [n]
    for last in range(least, n - least + 1):
        for earlier in every_division(n - last, least):
            yield [*earlier, last]


@pytest.mark.parametrize("seed", range(8))
def test_segments_are_the_best_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    values = np.concatenate([rng.normal(level, 1, 7) for level in rng.choice([0, 1, 4], 3)])

    def cost(sizes):
        parts = np.split(values, np.cumsum(sizes)[:-1])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 2.5 * (len(parts) - 1)

    starts = monthly.segment_starts(values, 4, 2.5)
    assert starts[0] == 0 and cost(np.diff([*starts, len(values)])) == pytest.approx(min(map(cost, every_division(len(values), 4))))


def test_a_lasting_change_is_found_and_a_short_one_is_not(spark, workdir):
    rows = []
    for month in range(48):
        for cisp, value in ((1, 10 if month < 30 else 60), (2, 14 if month in (20, 21) else 10), (3, 10), (None, month)):
            rows.append((cisp, 2015 + month // 12, month % 12 + 1, value, -1, "2024-01-01 00:00:00"))
    rows += [(1, 2015, 1, 900, 5, "2023-01-01 00:00:00"), (4, 2015, 1, 7, 7, "2024-01-01 00:00:00")]
    table = spark.createDataFrame(rows, "cisp long, ano long, mes long, roubo_veiculo long, recuperacao_veiculos long, atualizado_em string")
    found = monthly.precinct_change_points(spark, write_tables(spark, workdir, precinct_monthly=table)).collect()
    assert [tuple(r) for r in found] == [(1, "roubo_veiculo", 2017, 7, 10.0, 60.0)]


def test_months_are_shuffled_as_one_row_for_both_measures(spark):
    plan = monthly.precinct_change_points(spark, frames.scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and plan.count("Exchange") == 2
    # Publications of the same month are reduced before the first shuffle, so that a precinct with many of them burdens no task.
    assert plan.index("Exchange hashpartitioning", plan.index("Exchange hashpartitioning") + 1) < plan.index("partial_max")


def test_each_measure_skips_only_its_own_unknown_or_negative_counts(spark, workdir):
    rows = []
    for month in range(60):
        robberies = None if month % 5 == 0 else 10 if month < 31 else 60
        recoveries = -1 if month % 7 == 0 else 80 if month < 22 else 20
        rows += [(1, 2015 + month // 12, month % 12 + 1, robberies, recoveries, "2024-01-01 00:00:00")] * 2
        # Too few robberies are known here, and no recoveries.
        rows.append((2, 2015 + month // 12, month % 12 + 1, month if month < 23 else None, None, "2024-01-01 00:00:00"))
    table = spark.createDataFrame(rows, "cisp long, ano long, mes long, roubo_veiculo long, recuperacao_veiculos long, atualizado_em string")
    found = monthly.precinct_change_points(spark, write_tables(spark, workdir, precinct_monthly=table)).collect()
    assert sorted(map(tuple, found)) == [(1, "recuperacao_veiculos", 2016, 11, 80.0, 20.0), (1, "roubo_veiculo", 2017, 8, 10.0, 60.0)]


def products(x, y):
    every = np.column_stack([np.ones(len(x)), x, y])
    return every.T @ every


@pytest.mark.parametrize("penalty", [0.0, 0.05, 0.4, 3.0])
def test_lasso_is_the_best_over_all_choices_of_signs(penalty):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 4))
    x[:, 3] = x[:, 0] + rng.normal(0, 0.02, 60)
    y = 5 + x @ [1, 0, -0.5, 1] + rng.normal(0, 0.3, 60)
    goal = lambda b: ((y - y.mean() - (x - x.mean(axis=0)) @ b) ** 2).mean() / 2 + penalty * np.abs(b).sum()
    cov = covariances(products(x, y))
    best = math.inf
    for signs in product([-1, 0, 1], repeat=4):
        s, b = np.array(signs), np.zeros(4)
        kept = np.flatnonzero(s)
        b[kept] = np.linalg.solve(cov[np.ix_(kept, kept)], cov[kept, -1] - penalty * s[kept])
        best = min(best, goal(b))
    found = lasso(cov, penalty)
    assert goal(found) == pytest.approx(best, rel=1e-9)
    model = with_intercept(products(x, y), found)
    assert squared_error(products(x, y), model) == pytest.approx(((y - model[0] - x @ model[1:]) ** 2).sum())


def test_path_starts_with_nothing_and_approaches_least_squares(spark):
    rows = factors.recovery_lasso_path(spark, frames.scale_dir("sf0.01")).toPandas()
    assert len(rows) == 31 * 6 and rows["chosen"].sum() == 6
    first, steps = rows[rows["step"] == 0], rows.drop_duplicates("step").sort_values("step")
    assert (first["coefficient"] == 0).all() and (rows[rows["step"] == 1]["coefficient"] != 0).sum() >= 1
    assert np.allclose(steps["penalty"], steps["penalty"].iloc[0] * 10 ** (-steps["step"] / 10))
    assert steps["cv_error"].idxmin() == steps["chosen"].idxmax() and steps["r2_test"].max() > 0.5
