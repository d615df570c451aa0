"""Physical plans: filters reach the scan, scans read only used columns, no Python in core jobs."""

import os
import re

import pytest

import frames
from civicstat.plans import payments, precincts, studies, votes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def source():
    return os.path.join(frames.data_root(), "sf0.001")


def test_runoff_filter_reaches_the_scan(spark, source):
    text = plan(votes.filter_runoff(spark, source))
    assert re.search(r"PushedFilters: \[.*EqualTo\(NR_TURNO,2\).*In\(NR_VOTAVEL, \[13,22\]\)", text)


def test_scans_read_only_used_columns(spark, source):
    text = plan(payments.sum_by_key(spark, source))
    assert "ReadSchema: struct<uf:string,valor_parcela:double>" in text
    text = plan(precincts.sum_measures(spark, source))
    assert "ReadSchema: struct<cisp:bigint,roubo_veiculo:bigint,recuperacao_veiculos:bigint>" in text


def test_totals_aggregate_before_the_join(spark, source):
    text = plan(studies.join_vote_and_payment_totals(spark, source))
    # Each side is partially aggregated before its exchange; neither raw table is joined.
    assert text.count("HashAggregate") >= 4
    assert "SortMergeJoin" not in text or "BroadcastHashJoin" in text


@pytest.mark.parametrize("job", [
    studies.regional_correlation_all_candidates, studies.municipal_correlation_study,
    votes.national_results, votes.retotalised_sections, votes.votes_by_municipality,
    payments.benefit_by_municipality, payments.payment_percentiles_by_state,
    precincts.trimmed_out_precincts, precincts.correlation_matrix_measures, precincts.pearson_by_year,
])
def test_core_jobs_stay_in_the_jvm(spark, source, job):
    text = plan(job(spark, source))
    assert not any(node in text for node in PYTHON_NODES)
