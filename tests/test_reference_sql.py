"""Every job with a reference SQL statement returns the same rows as that statement on DuckDB.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

import frames
from civicstat.plans import beneficiaries, ingest, monthly, municipal, names, payments, precincts, reference_sql, studies, votes

JOBS = {
    "sum_by_key": payments.sum_by_key,
    "sum_by_keys": votes.sum_by_keys,
    "join_inner": studies.join_vote_and_payment_totals,
    "pearson_by_group": studies.pearson_by_ballot_name,
    "regional_correlation_study": studies.regional_correlation_study,
    "rank_totals": payments.rank_totals_by_state,
    "rank_within_group": studies.rank_states_within_ballot_name,
    "encode_categorical": studies.state_code_table,
    "select_columns": votes.select_vote_columns,
    "filter_equals": votes.filter_runoff_round,
    "filter_in": votes.filter_runoff_ballots,
    "filter_conjunction": votes.filter_runoff,
    "distinct_values": votes.distinct_runoff_names,
    "dedupe_vote_tallies": votes.dedupe_vote_tallies,
    "vote_share_by_state": votes.vote_share_by_state,
    "votes_by_municipality": votes.votes_by_municipality,
    "national_results": votes.national_results,
    "candidate_name_variants": votes.candidate_name_variants,
    "scan_parquet": payments.scan_parquet,
    "benefit_by_municipality": payments.benefit_by_municipality,
    "benefit_monthly_totals": payments.benefit_monthly_totals,
    "distinct_beneficiaries_by_state": payments.distinct_beneficiaries_by_state,
    "payment_percentiles_by_state": payments.payment_percentiles_by_state,
    "retroactive_payment_share": payments.retroactive_payment_share,
    "dedupe_benefit_payments": payments.dedupe_benefit_payments,
    "top_municipalities_by_benefit": payments.top_municipalities_by_benefit,
    "sum_measures": precincts.sum_measures,
    "percentile_exact": precincts.percentile_exact,
    "filter_below_percentile": precincts.filter_below_percentile,
    "trim_sequential": precincts.trim_sequential,
    "pearson": precincts.pearson_trimmed,
    "column_extents": precincts.column_extents_trimmed,
    "train_test_split": precincts.train_test_split,
    "scaler_fit": precincts.scaler_fit,
    "scaler_transform": precincts.scaler_transform,
    "scaler_inverse": precincts.scaler_inverse,
    "ols_fit": precincts.ols_fit,
    "ols_predict": precincts.ols_predict,
    "residuals": precincts.residuals,
    "predict_scenarios": precincts.predict_scenarios,
    "pearson_by_region": precincts.pearson_by_region,
    "ols_by_region": precincts.ols_by_region,
    "vote_share_payment_correlation": studies.vote_share_payment_correlation,
    "payment_concentration_by_state": payments.payment_concentration_by_state,
    "vote_payment_rank_correlation": studies.vote_payment_rank_correlation,
    "vote_payment_correlation_per_capita": municipal.vote_payment_correlation_per_capita,
    "payment_share_by_municipality_size": municipal.payment_share_by_municipality_size,
    "municipality_profile": municipal.municipality_profile,
    "precinct_outlier_flags": monthly.precinct_outlier_flags,
    "load_table": ingest.load_table,
    "kfold_r2": precincts.kfold_r2,
    "bootstrap_pearson_interval": precincts.bootstrap_pearson_interval,
    "trend_band": precincts.trend_band,
    "state_winners": votes.state_winners,
    "upsert_precinct_revisions": precincts.upsert_precinct_revisions,
    "pearson_by_year": precincts.pearson_by_year,
    "precinct_region_monthly_series": precincts.precinct_region_monthly_series,
    "preview_rows": precincts.preview_rows,
    "regional_correlation_all_candidates": studies.regional_correlation_all_candidates,
    "municipal_correlation_study": studies.municipal_correlation_study,
    "trimmed_out_precincts": precincts.trimmed_out_precincts,
    "r2_holdout": precincts.r2_holdout,
    "r2_grade": precincts.r2_grade,
    "actual_vs_predicted": precincts.actual_vs_predicted,
    "trend_line": precincts.trend_line,
    "retotalised_sections": votes.retotalised_sections,
    "correlation_matrix_measures": precincts.correlation_matrix_measures,
    "format_locale_numbers": payments.format_locale_numbers,
    "validate_benefit_payments": payments.validate_benefit_payments,
    "validate_vote_tallies": votes.validate_vote_tallies,
    "trimmed_regression_study": precincts.trimmed_regression_study,
    "municipality_name_matches": names.municipality_name_matches,
    "beneficiary_payment_spells": beneficiaries.beneficiary_payment_spells,
    "payment_gini_by_state": beneficiaries.payment_gini_by_state,
    "vote_results_all_levels": votes.vote_results_all_levels,
    "precinct_counts_as_known": monthly.precinct_counts_as_known,
    "payment_change_by_first_round_vote": municipal.payment_change_by_first_round_vote,
}

SCALES = ["sf0.01", "odd"]


def test_every_statement_has_a_job():
    assert set(reference_sql.QUERIES) == set(JOBS)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    source = frames.scale_dir(scale) if scale != "odd" else os.path.join(frames.data_root(), "odd")
    if not os.path.isdir(source):
        pytest.skip(f"{source} not present")
    df = JOBS[name](spark, source)
    assert frames.compare(df, source, reference_sql.QUERIES[name]) == []
