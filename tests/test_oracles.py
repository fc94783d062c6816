"""Every job with an SQL statement of its result returns the same rows as the SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from trialscope.plans import (evaluation, forecasts, ingest, modelling, profiles, registry_tables, reports,
                              requests, risk, sponsors)

CASES = [
    (ingest.registry_ingest_clean, ingest.REGISTRY_INGEST_CLEAN_SQL),
    (ingest.trial_text_classification, ingest.TRIAL_TEXT_CLASSIFICATION_SQL),
    (ingest.medical_domain_classification, ingest.MEDICAL_DOMAIN_CLASSIFICATION_SQL),
    (ingest.cleaning_stage_counts, ingest.CLEANING_STAGE_COUNTS_SQL),
    (ingest.missing_value_report, ingest.MISSING_VALUE_REPORT_SQL),
    (profiles.failure_rate_by_phase, profiles.FAILURE_RATE_BY_PHASE_SQL),
    (profiles.numeric_column_summary, profiles.NUMERIC_COLUMN_SUMMARY_SQL),
    (profiles.category_value_counts, profiles.CATEGORY_VALUE_COUNTS_SQL),
    (profiles.trial_slice, profiles.TRIAL_SLICE_SQL),
    (profiles.sponsor_directory, profiles.SPONSOR_DIRECTORY_SQL),
    (profiles.domain_directory, profiles.DOMAIN_DIRECTORY_SQL),
    (profiles.largest_sponsors, profiles.LARGEST_SPONSORS_SQL),
    (profiles.phase_funnel, profiles.PHASE_FUNNEL_SQL),
    (profiles.category_share, profiles.CATEGORY_SHARE_SQL),
    (profiles.yearly_trial_volume, profiles.YEARLY_TRIAL_VOLUME_SQL),
    (profiles.phase_by_year, profiles.PHASE_BY_YEAR_SQL),
    (profiles.domain_by_year, profiles.DOMAIN_BY_YEAR_SQL),
    (profiles.status_by_year, profiles.STATUS_BY_YEAR_SQL),
    (profiles.median_enrollment_by_year, profiles.MEDIAN_ENROLLMENT_BY_YEAR_SQL),
    (profiles.median_enrollment_by_domain_year, profiles.MEDIAN_ENROLLMENT_BY_DOMAIN_YEAR_SQL),
    (profiles.start_month_seasonality, profiles.START_MONTH_SEASONALITY_SQL),
    (profiles.enrollment_skewness, profiles.ENROLLMENT_SKEWNESS_SQL),
    (profiles.outcome_correlation_matrix, profiles.OUTCOME_CORRELATION_MATRIX_SQL),
    (profiles.outcome_balance, profiles.OUTCOME_BALANCE_SQL),
    (profiles.domain_focus, profiles.DOMAIN_FOCUS_SQL),
    (profiles.completion_by_enrollment_quartile, profiles.COMPLETION_BY_ENROLLMENT_QUARTILE_SQL),
    (profiles.clipped_enrollment_histogram, profiles.CLIPPED_ENROLLMENT_HISTOGRAM_SQL),
    (profiles.log_enrollment_histogram, profiles.LOG_ENROLLMENT_HISTOGRAM_SQL),
    (sponsors.top_sponsor_outcome_stats, sponsors.TOP_SPONSOR_OUTCOME_STATS_SQL),
    (sponsors.top_sponsor_failure_rates, sponsors.TOP_SPONSOR_FAILURE_RATES_SQL),
    (sponsors.phase_by_top_sponsor, sponsors.PHASE_BY_TOP_SPONSOR_SQL),
    (sponsors.top_sponsor_median_duration, sponsors.TOP_SPONSOR_MEDIAN_DURATION_SQL),
    (sponsors.top_sponsor_enrollment_boxplot, sponsors.TOP_SPONSOR_ENROLLMENT_BOXPLOT_SQL),
    (sponsors.sponsor_domain_mix, sponsors.SPONSOR_DOMAIN_MIX_SQL),
    (sponsors.top_sponsor_yearly_trend, sponsors.TOP_SPONSOR_YEARLY_TREND_SQL),
    (sponsors.sponsor_scorecard, sponsors.SPONSOR_SCORECARD_SQL),
    (sponsors.sponsors_with_min_trials, sponsors.SPONSORS_WITH_MIN_TRIALS_SQL),
    (sponsors.sponsor_history_rates, sponsors.SPONSOR_HISTORY_RATES_SQL),
    (sponsors.leave_one_out_sponsor_history, sponsors.LEAVE_ONE_OUT_SPONSOR_HISTORY_SQL),
    (sponsors.sponsor_category_profile, sponsors.SPONSOR_CATEGORY_PROFILE_SQL),
    (sponsors.sponsor_yearly_profile, sponsors.SPONSOR_YEARLY_PROFILE_SQL),
    (sponsors.sponsor_failure_by_phase, sponsors.SPONSOR_FAILURE_BY_PHASE_SQL),
    (sponsors.sponsor_status_by_year, sponsors.SPONSOR_STATUS_BY_YEAR_SQL),
    (sponsors.sponsor_phase_funnel, sponsors.SPONSOR_PHASE_FUNNEL_SQL),
    (sponsors.sponsor_duration_histogram, sponsors.SPONSOR_DURATION_HISTOGRAM_SQL),
    (sponsors.sponsor_log_enrollment_histogram, sponsors.SPONSOR_LOG_ENROLLMENT_HISTOGRAM_SQL),
    (risk.sponsor_risk_scorecard, risk.SPONSOR_RISK_SCORECARD_SQL),
    (risk.actual_vs_predicted_by_phase, risk.ACTUAL_VS_PREDICTED_BY_PHASE_SQL),
    (risk.top_risk_trials_per_sponsor, risk.TOP_RISK_TRIALS_PER_SPONSOR_SQL),
    (risk.risk_level_share, risk.RISK_LEVEL_SHARE_SQL),
    (risk.sponsor_probability_histogram, risk.SPONSOR_PROBABILITY_HISTOGRAM_SQL),
    (forecasts.trial_volume_forecast, forecasts.TRIAL_VOLUME_FORECAST_SQL),
    (forecasts.sponsor_volume_forecast, forecasts.SPONSOR_VOLUME_FORECAST_SQL),
    (forecasts.domain_enrollment_forecast, forecasts.DOMAIN_ENROLLMENT_FORECAST_SQL),
    (forecasts.domain_growth_rate, forecasts.DOMAIN_GROWTH_RATE_SQL),
    (forecasts.yearly_volume_ema, forecasts.YEARLY_VOLUME_EMA_SQL),
    (forecasts.holt_domain_forecast, forecasts.HOLT_DOMAIN_FORECAST_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.roc_curve_points, evaluation.ROC_CURVE_POINTS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.model_comparison, evaluation.MODEL_COMPARISON_SQL),
    (modelling.trial_feature_table, modelling.TRIAL_FEATURE_TABLE_SQL),
    (modelling.category_code_tables, modelling.CATEGORY_CODE_TABLES_SQL),
    (modelling.registration_feature_table, modelling.REGISTRATION_FEATURE_TABLE_SQL),
    (requests.validate_risk_requests, requests.VALIDATE_RISK_REQUESTS_SQL),
    (reports.sponsor_report_requests, reports.SPONSOR_REPORT_REQUESTS_SQL),
    (reports.key_findings, reports.KEY_FINDINGS_SQL),
    (registry_tables.trial_change_log, registry_tables.TRIAL_CHANGE_LOG_SQL),
    (registry_tables.trial_preview, registry_tables.TRIAL_PREVIEW_SQL),
    (registry_tables.sponsor_name_variants, registry_tables.SPONSOR_NAME_VARIANTS_SQL),
    (evaluation.risk_band_calibration, evaluation.RISK_BAND_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)
