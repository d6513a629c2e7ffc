"""Every job that has reference SQL returns what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest

from quadra.plans import forecast_jobs, json_jobs, listing_jobs, model_jobs, panel_feature_jobs
from quadra.plans import stream_jobs, unit_jobs
from tests.conftest import assert_frames_match, duck

JOBS = {
    "listing_numeric_coercion": (listing_jobs.listing_numeric_coercion_job, listing_jobs.LISTING_NUMERIC_COERCION_SQL),
    "price_per_m2": (listing_jobs.price_per_m2_job, listing_jobs.PRICE_PER_M2_SQL),
    "sale_offer_filter": (listing_jobs.sale_offer_filter_job, listing_jobs.SALE_OFFER_FILTER_SQL),
    "listing_months": (listing_jobs.listing_months_job, listing_jobs.LISTING_MONTHS_SQL),
    "neighbourhood_codes": (listing_jobs.neighbourhood_codes_job, listing_jobs.NEIGHBOURHOOD_CODES_SQL),
    "sale_panel": (listing_jobs.sale_panel_job, listing_jobs.SALE_PANEL_SQL),
    "rent_panel_month_end": (listing_jobs.rent_panel_month_end_job, listing_jobs.RENT_PANEL_MONTH_END_SQL),
    "offer_panels": (listing_jobs.offer_panels_job, listing_jobs.OFFER_PANELS_SQL),
    "panel_without_optional_measures": (
        listing_jobs.panel_without_optional_measures_job,
        listing_jobs.PANEL_WITHOUT_OPTIONAL_MEASURES_SQL,
    ),
    "panel_csv_roundtrip": (listing_jobs.panel_csv_roundtrip_job, listing_jobs.PANEL_CSV_ROUNDTRIP_SQL),
    "listing_quality_report": (listing_jobs.listing_quality_report_job, listing_jobs.LISTING_QUALITY_REPORT_SQL),
    "listing_quarantine": (listing_jobs.listing_quarantine_job, listing_jobs.LISTING_QUARANTINE_SQL),
    "json_reject_lines": (json_jobs.json_reject_lines_job, json_jobs.JSON_REJECT_LINES_SQL),
    "json_sale_panel": (json_jobs.json_sale_panel_job, json_jobs.JSON_SALE_PANEL_SQL),
    "streaming_sale_panel": (stream_jobs.streaming_sale_panel_job, stream_jobs.STREAMING_SALE_PANEL_SQL),
    "streaming_metrics_by_month": (
        stream_jobs.streaming_metrics_by_month_job,
        stream_jobs.STREAMING_METRICS_BY_MONTH_SQL,
    ),
    "predictions_table": (forecast_jobs.predictions_table_job, forecast_jobs.PREDICTIONS_TABLE_SQL),
    "ensemble_weights": (forecast_jobs.ensemble_weights_job, forecast_jobs.ENSEMBLE_WEIGHTS_SQL),
    "metrics_global": (forecast_jobs.metrics_global_job, forecast_jobs.METRICS_GLOBAL_SQL),
    "metrics_by_id": (forecast_jobs.metrics_by_id_job, forecast_jobs.METRICS_BY_ID_SQL),
    "metrics_by_month": (forecast_jobs.metrics_by_month_job, forecast_jobs.METRICS_BY_MONTH_SQL),
    "ranked_id_errors": (forecast_jobs.ranked_id_errors_job, forecast_jobs.RANKED_ID_ERRORS_SQL),
    "best_model_choice": (forecast_jobs.best_model_choice_job, forecast_jobs.BEST_MODEL_CHOICE_SQL),
    "evaluation_report": (forecast_jobs.evaluation_report_job, forecast_jobs.EVALUATION_REPORT_SQL),
    "panel_coverage": (panel_feature_jobs.panel_coverage_job, panel_feature_jobs.PANEL_COVERAGE_SQL),
    "sale_panel_features": (panel_feature_jobs.sale_panel_features_job, panel_feature_jobs.SALE_PANEL_FEATURES_SQL),
    "prior_rolling_mean": (panel_feature_jobs.prior_rolling_mean_job, panel_feature_jobs.PRIOR_ROLLING_MEAN_SQL),
    "target_leak_audit": (panel_feature_jobs.target_leak_audit_job, panel_feature_jobs.TARGET_LEAK_AUDIT_SQL),
    "sale_panel_split": (panel_feature_jobs.sale_panel_split_job, panel_feature_jobs.SALE_PANEL_SPLIT_SQL),
    "listing_offer_mix": (listing_jobs.listing_offer_mix_job, listing_jobs.LISTING_OFFER_MIX_SQL),
    "neighbourhood_name_merge": (
        listing_jobs.neighbourhood_name_merge_job,
        listing_jobs.NEIGHBOURHOOD_NAME_MERGE_SQL,
    ),
    "json_document_scan": (json_jobs.json_document_scan_job, json_jobs.JSON_DOCUMENT_SCAN_SQL),
    "unit_panel_csv_roundtrip": (unit_jobs.unit_panel_csv_roundtrip_job, unit_jobs.UNIT_PANEL_CSV_ROUNDTRIP_SQL),
    "unit_panel_load": (unit_jobs.unit_panel_load_job, unit_jobs.UNIT_PANEL_LOAD_SQL),
    "unit_first_seen_ids": (unit_jobs.unit_first_seen_ids_job, unit_jobs.UNIT_FIRST_SEEN_IDS_SQL),
    "unit_duplicate_months": (unit_jobs.unit_duplicate_months_job, unit_jobs.UNIT_DUPLICATE_MONTHS_SQL),
    "lag_gap_audit": (unit_jobs.lag_gap_audit_job, unit_jobs.LAG_GAP_AUDIT_SQL),
    "unit_panel_features": (unit_jobs.unit_panel_features_job, unit_jobs.UNIT_PANEL_FEATURES_SQL),
    "unit_feature_columns": (unit_jobs.unit_feature_columns_job, unit_jobs.UNIT_FEATURE_COLUMNS_SQL),
    "unit_time_cutoff": (unit_jobs.unit_time_cutoff_job, unit_jobs.UNIT_TIME_CUTOFF_SQL),
    "unit_panel_split": (unit_jobs.unit_panel_split_job, unit_jobs.UNIT_PANEL_SPLIT_SQL),
    "robust_scaler_stats": (model_jobs.robust_scaler_stats_job, model_jobs.ROBUST_SCALER_STATS_SQL),
    "median_impute_values": (model_jobs.median_impute_values_job, model_jobs.MEDIAN_IMPUTE_VALUES_SQL),
    "unit_scaled_features": (model_jobs.unit_scaled_features_job, model_jobs.UNIT_SCALED_FEATURES_SQL),
    "impute_incomplete_rows": (model_jobs.impute_incomplete_rows_job, model_jobs.IMPUTE_INCOMPLETE_ROWS_SQL),
    "constant_baseline": (model_jobs.constant_baseline_job, model_jobs.CONSTANT_BASELINE_SQL),
    "elastic_net_one_feature": (model_jobs.elastic_net_one_feature_job, model_jobs.ELASTIC_NET_ONE_FEATURE_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, scale):
    tables_dir = request.getfixturevalue(scale)
    job, sql = JOBS[name]
    got = job(spark, tables_dir).toPandas()
    exp = duck(tables_dir).execute(sql).df()
    assert_frames_match(got, exp)
