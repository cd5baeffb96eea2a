"""Tests that every job expressible in SQL matches its DuckDB reference query on typical, edge-case and empty tables."""

import pytest

from gangway.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_JOB = {
    ingestion.acquire_from_fallback: ingestion_sql.BUNDLED_SPLIT_SIZES,
    ingestion.complete_source_columns: ingestion_sql.COMPLETED_SOURCE,
    ingestion.ingest_manifest_csv: ingestion_sql.MANIFEST_PASSENGERS,
    ingestion.infer_csv_schema: ingestion_sql.INFERRED_MANIFEST_TYPES,
    ingestion.export_passengers_csv: ingestion_sql.EXPORTED_PASSENGERS,
    preparation.rejected_passengers: preparation_sql.RULE_VIOLATIONS,
    preparation.impute_median: preparation_sql.MEDIAN_IMPUTED_VALUES,
    preparation.impute_mode: preparation_sql.MODE_IMPUTED_PORTS,
    preparation.encode_categories: preparation_sql.CATEGORY_CODES,
    preparation.extract_titles: preparation_sql.TITLES,
    preparation.family_features: preparation_sql.FAMILY_FEATURES,
    preparation.prepare_processed_table: preparation_sql.PROCESSED_TABLE,
    preparation.prepare_with_frozen_fills: preparation_sql.UNLABELED_FEATURES,
    preparation.model_features: preparation_sql.MODEL_FEATURES,
    preparation.fit_scaler: preparation_sql.SCALER,
    preparation.scaled_features: preparation_sql.SCALED_FEATURES,
    preparation.stratified_folds: preparation_sql.FOLDS,
    exploration.first_rows: exploration_sql.FIRST_ROWS,
    exploration.table_info: exploration_sql.TABLE_INFO,
    exploration.missing_counts: exploration_sql.MISSING_COUNTS,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.compare_table_profiles: exploration_sql.TABLE_PROFILES,
    exploration.label_shares: exploration_sql.LABEL_SHARES,
    exploration.raw_title_counts: exploration_sql.RAW_TITLE_COUNTS,
    exploration.survival_by_attribute: exploration_sql.SURVIVAL_BY_ATTRIBUTE,
    exploration.survival_by_title: exploration_sql.SURVIVAL_BY_TITLE,
    exploration.survival_by_family_size: exploration_sql.SURVIVAL_BY_FAMILY_SIZE,
    exploration.survival_by_ticket: exploration_sql.SURVIVAL_BY_TICKET,
    exploration.age_histogram: exploration_sql.AGE_HISTOGRAM,
    exploration.age_density: exploration_sql.AGE_DENSITY,
    exploration.fare_box_stats: exploration_sql.FARE_BOX_STATS,
    exploration.fare_outliers: exploration_sql.FARE_OUTLIERS,
    exploration.feature_correlations: exploration_sql.FEATURE_CORRELATIONS,
    exploration.exploration_report: exploration_sql.REPORT_TOTALS,
    evaluation.cv_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.select_best_model: evaluation_sql.BEST_MODELS,
    evaluation.confusion_metrics: evaluation_sql.CONFUSION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.metrics_by_segment: evaluation_sql.SEGMENT_METRICS,
    evaluation.metrics_report_json: evaluation_sql.REPORT_METRICS,
    scoring.request_features: scoring_sql.REQUEST_FEATURES,
    scoring.score_requests_batch: scoring_sql.RESPONSES,
    scoring.outcome_breakdown: scoring_sql.OUTCOME_PROBABILITIES,
    scoring.score_unlabeled_with_saved_model: scoring_sql.UNLABELED_PREDICTIONS,
    scoring.saved_model_probabilities: scoring_sql.TEST_PROBABILITIES,
    scoring.evaluate_saved_models: scoring_sql.TEST_METRICS,
    scoring.saved_model_importances: scoring_sql.TREE_IMPORTANCES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, SQL_BY_JOB[job]))
