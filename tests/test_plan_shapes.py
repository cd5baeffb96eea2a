"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from gangway.plans import evaluation, exploration, preparation, scoring
from gangway.sources.manifests import parse_manifest_passengers
from gangway.sources.tables import read_table
from tests.support import physical_plan


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(
    preparation.impute_median,
    preparation.scaled_features,
    preparation.stratified_folds,
    preparation.rejected_passengers,
    scoring.saved_model_probabilities,
)
def test_row_level_jobs_avoid_shuffles(spark, small_dir, job):
    assert not re.search(
        "Exchange|BatchEvalPython", physical_plan(job(spark, small_dir))
    )


@parametrize_jobs(
    evaluation.roc_auc,
    evaluation.metrics_by_segment,
    evaluation.select_best_model,
    exploration.age_density,
)
def test_grouped_jobs_avoid_cross_joins_and_single_partition_shuffles(
    spark, small_dir, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", physical_plan(job(spark, small_dir))
    )


def test_survival_by_title_prunes_columns_and_extracts_title_once(spark, small_dir):
    plan = physical_plan(exploration.survival_by_title(spark, small_dir))
    assert "ReadSchema: struct<survived:int,full_name:string,sex:string>" in plan
    assert "In(survived, [0,1])" in plan
    assert plan.count("regexp_extract") == 1


def test_manifest_lines_are_parsed_once_despite_downstream_filters(spark, small_dir):
    passengers_df = parse_manifest_passengers(
        read_table(spark, small_dir, "manifest_lines")
    ).filter("survived = 1 AND age > 3")
    assert physical_plan(passengers_df).count("regexp_extract_all") == 1


def test_requests_are_shuffled_once_without_a_sort_and_scored_once(spark, small_dir):
    plan = physical_plan(scoring.outcome_breakdown(spark, small_dir))
    assert (
        plan.count("Exchange"),
        plan.count("Sort"),
        plan.count("sum_of_leaves"),
    ) == (1, 0, 1)
