"""Tests for streaming jobs with late data, duplicates, restarts and batch replay. The malformed line is synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import isnull, unix_seconds

from gangway.models.model import BOOSTING, FOREST
from gangway.plans.scoring import build_responses, load_model_with_fill_values
from gangway.runtime import create_small_dataframe
from gangway.sources.manifests import parse_lines, select_valid_lines
from gangway.sources.tables import (
    HOLDOUT_PREDICTION_SCHEMA,
    MANIFEST_LINE_SCHEMA,
    REQUEST_SCHEMA,
    store_table,
    read_parquet_stream,
)
from gangway.streaming import sinks
from gangway.streaming.manifests import start_manifest_scoring
from gangway.streaming.monitoring import start_running_metrics
from gangway.streaming.requests import (
    read_latest_verdicts,
    start_answering,
    start_hourly_verdicts,
    start_latest_verdicts,
)
from tests.awkward_tables import START_TIME
from tests.support import (
    assert_same_rows,
    snapshot_file_metadata,
    collect_sorted_tuples,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def forest(spark, small_dir):
    return load_model_with_fill_values(spark, small_dir, FOREST)


@pytest.fixture
def run_stream(spark, tmp_path):
    """Return a function that runs a job once per batch, then deletes the last commit and restarts to force a replay."""
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "job"

    def run(start_query, schema, batches, read_output=sinks.read_result):
        def process_available_input():
            query = start_query(
                read_parquet_stream(spark, input_dir, schema), str(output_dir)
            )
            try:
                query.processAllAvailable()
            finally:
                query.stop()

        for batch in batches:
            create_small_dataframe(spark, batch, schema).write.mode("append").parquet(
                input_dir
            )
            process_available_input()
        last_batch_id = len(batches) - 1
        for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (output_dir / "checkpoint" / "commits" / file_name).unlink()
        process_available_input()
        assert (output_dir / "checkpoint" / "commits" / f"{last_batch_id}").exists()
        return read_output(spark, str(output_dir))

    return run


def make_request(request_id, session_id, offset_minutes, age=30):
    timestamp = START_TIME + timedelta(minutes=offset_minutes)
    return (
        request_id,
        session_id,
        timestamp,
        timestamp,
        1,
        "Female",
        age,
        0,
        0,
        50.0,
        "Cherbourg (C)",
        "Mrs",
    )


REQUEST_BATCHES = [
    [
        make_request(1, 10, 5),
        make_request(1, 10, 5),
        make_request(2, 20, 59, age=70),
        make_request(3, 30, 61, age=-1),
    ],
    [
        make_request(4, 10, 9 * MINUTES_PER_DAY),
        make_request(6, 40, 9 * MINUTES_PER_DAY),
        make_request(7, None, 9 * MINUTES_PER_DAY),
    ],
    [
        make_request(1, 10, 5),
        make_request(8, 10, 7),
        make_request(5, 40, 9 * MINUTES_PER_DAY),
        make_request(9, 20, 59),
        make_request(10, 20, 65, age=None),
    ],
]
ALL_REQUESTS = [row for batch in REQUEST_BATCHES for row in batch]


def test_streaming_responses_match_batch_responses(spark, forest, run_stream):
    responses_df = run_stream(
        lambda df, output_dir: start_answering(df, forest, output_dir),
        REQUEST_SCHEMA,
        REQUEST_BATCHES,
    )
    assert responses_df.count() == 10
    assert_same_rows(
        responses_df,
        build_responses(
            forest, create_small_dataframe(spark, ALL_REQUESTS, REQUEST_SCHEMA)
        ),
        tolerance=0,
    )


def test_each_session_keeps_its_latest_valid_request(forest, run_stream):
    batches = [[make_request(0, 50, 0, age=99)], *REQUEST_BATCHES]
    latest_df = run_stream(
        lambda df, output_dir: start_latest_verdicts(df, forest, output_dir),
        REQUEST_SCHEMA,
        batches,
        read_latest_verdicts,
    )
    assert collect_sorted_tuples(latest_df.select("session_id", "request_id")) == [
        (10, 4),
        (20, 9),
        (40, 6),
    ]


def test_late_requests_update_utc_hourly_aggregates(forest, run_stream, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kolkata")
    hourly_df = run_stream(
        lambda df, output_dir: start_hourly_verdicts(df, forest, output_dir),
        REQUEST_SCHEMA,
        REQUEST_BATCHES,
    )
    offset_hours = (unix_seconds("hour_start") - START_TIME.timestamp()) / 3600
    metrics_df = hourly_df.select(
        offset_hours,
        "requests",
        "invalid_requests",
        "predicted_survivors",
        isnull("mean_probability"),
    )
    assert sorted(collect_sorted_tuples(metrics_df)) == [
        (0, 4, 0, 4, False),
        (1, 2, 2, 0, True),
        (9 * 24, 4, 0, 4, False),
    ]


def test_manifest_lines_are_scored_or_quarantined_once(
    spark, small_dir, run_stream, tmp_path
):
    model = load_model_with_fill_values(spark, small_dir, BOOSTING)
    missing_values_line = '1,,1,"A, Mrs. B",female,NA,0,0,T,,,'
    unknown_sex_line = "2,1,3,N,?,20,0,0,T,8,,S"
    batches = [
        [("a", 1, "PassengerId,Survived"), ("a", 2, missing_values_line)],
        [
            ("a", 3, missing_values_line),
            ("a", 4, unknown_sex_line),
            ("b", 2, '3,1,1,"cut'),
        ],
    ]
    predictions_df = run_stream(
        lambda df, output_dir: start_manifest_scoring(df, model, output_dir),
        MANIFEST_LINE_SCHEMA,
        batches,
    )
    lines_df = create_small_dataframe(
        spark, batches[0] + batches[1], MANIFEST_LINE_SCHEMA
    )
    assert_same_rows(
        predictions_df,
        model.score_passengers(select_valid_lines(parse_lines(lines_df))).select(
            predictions_df.columns
        ),
    )
    assert collect_sorted_tuples(predictions_df.select("line_no", "predicted")) == [
        (2, 1),
        (3, 1),
        (4, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert collect_sorted_tuples(
        quarantine_df.select("file_name", "line_no", "reason")
    ) == [("b", 2, "broken quoting")]


def test_running_metrics_count_duplicate_rows_but_not_replayed_batches(
    spark, run_stream
):
    def make_prediction(label, predicted):
        return 1, "m", START_TIME, None, None, label, predicted, None

    original_conf = spark.conf.getAll
    batches = [
        [make_prediction(1, 1), make_prediction(0, 1), make_prediction(9, 1)],
        [make_prediction(1, 1), make_prediction(0, 0)],
    ]
    metrics_df = run_stream(start_running_metrics, HOLDOUT_PREDICTION_SCHEMA, batches)
    assert collect_sorted_tuples(metrics_df) == [
        ("m", 2, 1, 0, 1, 0.75, 0.6667, 1.0, 0.8)
    ]
    assert spark.conf.getAll == original_conf


def upsert(spark, output_dir, batch_id, *rows, fan_in=2):
    sinks.upsert(
        create_small_dataframe(spark, rows, "key int, day int"),
        str(output_dir),
        batch_id,
        "key",
        ["day"],
        fan_in,
    )


def read_latest_days(spark, output_dir):
    return dict(
        collect_sorted_tuples(
            sinks.get_latest_records(
                sinks.read_result(spark, str(output_dir)), "key", ["day"]
            )
        )
    )


def test_small_upsert_does_not_read_or_rewrite_existing_files(spark, tmp_path):
    upsert(spark, tmp_path, 0, *((key, 3) for key in range(20_000)), fan_in=16)
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"reading this would fail")
    metadata_before = snapshot_file_metadata(tmp_path)
    upsert(spark, tmp_path, 1, (2, 5), (4, 1), (-1, 1), fan_in=16)
    assert metadata_before.items() <= snapshot_file_metadata(tmp_path).items()

    for path, content in original_contents.items():
        path.write_bytes(content)
    assert read_latest_days(spark, tmp_path) == dict.fromkeys(range(20_000), 3) | {
        2: 5,
        -1: 1,
    }


def test_compaction_preserves_all_keys_and_reduces_part_count(spark, tmp_path):
    for batch_id in range(11):
        upsert(
            spark, tmp_path, batch_id, (batch_id, 0), (100, batch_id), (200, -batch_id)
        )
    assert read_latest_days(spark, tmp_path) == dict.fromkeys(range(11), 0) | {
        100: 10,
        200: 0,
    }
    assert len(list((tmp_path / "table").iterdir())) == 7


@pytest.mark.parametrize("fatal_part", ["0_1", "1_0"])
def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    spark, tmp_path, monkeypatch, fatal_part
):
    def store_with_injected_failure(df, path):
        if not path.endswith(fatal_part):
            return store_table(df, path)
        store_table(df.limit(0), path)
        raise KeyboardInterrupt

    for batch_id in range(5):
        upsert(spark, tmp_path, batch_id, (batch_id, 1))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sinks, "store_table", store_with_injected_failure)
        upsert(spark, tmp_path, 5, (2, 3))
    upsert(spark, tmp_path, 5, (2, 3))
    upsert(spark, tmp_path, 6)
    assert read_latest_days(spark, tmp_path) == {0: 1, 1: 1, 2: 3, 3: 1, 4: 1}
