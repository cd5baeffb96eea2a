"""Streaming jobs that process prediction form requests.

These jobs use no watermark: each request is counted exactly once, even if it arrives late or is redelivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from gangway.models.model import Model
from gangway.operators.requests import encode_requests, is_valid, verdict
from gangway.plans.scoring import build_responses
from gangway.streaming.sinks import (
    start_append_sink,
    for_each_batch,
    get_latest_records,
    read_result,
    start_complete_mode_sink,
    upsert,
)

# These columns order the requests within a session; the greatest value identifies the latest request.
VERSION_COLUMNS = ("requested_at", "request_id")

_MICROS_PER_HOUR = 3_600_000_000


def start_answering(requests: DataFrame, model: Model, out_dir: str) -> StreamingQuery:
    """Append one response per request. Invalid requests get an error response and do not fail the query."""
    return start_append_sink(build_responses(model, requests), out_dir)


def start_latest_verdicts(
    requests: DataFrame, model: Model, out_dir: str
) -> StreamingQuery:
    """Upsert the prediction for each session's latest valid request, to be read with :func:`read_latest_verdicts`.

    The output table is the only state. Older or duplicate requests do not change a session's result.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.score(
            get_latest_records(batch_df, "session_id", VERSION_COLUMNS)
        )
        updates_df = scored_df.select(
            "session_id", "request_id", "requested_at", "probability", verdict()
        )
        upsert(updates_df, out_dir, batch_id, "session_id", VERSION_COLUMNS)

    encoded_df = encode_requests(requests, keep_redeliveries=True)
    return for_each_batch(
        encoded_df.filter(is_valid() & col("session_id").isNotNull()),
        out_dir,
        upsert_batch,
    )


def read_latest_verdicts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the latest prediction per session from the table written by :func:`start_latest_verdicts`."""
    return get_latest_records(
        read_result(spark, out_dir), "session_id", VERSION_COLUMNS
    )


def aggregate_hourly_predictions(requests: DataFrame, model: Model) -> DataFrame:
    """Compute total, invalid and predicted-survivor counts and the mean probability per UTC hour of ``requested_at``."""
    micros = unix_micros("requested_at")
    hour_start = timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))
    scored_df = model.score(encode_requests(requests))
    return scored_df.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("requests"),
        count("error_field").alias("invalid_requests"),
        count_if(col("predicted") == 1).alias("predicted_survivors"),
        avg("probability").alias("mean_probability"),
    )


def start_hourly_verdicts(
    requests: DataFrame, model: Model, out_dir: str
) -> StreamingQuery:
    """Maintain the result of :func:`aggregate_hourly_predictions`. Late requests update their event-time hour."""
    return start_complete_mode_sink(
        aggregate_hourly_predictions(requests, model), out_dir
    )
