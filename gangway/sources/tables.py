"""Batch and streaming I/O for Parquet tables.

A data directory contains one ``<name>.parquet`` for each of these tables:

``passengers_train``, ``passengers_test``, ``passengers_unlabeled``
    Raw passenger data with a unique ``passenger_id``. The last table has no labels.
``source_passengers``
    The downloaded dataset before splitting. It has no key, name, ticket or cabin columns.
``manifest_lines``
    Passenger CSV files, one row per line: ``file_name``, ``line_no`` and ``line_text``.
``score_requests``
    Prediction form submissions. Rows with the same ``request_id`` are duplicates.
``holdout_predictions``, ``fold_predictions``
    Holdout and cross-validation predictions from previous training runs.
``saved_scaler``, ``saved_models``, ``saved_tree_nodes``
    Fitted models serialized as tables; see :mod:`gangway.models.store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORM_SCHEMA = "pclass int, sex string, age int, sibsp int, parch int, fare double, embarked string, title string"
REQUEST_SCHEMA = f"request_id bigint, session_id bigint, requested_at timestamp, received_at timestamp, {FORM_SCHEMA}"
MANIFEST_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
HOLDOUT_PREDICTION_SCHEMA = (
    "run_id bigint, model_name string, scored_at timestamp, "
    "sex string, pclass int, survived int, predicted int, probability double"
)

# Passenger tables have no declared schema because their columns vary.
DECLARED_SCHEMAS = {
    "score_requests": REQUEST_SCHEMA,
    "manifest_lines": MANIFEST_LINE_SCHEMA,
    "holdout_predictions": HOLDOUT_PREDICTION_SCHEMA,
    "fold_predictions": "run_id bigint, model_name string, fold int, case_id bigint, survived int, predicted int",
    "saved_models": "model_name string, intercept double, learning_rate double, coefficients array<double>",
    "saved_tree_nodes": (
        "model_name string, tree_no bigint, node_no bigint, feature string, threshold double, "
        "node_value double, sample_count bigint, impurity double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory, using its declared schema if it has one."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(input_dir)
