"""Metrics reports, stored as one nested JSON record per evaluated model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, parse_json, to_json

from gangway.operators.metrics import MEASURES, class_report


def store_reports(
    evaluation: DataFrame, path: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with reports built from a ``metrics.evaluate`` result and read them back.

    Each record contains the ``keys``, the model name, the rounded metrics and the classification report. An undefined
    ``roc_auc`` is written as null, whereas absent classes are omitted.
    """
    reports_df = evaluation.select(
        *keys,
        col("model_name").alias("model"),
        *MEASURES,
        "roc_auc",
        class_report().alias("classification_report"),
    )
    # The writer's ignoreNullFields applies to every field, so drop the classification report's null entries first.
    report_without_nulls = parse_json(
        to_json("classification_report", {"ignoreNullFields": "true"})
    )
    writer = reports_df.withColumn(
        "classification_report", report_without_nulls
    ).write.mode("overwrite")
    writer.json(path, ignoreNullFields=False)
    return evaluation.sparkSession.read.schema(reports_df.schema).json(
        path, mode="FAILFAST"
    )
