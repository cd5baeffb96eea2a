"""Monitor model performance on a stream of labelled predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gangway.operators.metrics import confusion_metrics
from gangway.streaming.sinks import start_complete_mode_sink


def start_running_metrics(predictions: DataFrame, out_dir: str) -> StreamingQuery:
    """Maintain a running confusion matrix and metrics for each model. State is limited to four counts per model."""
    return start_complete_mode_sink(
        confusion_metrics(predictions, ["model_name"]), out_dir
    )
