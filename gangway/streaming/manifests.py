"""Score a stream of passenger manifest lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gangway.models.model import Model
from gangway.passengers import KEY
from gangway.sources.manifests import malformed_lines, parse_lines, select_valid_lines
from gangway.streaming.sinks import append_batch, for_each_batch


def start_manifest_scoring(
    lines: DataFrame, model: Model, out_dir: str
) -> StreamingQuery:
    """Append predictions for valid lines to the output table, and malformed lines to ``quarantine``.

    Missing values are imputed with the model's fitted fill values, so predictions do not depend on batch boundaries.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            scored_df = model.score_passengers(select_valid_lines(batch_df))
            predictions = scored_df.select(
                "file_name", "line_no", KEY, "probability", "predicted"
            )
            append_batch(predictions, f"{out_dir}/table", batch_id)
            append_batch(malformed_lines(batch_df), f"{out_dir}/quarantine", batch_id)
        finally:
            batch_df.unpersist()

    return for_each_batch(parse_lines(lines), out_dir, process_batch)
