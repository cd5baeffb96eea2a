"""Streaming sinks that maintain Parquet tables.

Each job has its own directory, with output in ``table`` and progress in ``checkpoint``. Spark may replay the last
batch after a restart, so every sink here is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gangway.sources.tables import store_table

PARTITION_COLUMN = "part"

COMPACTION_FAN_IN = 16

_STATE_STORE = "spark.sql.streaming.stateStore"

# Deduplication state outgrows the heap, so use the RocksDB state store unless the session overrides it.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a job's output table. The job must have completed at least one batch."""
    return spark.read.parquet(f"{out_dir}/table").drop(PARTITION_COLUMN)


def start_append_sink(stream_df: DataFrame, out_dir: str) -> StreamingQuery:
    """Append every row to the output table exactly once."""
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", f"{out_dir}/table"),
        out_dir,
    )


def start_complete_mode_sink(aggregated_df: DataFrame, out_dir: str) -> StreamingQuery:
    """Overwrite the table with the full aggregation result after each batch. Suited to low-cardinality grouping keys."""
    writer = aggregated_df.writeStream.foreachBatch(
        lambda rows, _: store_table(rows, f"{out_dir}/table")
    )
    return _start_query(
        aggregated_df.sparkSession, writer.outputMode("complete"), out_dir
    )


def for_each_batch(
    stream_df: DataFrame, out_dir: str, batch_handler: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Call ``batch_handler`` with each batch and its ID. It must be idempotent because batches can be replayed."""
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(batch_handler),
        out_dir,
    )


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch to its own table partition, overwriting that partition on replay."""
    store_table(rows, f"{path}/{PARTITION_COLUMN}={batch_id}")


def upsert(
    updates_df: DataFrame,
    out_dir: str,
    batch_id: int,
    key: str,
    version_columns: Sequence[str],
    fan_in: int = COMPACTION_FAN_IN,
) -> None:
    """Upsert a batch into a merge-on-read table, where ``version_columns`` determine the latest row per ``key``.

    Each batch is written to its own partition without reading or rewriting existing rows; :func:`get_latest_records`
    deduplicates them at read time. Once a level has ``fan_in`` new partitions, they are compacted into one partition at
    the next level, and later batches reuse their slots. Each row is therefore rewritten once per level, and the
    partition count grows logarithmically with the number of batches. Batch IDs must be consecutive, starting at 0.

    A slot is reused only after its rows have been compacted into the next level, and duplicates across partitions are
    harmless, so a batch can be interrupted at any point and safely replayed.
    """
    reader, level, index = (
        updates_df.sparkSession.read.schema(updates_df.schema),
        0,
        batch_id,
    )

    def get_partition_path(level: int, index: int) -> str:
        return f"{out_dir}/table/{PARTITION_COLUMN}={level}_{index % fan_in}"

    store_table(updates_df, get_partition_path(level, index))
    while index % fan_in == fan_in - 1:
        compacted_df = get_latest_records(
            reader.parquet(
                *(get_partition_path(level, slot) for slot in range(fan_in))
            ),
            key,
            version_columns,
        )
        level, index = level + 1, index // fan_in
        store_table(compacted_df, get_partition_path(level, index))


def get_latest_records(
    rows: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_columns``. Each task shuffles one row per key, even under skew."""
    return (
        rows.groupBy(key)
        .agg(max_by(struct("*"), struct(*version_columns)).alias("latest"))
        .select("latest.*")
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str
) -> StreamingQuery:
    """Start a query with state store defaults. The query copies the session config, so it is restored immediately."""
    unset_keys = [
        conf_key
        for conf_key in _STATE_DEFAULTS
        if spark.conf.get(conf_key, None) is None
    ]
    try:
        for conf_key in unset_keys:
            spark.conf.set(conf_key, _STATE_DEFAULTS[conf_key])
        return writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
    finally:
        for conf_key in unset_keys:
            spark.conf.unset(conf_key)
