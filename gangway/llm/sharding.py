"""Splitting a corpus into contiguous shards of equal byte size with a global prefix sum. No Python runs on executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from gangway.llm.frames import unnest_row
from gangway.operators.running import (
    RANGE_PARTITION_ID,
    add_range_partition_id,
    exclusive_running_sum,
)
from gangway.runtime import create_small_dataframe
from gangway.storage import checkpointed

RECORD_HEADER_BYTES = 16


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: the record header plus its UTF-8 ``text``, if not null."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_HEADER_BYTES


def assign_shards(
    documents: DataFrame, shards: int, size: Column | None = None
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Rows are sorted by ``doc_id``, nulls first, and their cumulative size is divided into equal ranges. Each row is
    assigned by its midpoint, so a shard deviates from its target size by less than the largest row. With few rows, some
    shards may be empty. Rows with equal ids keep their input order and may land in different shards. ``size`` must be
    positive and defaults to :func:`record_size`.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = (record_size() if size is None else size).alias("size")
    row_no = monotonically_increasing_id().alias("row_no")
    rows = checkpointed(
        documents.select(struct("*").alias("row"), "doc_id", size, row_no)
    )

    sort_keys = ["doc_id", "row_no"]
    partitioned = checkpointed(add_range_partition_id(rows.drop("row"), sort_keys))
    offsets, total_bytes, total_rows = [], 0, 0
    # Safe to collect: there is one row per shuffle partition, regardless of the input size.
    for partition_id, partition_bytes, partition_rows in sorted(
        partitioned.groupBy(RANGE_PARTITION_ID).agg(F.sum("size"), count("*")).collect()
    ):
        offsets.append((partition_id, total_bytes, total_rows))
        total_bytes = total_bytes + partition_bytes
        total_rows = total_rows + partition_rows
    partition_offsets = create_small_dataframe(
        documents.sparkSession,
        offsets,
        f"{RANGE_PARTITION_ID} int, bytes_before bigint, rows_before bigint",
    )

    with_prefix_sums = partitioned.join(
        broadcast(partition_offsets), RANGE_PARTITION_ID
    ).withColumns(
        {
            "bytes_before": col("bytes_before")
            + exclusive_running_sum("size", [RANGE_PARTITION_ID], sort_keys),
            "rows_before": col("rows_before")
            + exclusive_running_sum(lit(1), [RANGE_PARTITION_ID], sort_keys),
        }
    )
    doubled_midpoint = (2 * col("bytes_before") + col("size")).cast("decimal(20, 0)")
    shard_id = call_function("div", doubled_midpoint * shards, lit(2 * total_bytes))
    with_shards = with_prefix_sums.withColumn("shard", shard_id.cast("int"))
    shard_offsets = with_shards.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = (col("rows_before") - col("first_row")).alias("slot")
    assignments = with_shards.join(broadcast(shard_offsets), "shard").select(
        "row_no", "shard", slot
    )
    return unnest_row(rows.join(assignments, "row_no"), ["shard", "slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``path``. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
