"""Surrogate key generation for tables without a primary key."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from gangway.functions.columns import named
from gangway.operators.running import RangePartitionedTable
from gangway.storage import scratch_table

COPIES_PER_TASK = 100_000


@contextmanager
def keyed_table(
    rows: DataFrame, key: str, copies_per_task: int = COPIES_PER_TASK
) -> Iterator[DataFrame]:
    """Yield the rows with a bigint surrogate ``key`` that is guaranteed unique and independent of input order.

    Numbering duplicates with a window would send them all to one task. Instead, identical rows are counted, assigned
    an ID range from running totals, materialized until the context exits, and exploded again on read. Heavily
    duplicated rows are split across tasks. The IDs are then permuted so that key order is unrelated to row content.
    """
    columns = [named(column) for column in rows.columns]
    counts_df = (
        rows.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_content", xxhash64(*columns))
    )
    offsets_df = RangePartitionedTable(
        counts_df, [], ["_content", *columns]
    ).running_totals({"_rows": col("_copies")})

    with scratch_table(
        offsets_df.select(*columns, "_copies", "_rows_before")
    ) as distinct_df:
        num_copies = col("_copies")
        chunk_start = col("_first")
        non_skewed_df = distinct_df.filter(num_copies <= copies_per_task).withColumn(
            "_first", lit(1).cast("bigint")
        )
        skewed_df = (
            distinct_df.filter(num_copies > copies_per_task)
            .withColumn(
                "_first", explode(sequence(lit(1), num_copies, lit(copies_per_task)))
            )
            .repartition(
                rows.sparkSession.sparkContext.defaultParallelism,
                "_rows_before",
                chunk_start,
            )
        )
        copy_numbers = sequence(
            chunk_start, least(chunk_start + (copies_per_task - 1), num_copies)
        )
        exploded_df = non_skewed_df.unionByName(skewed_df).withColumn(
            "_copy", explode(copy_numbers)
        )
        yield exploded_df.select(
            *columns, _feistel_permute(col("_rows_before") + col("_copy")).alias(key)
        )


def _feistel_permute(value: Column) -> Column:
    """Permute bigints one-to-one with a Feistel network: each round XORs one half with a hash of the other."""
    low_mask = 2**32 - 1
    left = shiftrightunsigned(value, 32)
    right = value.bitwiseAND(low_mask)
    for _ in range(3):
        left, right = right, left.bitwiseXOR(xxhash64(right).bitwiseAND(low_mask))
    return shiftleft(left, 32).bitwiseOR(right)
