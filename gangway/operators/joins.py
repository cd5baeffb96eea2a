"""Join per-group statistics back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from gangway.storage import checkpointed

MAX_BROADCAST_BYTES = 32 * 2**20
SALT_BUCKETS = 64


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join ``df`` to the per-group ``summary_df`` on ``join_keys``, dropping unmatched rows.

    The summary is checkpointed so it is computed only once, and its size is estimated. A small summary is broadcast
    to avoid shuffling ``df``. Otherwise, the join is salted to spread skewed keys across tasks.
    """
    summary_df = checkpointed(summary_df)
    estimated_bytes = (
        summary_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        return df.join(broadcast(summary_df), list(join_keys))
    salted_df = df.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
    salted_summary_df = summary_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(salted_summary_df, [*join_keys, "_salt"]).drop("_salt")
