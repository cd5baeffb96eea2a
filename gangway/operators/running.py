"""Running totals and ranks for groups that are too large for one task.

A plain window function sends a whole group to one task. These operators first split the rows into range partitions
of similar size, so that a large group spans many partitions, and then combine each partition's local result with the
totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from gangway.storage import checkpointed

RANGE_PARTITION_ID = "_slice"


def add_range_partition_id(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition the rows and add ``RANGE_PARTITION_ID``, which is non-decreasing in ``order`` and equal for ties.

    Spark resamples the range boundaries on each evaluation, so checkpoint the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def exclusive_running_sum(
    weight: str | Column, by: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Sum ``weight`` over the preceding rows of a window partition, returning 0 for the first row."""
    preceding_rows = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(preceding_rows), lit(0))


class RangePartitionedTable:
    """A table range-partitioned on the group keys ``by`` and sort keys ``order``, and checkpointed as ``rows``.

    Rows must be unique on ``by`` and ``order`` combined, as value counts are, and the ``by`` columns must not be null.
    """

    def __init__(
        self, rows: DataFrame, by: Sequence[str], order: Sequence[str | Column]
    ) -> None:
        self.rows = checkpointed(add_range_partition_id(rows, [*by, *order]))
        self.by = by
        self.order = order

    def running_totals(self, weights: Mapping[str, Column]) -> DataFrame:
        """Add each weight's exclusive running sum (``<name>_before``) and total (``<name>_total``) within its group."""
        partition_keys = [*self.by, RANGE_PARTITION_ID]
        group_window = Window.partitionBy(*self.by)
        subtotals = self.rows.groupBy(*partition_keys).agg(
            *(F.sum(weight).alias(f"_{name}") for name, weight in weights.items())
        )
        # These two windows process only one subtotal row per group and range partition.
        offsets = subtotals.select(
            *partition_keys,
            *(
                exclusive_running_sum(f"_{name}", self.by, [RANGE_PARTITION_ID]).alias(
                    f"{name}_before"
                )
                for name in weights
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
                for name in weights
            ),
        )
        local_sums = {
            f"{name}_before": exclusive_running_sum(weight, partition_keys, self.order)
            for name, weight in weights.items()
        }
        joined = self.rows.join(offsets, partition_keys)
        return joined.withColumns(
            {
                column: col(column) + local_sum
                for column, local_sum in local_sums.items()
            }
        )
