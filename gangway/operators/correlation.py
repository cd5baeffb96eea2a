"""Pairwise Pearson correlations between DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, when

from gangway.operators.layout import finite_doubles

_SIDE_MOMENTS = ("mean", "squares", "low", "high")
_MOMENT_SCHEMA = "a bigint, b bigint, size bigint, products double, " + ", ".join(
    f"{moment}_{side} double" for moment in _SIDE_MOMENTS for side in "ab"
)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lower triangle of the correlation matrix in long format, with ``column_a`` after ``column_b``.

    Each column pair uses the ``pair_count`` rows where both values are finite. ``r`` is null if either column is
    constant on those rows. Runs in a single scan, with each partition emitting one row of moments per column pair.
    """
    count = col("size")
    pair_window = Window.partitionBy("a", "b")

    def compute_mean_delta(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - try_divide(
            F.sum(count * mean).over(pair_window), F.sum(count).over(pair_window)
        )

    def merge_moments(moment: str, left: str, right: str) -> Column:
        """Merge per-partition sums of products, recentering them from the partition means to the global means."""
        return F.sum(col(moment) + count * col(f"drift_{left}") * col(f"drift_{right}"))

    denominator = sqrt(merge_moments("squares_a", "a", "a")) * sqrt(
        merge_moments("squares_b", "b", "b")
    )
    # Detect constant columns by min and max, since rounding errors can give them a tiny nonzero variance.
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    r = when(both_vary, try_divide(merge_moments("products", "a", "b"), denominator))
    names = lit(list(columns))
    return (
        _compute_partial_moments(finite_doubles(df, columns))
        .withColumns(
            {"drift_a": compute_mean_delta("a"), "drift_b": compute_mean_delta("b")}
        )
        .groupBy("a", "b")
        .agg(F.sum(count).alias("pair_count"), r.alias("r"))
        .select(
            names[col("a")].alias("column_a"),
            names[col("b")].alias("column_b"),
            "pair_count",
            "r",
        )
    )


def _compute_partial_moments(df: DataFrame) -> DataFrame:
    """Compute the moments of each column pair within each partition.

    Uses matrix products over Arrow batches, which is many times faster than hundreds of separate aggregates.
    Entry [i, j] of each matrix describes column i over the rows where column j is also non-null.
    """
    num_cols = len(df.columns)
    a, b = np.tril_indices(num_cols, -1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((4, num_cols, num_cols))
        mins = np.full((num_cols, num_cols), np.inf)
        maxs = np.full((num_cols, num_cols), -np.inf)
        # Shift each column by one of its own values to avoid losing precision when the data has a large offset.
        shift = np.full(num_cols, np.nan)
        for batch in batches:
            block = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_valid = ~np.isnan(block)
            shift = np.where(
                np.isnan(shift),
                block[np.arange(num_cols), is_valid.argmax(axis=1)],
                shift,
            )
            shifted = np.where(is_valid, block - shift[:, None], 0)
            weight = is_valid.astype(float)
            totals += [
                weight @ weight.T,
                shifted @ weight.T,
                shifted**2 @ weight.T,
                shifted @ shifted.T,
            ]
            for column, mask in enumerate(is_valid):
                mins[:, column] = np.fmin(
                    mins[:, column],
                    np.fmin.reduce(block[:, mask], axis=1, initial=np.inf),
                )
                maxs[:, column] = np.fmax(
                    maxs[:, column],
                    np.fmax.reduce(block[:, mask], axis=1, initial=-np.inf),
                )

        counts, sums, squares, products = totals
        mean = sums / np.maximum(counts, 1)
        pair_stats = [
            a,
            b,
            counts[a, b].astype(np.int64),
            (products - mean * sums.T)[a, b],
        ]
        column_stats = [
            mean + np.nan_to_num(shift)[:, None],
            squares - mean * sums,
            mins,
            maxs,
        ]
        arrays = pair_stats + [
            side for matrix in column_stats for side in (matrix[a, b], matrix[b, a])
        ]
        yield pa.record_batch(
            arrays, names=[field.split()[0] for field in _MOMENT_SCHEMA.split(",")]
        )

    # Append an all-null row so that every pair is reported even for empty input. It does not affect the moments.
    null_row_df = df.sparkSession.range(1, numPartitions=1).select()
    return df.unionByName(null_row_df, allowMissingColumns=True).mapInArrow(
        aggregate_partition, _MOMENT_SCHEMA
    )
