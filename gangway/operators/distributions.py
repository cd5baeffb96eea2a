"""Per-group statistics for distribution charts: histograms, density curves and box plots.

All operators use only rows with a finite value and non-null grouping columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from gangway.functions.columns import all_not_null
from gangway.functions.numbers import is_finite
from gangway.operators.joins import join_summary
from gangway.operators.quantiles import (
    QUARTILES,
    approx_quantile_columns,
    coalesce_for_sketching,
    compute_group_quantiles,
    compute_sorted_value_counts,
)
from gangway.storage import checkpointed

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
IQR_MULTIPLIER = 1.5

# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39

# At this resolution, replacing the values in each bucket with their mean changes the density by less than 0.3%.
CELLS_PER_BANDWIDTH = 256


def histogram(
    df: DataFrame, column: str, group_cols: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute each group's ``frequency`` in equal-width bins shared by all groups, including empty bins.

    The bins span the global minimum to the global maximum, which is included in the last bin.
    """
    values_df = _select_values(df, column, group_cols)
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_index = floor(try_divide(bins * (col("value") - low), lit(high - low)))
    counts_df = values_df.groupBy(
        *group_cols, least(bin_index, lit(bins - 1)).cast("int").alias("bin_no")
    ).count()
    groups_df = counts_df.groupBy(*group_cols).agg(
        map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts")
    )
    bin_no = col("bin_no")
    return groups_df.withColumn("bin_no", _explode_range(bins)).select(
        *group_cols,
        bin_no,
        (low + bin_no * (high - low) / bins).alias("bin_start"),
        (low + (bin_no + 1) * (high - low) / bins).alias("bin_end"),
        coalesce(try_element_at("counts", bin_no), lit(0)).alias("frequency"),
    )


def density_curves(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    points: int = CURVE_POINTS,
    bins: int = HISTOGRAM_BINS,
    approximate: bool = False,
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` on an evenly spaced grid from the global minimum to maximum.

    ``bandwidth`` follows Scott's rule, and ``curve_height`` is the density scaled to overlay a histogram with
    ``bins`` bins. Groups with a single distinct value are omitted. Kernels are evaluated once per distinct value
    or, if ``approximate``, once per narrow bucket of values, which bounds the cost regardless of cardinality.
    """
    values_df = _select_values(df, column, group_cols)
    value = col("value")
    bandwidth = col("bandwidth")
    point_no = col("point_no")
    stats_df = checkpointed(
        values_df.groupBy(*group_cols).agg(
            F.count("*").alias("group_size"),
            (stddev_samp(value) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    low, high = stats_df.agg(F.min("low"), F.max("high")).first()
    low, value_range = lit(low).cast("double"), lit(high).cast("double") - lit(low)
    stats_df = stats_df.filter((col("low") < col("high")) & (bandwidth > 0)).drop(
        "low", "high"
    )

    curve_keys = [*group_cols, "group_size", "bandwidth"]
    bucket = (
        floor((value - low) / bandwidth * CELLS_PER_BANDWIDTH) if approximate else value
    )
    kernels_df = (
        join_summary(values_df, stats_df, group_cols)
        .groupBy(*curve_keys, bucket.alias("cell"))
        .agg(
            F.count("*").alias("frequency"),
            (avg(value) if approximate else F.min(value)).alias("value"),
        )
    )

    def to_grid_index(x: Column) -> Column:
        index = rint(try_divide(x - low, value_range) * (points - 1))
        return least(greatest(index, lit(0)), lit(points - 1)).cast("int")

    grid_value = low + point_no * value_range / (points - 1)
    radius = KERNEL_CUTOFF * bandwidth
    distance = (grid_value - value) / bandwidth
    grid_indices = sequence(
        to_grid_index(value - radius), to_grid_index(value + radius)
    )
    kernel_sums_df = (
        kernels_df.withColumn("point_no", explode(grid_indices))
        .groupBy(*curve_keys, "point_no")
        .agg(F.sum(col("frequency") * exp(-distance * distance / 2)).alias("mass"))
        .groupBy(*curve_keys)
        .agg(map_from_entries(collect_list(struct("point_no", "mass"))).alias("masses"))
    )
    kernel_sum = coalesce(try_element_at("masses", point_no), lit(0.0))
    density = kernel_sum / (col("group_size") * bandwidth * math.sqrt(2 * math.pi))
    return kernel_sums_df.withColumn("point_no", _explode_range(points)).select(
        *group_cols,
        point_no,
        grid_value.alias(column),
        bandwidth,
        density.alias("density"),
        (density * col("group_size") * value_range / bins).alias("curve_height"),
    )


def box_stats(
    df: DataFrame, column: str, group_cols: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Compute each group's size, quartiles, whiskers and number of ``outliers`` outside the Tukey fences.

    A whisker ends at the most extreme value within its fence, but never inside the box. If ``approximate``, the
    quartiles come from a sketch and no values are shuffled; the other statistics are exact given those quartiles.
    """
    values_df = _select_values(df, column, group_cols)
    value = col("value")
    if approximate:
        counts_df = values_df.withColumn("frequency", lit(1))
        quartiles_df = (
            coalesce_for_sketching(values_df)
            .groupBy(*group_cols)
            .agg(*approx_quantile_columns(value, QUARTILES))
        )
    else:
        value_counts = compute_sorted_value_counts(values_df, group_cols)
        counts_df = value_counts.rows
        quartiles_df = compute_group_quantiles(value_counts, QUARTILES)
    lower_fence, upper_fence = _fences()
    return (
        join_summary(counts_df, quartiles_df, group_cols)
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.sum("frequency").alias("group_size"),
            least(F.min(when(value >= lower_fence, value)), col("q1")).alias(
                "whisker_low"
            ),
            greatest(F.max(when(value <= upper_fence, value)), col("q3")).alias(
                "whisker_high"
            ),
            F.sum(
                when(value.between(lower_fence, upper_fence), 0).otherwise(
                    col("frequency")
                )
            ).alias("outliers"),
        )
    )


def outliers(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's Tukey fences, with the ``direction`` and the ``fence`` they exceed."""
    quartiles_df = compute_group_quantiles(
        compute_sorted_value_counts(_select_values(df, column, group_cols), group_cols),
        QUARTILES,
    )
    value = col(column)
    lower_fence, upper_fence = _fences()
    return (
        join_summary(df.filter(is_finite(value)), quartiles_df, group_cols)
        .filter(~value.between(lower_fence, upper_fence))
        .withColumn("direction", when(value < lower_fence, "low").otherwise("high"))
        .withColumn(
            "fence", when(value < lower_fence, lower_fence).otherwise(upper_fence)
        )
        .drop(*QUARTILES)
    )


def _select_values(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    valid_df = df.filter(is_finite(col(column)) & all_not_null(group_cols))
    return valid_df.select(*group_cols, col(column).cast("double").alias("value"))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _fences() -> tuple[Column, Column]:
    q1, q3 = col("q1"), col("q3")
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
