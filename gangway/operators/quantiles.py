"""Exact and approximate quantiles, over whole columns or per group.

The exact quantile ``p`` of ``n`` values is the value at zero-based position ``p * (n - 1)`` in sorted order,
with linear interpolation between adjacent values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    when,
)

from gangway.functions.columns import named
from gangway.operators.running import RangePartitionedTable
from gangway.operators.selection import (
    ValueRange,
    compute_column_ranges,
    find_values_at_ranks,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles use sketches with a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000
MAX_SKETCHES = 8_192


def compute_column_quantiles(
    df: DataFrame,
    probabilities: Sequence[float],
    approximate: bool = False,
    ranges: Mapping[str, ValueRange] | None = None,
) -> dict[str, list[float | None]]:
    """Compute quantiles for every column of finite doubles. A column with no values gets None for each quantile.

    Approximate quantiles take a single scan. Exact quantiles take a few; passing precomputed ``ranges`` saves one.
    """
    if approximate:
        sketches = (
            approx_quantile_array(named(column), probabilities) for column in df.columns
        )
        return dict(zip(df.columns, coalesce_for_sketching(df).agg(*sketches).first()))
    ranges = ranges or compute_column_ranges(df)
    positions = {
        column: [p * (value_range.size - 1) for p in probabilities]
        for column, value_range in ranges.items()
        if value_range.size
    }
    ranks = {
        (column, round_fn(pos))
        for column in positions
        for pos in positions[column]
        for round_fn in (math.floor, math.ceil)
    }
    values = find_values_at_ranks(df, ranges, ranks)

    def interpolate(column: str, position: float) -> float:
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        weight = position % 1
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    quantile_values = {
        column: [interpolate(column, pos) for pos in positions[column]]
        for column in positions
    }
    return {
        column: quantile_values.get(column, [None] * len(probabilities))
        for column in ranges
    }


def compute_sorted_value_counts(
    values: DataFrame, by: Sequence[str]
) -> RangePartitionedTable:
    """Compute the ``frequency`` of each distinct ``value`` per group, for later steps to read instead of raw rows."""
    return RangePartitionedTable(
        values.groupBy(*by, "value").agg(count("*").alias("frequency")), by, ["value"]
    )


def compute_group_quantiles(
    counts: RangePartitionedTable, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group from the output of :func:`compute_sorted_value_counts`.

    Returns one column per name in ``probabilities``. Supports any number of groups and of values per group.
    """
    ranked = counts.running_totals({"rows": col("frequency")})

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col("rows_before") <= rank, col("value")))

    def compute_quantile(p: float) -> Column:
        position = p * (col("rows_total") - 1)
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        weight = F.max(position % 1)
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return ranked.groupBy(*counts.by).agg(
        *(compute_quantile(p).alias(name) for name, p in probabilities.items())
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_SKETCHES`` partitions without a shuffle.

    Each partition produces one sketch per group, and a single task merges a group's sketches, so the partition count
    must stay bounded as the table grows.
    """
    return df.coalesce(MAX_SKETCHES)


def approx_quantile_array(value: Column, probabilities: Sequence[float]) -> Column:
    """Build an aggregate that returns an array of approximate quantiles, or of nulls if there are no values."""
    sketch = percentile_approx(
        value, [float(p) for p in probabilities], SKETCH_ACCURACY
    )
    return coalesce(sketch, array_repeat(lit(None), len(probabilities)))


def approx_quantile_columns(
    value: Column, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build one approximate quantile aggregate per name, all sharing a single sketch of bounded size."""
    sketch = approx_quantile_array(value, list(probabilities.values()))
    return [sketch[index].alias(name) for index, name in enumerate(probabilities)]
