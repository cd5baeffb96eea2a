"""Exact order statistics of whole columns, computed without sorting or shuffling the rows.

Spark's exact ``percentile`` collects every distinct value in one task. Here each pass builds a histogram with a fixed
number of bins and keeps only the bin containing the target rank, until that bin holds one distinct value. A pass is
one scan with map-side aggregation and narrows the range about 4,000-fold, so even trillions of distinct values need
only a few passes. Duplicate values add no cost, and all columns and ranks share the same passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    floor,
    lit,
    posexplode,
    struct,
    when,
)

from gangway.functions.columns import named

BIN_BITS = 12
BINS = 2**BIN_BITS

Number = int | float


class ValueRange(NamedTuple):
    """The count, minimum and maximum of the values in a closed range."""

    size: int
    low: Number | None
    high: Number | None


class _RankSearch(NamedTuple):
    """Search state for one rank: the target is at ``offset`` among the sorted values of ``column`` within ``span``."""

    column: str
    span: ValueRange
    offset: int


def compute_column_ranges(df: DataFrame) -> dict[str, ValueRange]:
    """Compute the count, minimum and maximum of the non-null values in every column."""
    stats_df = df.agg(
        *(
            struct(count(value), F.min(value), F.max(value))
            for value in map(named, df.columns)
        )
    )
    return {
        column: ValueRange(*stats)
        for column, stats in zip(df.columns, stats_df.first())
    }


def find_values_at_ranks(
    df: DataFrame, ranges: Mapping[str, ValueRange], ranks: Iterable[tuple[str, int]]
) -> dict[tuple[str, int], Number]:
    """For each ``(column, rank)``, return the value at that zero-based rank among the column's sorted non-null values.

    The columns must be all bigints or all finite doubles, and ``df`` must return the same rows on every pass.
    """
    searches = {
        (column, rank): _RankSearch(column, ranges[column], rank)
        for column, rank in ranks
    }
    for column, value_range, rank in searches.values():
        if not 0 <= rank < value_range.size:
            raise IndexError(
                f"{column} has {value_range.size} values, so none has rank {rank}"
            )

    def is_unresolved(search: _RankSearch) -> bool:
        return search.span.low < search.span.high

    while pending := {
        target: search for target, search in searches.items() if is_unresolved(search)
    }:
        histograms = _compute_histograms(
            df,
            sorted(
                {(column, value_range) for column, value_range, _ in pending.values()}
            ),
        )
        for target, search in pending.items():
            searches[target] = _narrow_search(
                search, histograms[search.column, search.span]
            )
    return {target: search.span.low for target, search in searches.items()}


def _compute_histograms(
    df: DataFrame, ranges: Sequence[tuple[str, ValueRange]]
) -> dict[tuple[str, ValueRange], list[ValueRange]]:
    """Return the non-empty bins of every range in ascending order, up to about ``BINS`` per range."""
    range_filters = [
        named(column).between(value_range.low, value_range.high)
        for column, value_range in ranges
    ]
    in_range_values = array(
        *(
            when(in_range, named(column))
            for in_range, (column, _) in zip(range_filters, ranges)
        )
    )
    bins = (
        df.filter(reduce(or_, range_filters))
        .select(posexplode(in_range_values).alias("range_no", "value"))
        .filter(col("value").isNotNull())
        .groupBy("range_no", _bin_index([value_range for _, value_range in ranges]))
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    histograms = defaultdict(list)
    for range_index, low, high, size in sorted(
        bins.select("range_no", "low", "high", "size").collect()
    ):
        histograms[ranges[range_index]].append(ValueRange(size, low, high))
    return histograms


def _bin_index(ranges: Sequence[ValueRange]) -> Column:
    """Return a bin index that is non-decreasing in ``value`` and differs between the min and max of its range."""
    value = col("value")
    range_index = col("range_no")
    if isinstance(ranges[0].low, int):
        shifts = [
            max((value_range.high - value_range.low).bit_length() - BIN_BITS, 0)
            for value_range in ranges
        ]
        return call_function("shiftright", value, lit(shifts)[range_index])
    # Bins are at least one ULP wide (the gap between adjacent doubles), so bin indices fit in a bigint.
    widths = [
        max(high / BINS - low / BINS, math.ulp(min(abs(low), abs(high))))
        for _, low, high in ranges
    ]
    return floor(value / lit(widths)[range_index])


def _narrow_search(search: _RankSearch, histogram: Sequence[ValueRange]) -> _RankSearch:
    offset = search.offset
    for bin_range in histogram:
        if offset < bin_range.size:
            return _RankSearch(search.column, bin_range, offset)
        offset -= bin_range.size
    raise RuntimeError(f"the values of {search.column} changed between two passes")
