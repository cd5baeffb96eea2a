"""Stratified train/test splits and cross-validation folds with exact sizes.

Both use a few boundary values per class, computed by :mod:`gangway.operators.selection`. Rows are assigned by
comparing them with these boundaries, so they are never sorted or shuffled and the result is independent of row order
and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, when, xxhash64

from gangway.functions.numbers import is_binary
from gangway.operators.selection import compute_column_ranges, find_values_at_ranks
from gangway.passengers import KEY, LABEL, LABEL_VALUES, SEED

TEST_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5


def stratified_split(
    df: DataFrame,
    key: str = KEY,
    label: str = LABEL,
    test_fraction: Fraction | float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Keep the rows labelled 0 or 1 and add a ``side`` column with the value 'train' or 'test'.

    Each row's unique ``key`` is hashed with ``seed``. The rows with the lowest hashes in each class go to the test
    set, up to that class's quota.
    """
    labelled = df.filter(is_binary(col(label)))
    key_hash = xxhash64(lit(seed), col(key))
    hashes_by_class = _pivot_by_class(labelled, label, key_hash)
    ranges = compute_column_ranges(hashes_by_class)
    quotas = allocate_holdout_counts(
        {name: value_range.size for name, value_range in ranges.items()}, test_fraction
    )
    boundary_ranks = [
        (name, rank)
        for name, quota in quotas.items()
        if quota
        for rank in (quota - 1, quota)
    ]
    boundaries = find_values_at_ranks(
        hashes_by_class,
        ranges,
        [(name, rank) for name, rank in boundary_ranks if rank < ranges[name].size],
    )

    is_test = lit(False)
    for name, quota in quotas.items():
        if quota:
            if boundaries[name, quota - 1] == boundaries.get((name, quota)):
                raise ValueError(
                    f"an exact split needs a unique key, but {key} repeats; see keys.keyed_table"
                )
            is_test |= (col(label) == int(name)) & (
                key_hash <= boundaries[name, quota - 1]
            )
    return labelled.withColumn("side", when(is_test, "test").otherwise("train"))


def allocate_holdout_counts(
    class_sizes: Mapping[str, int], test_fraction: Fraction | float
) -> dict[str, int]:
    """Allocate ``ceil(test_fraction * n)`` rows to classes by largest remainder, breaking ties by class order."""
    fraction = Fraction(str(test_fraction))
    if not 0 < fraction < 1:
        raise ValueError(
            f"the test share must lie between 0 and 1, not {test_fraction}"
        )
    total = sum(class_sizes.values())
    test_size = math.ceil(fraction * total)
    exact_quotas = {
        name: Fraction(test_size * size, total or 1)
        for name, size in class_sizes.items()
    }
    num_unallocated = test_size - sum(map(math.floor, exact_quotas.values()))
    classes_to_round_up = sorted(
        exact_quotas, key=lambda name: -(exact_quotas[name] % 1)
    )[:num_unallocated]
    return {
        name: math.floor(quota) + (name in classes_to_round_up)
        for name, quota in exact_quotas.items()
    }


def assign_stratified_folds(
    df: DataFrame, key: str = KEY, label: str = LABEL, folds: int = NUM_FOLDS
) -> DataFrame:
    """Keep the rows labelled 0 or 1 and add a zero-based ``fold`` column.

    Each class is split into contiguous blocks ordered by the unique integer ``key``. Block sizes match a round-robin
    assignment of one class after the other, starting with the class that has the smallest key. Fold sizes therefore
    differ by at most one, both within each class and overall.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    labelled = df.filter(is_binary(col(label)))
    non_null_key = coalesce(
        col(key).cast("bigint"), raise_error(f"folds need a {key} in every row")
    )
    keys_by_class = _pivot_by_class(labelled, label, non_null_key)
    ranges = {
        name: value_range
        for name, value_range in compute_column_ranges(keys_by_class).items()
        if value_range.size
    }

    block_starts, num_assigned = [], 0
    for name in sorted(ranges, key=lambda name: ranges[name].low):
        size = ranges[name].size
        block_sizes = fold_sizes(size, folds, num_assigned)
        block_starts += [
            (name, rank) for rank in accumulate(block_sizes[:-1]) if rank < size
        ]
        num_assigned += size

    boundaries = find_values_at_ranks(keys_by_class, ranges, block_starts)
    boundary_checks = (
        (col(label) == int(name)) & (col(key) >= boundaries[name, rank])
        for name, rank in block_starts
    )
    return labelled.withColumn(
        "fold", sum((check.cast("int") for check in boundary_checks), lit(0))
    )


def fold_sizes(num_rows: int, folds: int, num_assigned: int = 0) -> list[int]:
    """Return the row count per fold when ``num_rows`` rows are assigned round-robin after ``num_assigned`` others."""
    return [
        len(range((fold - num_assigned) % folds, num_rows, folds))
        for fold in range(folds)
    ]


def _pivot_by_class(df: DataFrame, label: str, value: Column) -> DataFrame:
    """Return columns '0' and '1', each holding ``value`` for rows of that class and null otherwise."""
    return df.select(
        *(
            when(col(label) == label_value, value).alias(str(label_value))
            for label_value in LABEL_VALUES
        )
    )
