"""Compare distributed ranks, quantiles and running totals with results from sorting in Python."""

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, least, lit

from gangway.operators.joins import join_summary
from gangway.operators.profiling import value_counts
from gangway.operators.quantiles import (
    QUARTILES,
    compute_column_quantiles,
    compute_group_quantiles,
    compute_sorted_value_counts,
)
from gangway.operators.running import RANGE_PARTITION_ID, RangePartitionedTable
from gangway.operators.selection import compute_column_ranges, find_values_at_ranks
from gangway.runtime import create_small_dataframe
from tests.support import (
    assert_near_quantile,
    assert_same_rows,
    is_close,
    physical_plan,
    collect_sorted_tuples,
)

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def assert_finds_ranks(spark, values, data_type):
    df = create_small_dataframe(
        spark, [(value,) for value in [*values, None]], f"x {data_type}"
    )
    ranks = {0, len(values) // 3, len(values) // 2, len(values) - 1}
    actual = find_values_at_ranks(
        df, compute_column_ranges(df), [("x", rank) for rank in ranks]
    )
    assert actual == {("x", rank): sorted(values)[rank] for rank in ranks}


@few_examples
@given(
    values=st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=20
    )
)
@example(values=[-1.7e308, -5e-324, 0.0, 5e-324, 1.7e308])
@example(
    values=[
        -1.0,
        math.nextafter(-1.0, 0),
        math.nextafter(1.0, 0),
        1.0,
        math.nextafter(1.0, 2),
    ]
)
def test_finds_double_values_at_ranks(spark, values):
    assert_finds_ranks(spark, values, "double")


@few_examples
@given(values=st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=20))
@example(values=[-(2**63), 2**63 - 3, 2**63 - 2, 2**63 - 1])
def test_finds_integer_values_at_ranks(spark, values):
    assert_finds_ranks(spark, values, "bigint")


def test_out_of_range_rank_raises(spark):
    df = spark.range(3)
    with pytest.raises(IndexError):
        find_values_at_ranks(df, compute_column_ranges(df), [("id", 3)])


def test_column_quantiles_handle_long_tails_ties_and_all_null_columns(spark):
    rng = random.Random(2)
    data = [
        (rng.paretovariate(0.3), rng.choice([7.25, rng.random()]), None)
        for _ in range(20_002)
    ]
    df = create_small_dataframe(
        spark, data, "tail double, `with.ties` double, void double"
    )
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    exact = compute_column_quantiles(df, probabilities)
    for index, column in enumerate(["tail", "with.ties"]):
        assert is_close(
            exact[column],
            np.quantile([row[index] for row in data], probabilities).tolist(),
        )
    assert exact["void"] == [None] * 5

    estimates = compute_column_quantiles(df, probabilities, approximate=True)
    assert estimates != exact
    for index, column in enumerate(["tail", "with.ties"]):
        assert estimates[column] == sorted(estimates[column])
        for estimate, p in zip(estimates[column], probabilities):
            assert_near_quantile(estimate, [row[index] for row in data], p)


def test_group_quantiles_handle_skewed_groups(spark, many_slices):
    rng = random.Random(3)
    data = [
        (rng.choice([0, rng.randrange(500)]), round(rng.gauss(0, 9), 1))
        for _ in range(3000)
    ]
    counts = compute_sorted_value_counts(
        create_small_dataframe(spark, data, "g int, value double"), ["g"]
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(compute_group_quantiles(counts, QUARTILES))
    }
    assert actual.keys() == {group for group, _ in data}
    for group, quartiles in actual.items():
        values = [value for g, value in data if g == group]
        assert is_close(quartiles, np.quantile(values, [0.25, 0.5, 0.75]).tolist())


def test_running_totals_distribute_single_group_across_partitions(spark, many_slices):
    partitioned = RangePartitionedTable(
        spark.range(4000).withColumn("g", lit("all")), ["g"], [desc("id")]
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                partitioned.rows.groupBy(RANGE_PARTITION_ID).count()
            )
        )
        < 1000
    )
    rows = partitioned.running_totals({"ids": col("id")}).orderBy(desc("id")).collect()
    assert [row.ids_before for row in rows] == list(
        accumulate(range(3999, 0, -1), initial=0)
    )
    assert {row.ids_total for row in rows} == {sum(range(4000))}


def test_value_counts_ranks_high_cardinality_column(spark, many_slices):
    rng = random.Random(4)
    values = [str(int(rng.paretovariate(0.2))) for _ in range(3000)]
    counts_df = value_counts(
        create_small_dataframe(
            spark, [(value,) for value in [*values, None]], "v string"
        ),
        "v",
    )
    ranking = sorted(Counter(values).items(), key=lambda item: (-item[1], item[0]))
    assert set(collect_sorted_tuples(counts_df)) == {
        (value, count, 3000, rank) for rank, (value, count) in enumerate(ranking, 1)
    }


def test_join_summary_broadcasts_only_within_size_limit(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(1000).withColumn("g", least(col("id"), lit(20)))
    summary_df = df.filter("g > 0").groupBy("g").count()
    broadcast_df = join_summary(df, summary_df, ["g"])
    salted_df = join_summary(df, summary_df, ["g"], max_broadcast_bytes=10)
    assert "BroadcastHashJoin" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(salted_df)
    assert broadcast_df.count() == 999
    assert_same_rows(salted_df, broadcast_df)
