"""Data profiling: table shape, missing values, summary statistics and label rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from gangway.functions.columns import all_not_null, named
from gangway.functions.numbers import is_binary
from gangway.operators.layout import finite_doubles, nan_to_null, union_tables
from gangway.operators.quantiles import (
    QUARTILES,
    approx_quantile_columns,
    compute_column_quantiles,
    coalesce_for_sketching,
)
from gangway.operators.running import RangePartitionedTable
from gangway.operators.selection import ValueRange
from gangway.passengers import LABEL
from gangway.runtime import run_concurrently, create_small_dataframe


def get_first_rows_by_key(rows: DataFrame, key: str, count: int = 5) -> DataFrame:
    """Return the rows with the smallest keys. Finding the keys first avoids most reads of the other columns."""
    last_key = rows.select(key).orderBy(key).limit(count).agg(F.max(key)).first()[0]
    return nan_to_null(rows.filter(col(key) <= lit(last_key)).orderBy(key).limit(count))


def summarize_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and non-null count, plus the table's dimensions."""
    column_summaries = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            F.count(named(name)).alias("non_null_count"),
            F.count("*").alias("row_count"),
            lit(len(rows.columns)).alias("column_count"),
        )
        for position, (name, data_type) in enumerate(rows.dtypes, start=1)
    )
    return (
        nan_to_null(rows)
        .agg(array(*column_summaries).alias("columns"))
        .select(inline("columns"))
    )


def rank_missing_counts(summary: DataFrame) -> DataFrame:
    """Rank the incomplete columns from :func:`summarize_columns` by null or NaN count, breaking ties by position."""
    # Ascending non-null count equals descending missing count. The collected list has at most one entry per column.
    ranking = sort_array(
        collect_list(struct("non_null_count", "column_no", "column_name", "row_count"))
    )
    incomplete = summary.filter(col("non_null_count") < col("row_count"))
    ranked = incomplete.agg(ranking.alias("ranking")).select(
        posexplode("ranking").alias("index", "info")
    )
    return ranked.select(
        "info.column_name",
        (col("info.row_count") - col("info.non_null_count")).alias("missing_count"),
        (col("index") + 1).alias("place"),
    )


def describe(
    rows: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    approximate: bool = False,
) -> DataFrame:
    """Compute count, mean, standard deviations, min, max and quantiles of finite values, one row per numeric column.

    With ``approximate`` quantiles, all statistics are computed in a single scan.
    """
    values = finite_doubles(rows, columns)
    if approximate:
        stats = (
            _column_stats_struct(
                column, *approx_quantile_columns(named(column), quantiles)
            )
            for column in columns
        )
        return (
            coalesce_for_sketching(values)
            .agg(array(*stats).alias("columns"))
            .select(inline("columns"))
        )
    stats_df = values.agg(
        array(*map(_column_stats_struct, columns)).alias("columns")
    ).select(inline("columns"))
    stats_rows = stats_df.collect()
    ranges = {
        row.column_name: ValueRange(row.value_count, row.min_value, row.max_value)
        for row in stats_rows
    }
    quantile_values = compute_column_quantiles(
        values, list(quantiles.values()), approximate, ranges
    )
    schema = ", ".join(
        [*map(" ".join, stats_df.dtypes), *(f"{name} double" for name in quantiles)]
    )
    return create_small_dataframe(
        rows.sparkSession,
        [(*row, *quantile_values[row.column_name]) for row in stats_rows],
        schema,
    )


def compare_profiles(
    tables: Mapping[str, DataFrame], columns: Sequence[str], baseline: str
) -> DataFrame:
    """Compare missing counts, means and medians of the same columns across tables, identified by ``side``.

    ``scaled_mean`` is the mean standardised by the ``baseline`` table's mean and population standard deviation,
    as if transformed by a scaler fitted on the baseline.
    """
    tasks = [
        partial(describe, table, columns, {"median": 0.5}) for table in tables.values()
    ]
    profiles = union_tables(
        dict(zip(tables, run_concurrently(tables[baseline].sparkSession, tasks))),
        "side",
    )

    def get_baseline(value: Column) -> Column:
        return F.max(when(col("side") == baseline, value)).over(
            Window.partitionBy("column_name")
        )

    scale = when(col("min_value") == col("max_value"), 1.0).otherwise(
        col("population_std")
    )
    return profiles.select(
        "side",
        "column_name",
        "row_count",
        (col("row_count") - col("value_count")).alias("missing_count"),
        "mean",
        "median",
        try_divide(col("mean") - get_baseline(col("mean")), get_baseline(scale)).alias(
            "scaled_mean"
        ),
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return each non-null value with its ``frequency``, the ``total`` of all frequencies and its rank (``place``).

    Ranks start at 1 and are ordered by descending frequency, then ascending value. The ranking is distributed, so it
    supports high-cardinality columns.
    """
    # Drop nulls by their count of 0, since filtering on a derived column would evaluate it twice.
    counts = (
        rows.groupBy(named(column))
        .agg(F.count(named(column)).alias("frequency"))
        .filter("frequency > 0")
    )
    weights = {"rows": col("frequency"), "values": lit(1)}
    ranked = RangePartitionedTable(
        counts, [], [desc("frequency"), named(column)]
    ).running_totals(weights)
    return ranked.select(
        named(column),
        "frequency",
        col("rows_total").alias("total"),
        (col("values_before") + 1).alias("place"),
    )


def compute_survival_rates(
    passengers: DataFrame, by: Sequence[str], with_share: bool = False
) -> DataFrame:
    """Compute passengers, survivors and survival rate per group, over rows with a 0/1 label and no null in ``by``.

    ``with_share`` adds each group's fraction of these rows. Map-side aggregation keeps skewed groups cheap.
    """
    valid_df = passengers.filter(is_binary(col(LABEL)) & all_not_null(by))
    counts = valid_df.groupBy(*by).agg(
        F.count("*").alias("passengers"), count_if(col(LABEL) == 1).alias("survivors")
    )
    rates = counts.withColumn("survival_rate", col("survivors") / col("passengers"))
    return (
        rates.withColumn(
            "share", col("passengers") / valid_df.agg(F.count("*")).scalar()
        )
        if with_share
        else rates
    )


def compute_survival_rates_by_attribute(
    passengers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute survival rates for each attribute separately in a single scan, casting attribute values to strings."""
    string_df = passengers.select(
        LABEL, *(col(attribute).cast("string") for attribute in attributes)
    )
    by = ["attribute", "attribute_value"]
    return compute_survival_rates(string_df.unpivot(LABEL, list(attributes), *by), by)


def _column_stats_struct(column: str, *further: Column) -> Column:
    value = named(column)
    return struct(
        lit(column).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        stddev_pop(value).alias("population_std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *further,
    )
