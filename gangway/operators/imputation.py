"""Median and mode imputation of missing values.

Computing fill values and applying them are separate steps, so values fitted on one dataset can be saved with a model
and reused on later batch or streaming data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, lit
from pyspark.sql.types import NumericType

from gangway.functions.columns import named
from gangway.functions.numbers import finite
from gangway.operators.layout import finite_doubles
from gangway.operators.quantiles import compute_column_quantiles

# Maps each column to its fill value, or to None if the column had no observed values.
FillValues = Mapping[str, float | str | None]


def medians(
    rows: DataFrame, columns: Sequence[str], approximate: bool = False
) -> FillValues:
    """Return the median of the finite values in each column."""
    quantiles = (
        compute_column_quantiles(finite_doubles(rows, columns), [0.5], approximate)
        if columns
        else {}
    )
    return {column: median for column, (median,) in quantiles.items()}


def modes(rows: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the most frequent non-null value in each column, breaking ties by the smallest value."""

    def compute_mode(column: str) -> float | str | None:
        counts_df = (
            rows.filter(named(column).isNotNull())
            .groupBy(named(column).alias("value"))
            .count()
        )
        top_row = counts_df.orderBy(desc("count"), "value").first()
        return top_row.value if top_row else None

    return {column: compute_mode(column) for column in columns}


def value_or_null(rows: DataFrame, column: str) -> Column:
    """Return the column with missing values normalized to null. NaN and infinities count as missing."""
    return (
        finite(named(column))
        if isinstance(rows.schema[column].dataType, NumericType)
        else named(column)
    )


def fill_missing(rows: DataFrame, fills: FillValues) -> DataFrame:
    """Impute missing values from ``fills``, ignoring columns that are not in the DataFrame."""
    columns = [column for column in fills if column in rows.columns]
    return rows.withColumns(
        {
            column: coalesce(value_or_null(rows, column), lit(fills[column]))
            for column in columns
        }
    )


def flag_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_was_missing`` indicator for each column to distinguish imputed from observed values."""
    return rows.withColumns(
        {
            f"{column}_was_missing": value_or_null(rows, column).isNull()
            for column in columns
        }
    )
