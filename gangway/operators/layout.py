"""Schema utilities for selecting, renaming, casting and normalizing DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnan, lit, nullif, when
from pyspark.sql.types import NumericType

from gangway.functions.columns import named
from gangway.functions.numbers import finite

_FLOAT_TYPES = ("float", "double")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring any that are absent. Unlike Spark's built-in renaming, this is case-sensitive."""
    return df.toDF(*(mapping.get(column, column) for column in df.columns))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns, ignoring any that are absent. Unlike ``DataFrame.drop``, this is case-sensitive."""
    columns = set(columns)
    keep_cols = {
        f"_{index}": name
        for index, name in enumerate(df.columns)
        if name not in columns
    }
    return (
        df.toDF(*(f"_{index}" for index in range(len(df.columns))))
        .select(*keep_cols)
        .toDF(*keep_cols.values())
    )


def ensure_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Append each missing column as nulls of the given type."""
    null_cols = [
        lit(None).cast(data_type).alias(name)
        for name, data_type in types.items()
        if name not in df.columns
    ]
    return df.select("*", *null_cols)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order. Boolean columns are excluded."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark treats NaN as non-null and sorts it above every number."""
    float_cols = [name for name, data_type in df.dtypes if data_type in _FLOAT_TYPES]
    return df.withColumns(
        {name: when(~isnan(named(name)), named(name)) for name in float_cols}
    )


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN, infinities and empty strings with null."""
    float_exprs = {
        name: finite(named(name))
        for name, data_type in df.dtypes
        if data_type in _FLOAT_TYPES
    }
    string_exprs = {
        name: nullif(named(name), lit(""))
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    return df.withColumns(float_exprs | string_exprs)


def finite_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns as doubles, replacing NaN and infinities with null."""
    return df.select(
        *(finite(named(column).cast("double")).alias(column) for column in columns)
    )


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables that have the same columns, prepending ``source_col`` with each row's source table name."""
    result_df, *other_dfs = (
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    for other_df in other_dfs:
        result_df = result_df.unionByName(other_df)
    return result_df
