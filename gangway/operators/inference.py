"""Schema inference for string columns, using all values rather than a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from gangway.functions.columns import named
from gangway.functions.csv_text import kind_of

VALUE_KINDS = ("missing", "integer", "decimal", "text")


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per string column with its value counts by kind and the narrowest type that fits all values.

    Missing values must already be null. A column with no non-null values is inferred as double.
    """
    kinds_df = df.select(
        *(kind_of(named(column)).alias(column) for column in df.columns)
    )
    column_stats = (
        struct(
            lit(position).alias("column_no"),
            lit(column).alias("column_name"),
            *(
                count_if(named(column) == kind).alias(f"{kind}_count")
                for kind in VALUE_KINDS
            ),
        )
        for position, column in enumerate(df.columns, start=1)
    )
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when((col("decimal_count") > 0) | (col("integer_count") == 0), "double")
        .otherwise("bigint")
    )
    stats_df = kinds_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
    count_cols = (f"{kind}_count" for kind in VALUE_KINDS)
    return stats_df.select(
        "column_no", "column_name", inferred_type.alias("inferred_type"), *count_cols
    )
