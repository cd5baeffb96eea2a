"""Parse passenger manifests: CSV files stored as a table with one ``line_text`` per row.

Parsing is a projection, so it works on both batch and streaming DataFrames. Malformed lines are flagged with a
``reason`` and do not fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, inline, size, struct, when

from gangway.functions.csv_text import (
    is_fully_parsed,
    is_simple_record,
    parse_as,
    split_fields,
    missing_to_null,
    unquote,
)
from gangway.passengers import COLUMN_TYPES, CSV_HEADERS, KEY


def parse_manifest_passengers(lines_df: DataFrame) -> DataFrame:
    """Return one typed passenger row per valid line."""
    return select_valid_lines(parse_lines(lines_df)).select(*COLUMN_TYPES)


def find_malformed(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their rejection reasons. Trivially valid lines are skipped without parsing."""
    return malformed_lines(
        parse_lines(
            lines_df.filter(~is_simple_record(col("line_text"), COLUMN_TYPES.values()))
        )
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Add a string column per field, and a ``reason`` if the line's quoting or field count is invalid."""
    return _with_pushdown_barrier(
        _split_manifest_fields(lines_df),
        lines_df,
        {column: col(column) for column in [*COLUMN_TYPES, "reason"]},
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each field with its declared type, and a ``reason`` if the line is malformed or a numeric cast fails."""
    typed_df = _split_manifest_fields(lines_df).withColumns(
        {
            f"_{column}": parse_as(col(column), data_type)
            for column, data_type in COLUMN_TYPES.items()
        }
    )
    cast_errors = (
        when(
            col(column).isNotNull() & col(f"_{column}").isNull(),
            f"bad number in {column}",
        )
        for column, data_type in COLUMN_TYPES.items()
        if data_type != "string"
    )
    fields = {column: col(f"_{column}") for column in COLUMN_TYPES}
    return _with_pushdown_barrier(
        typed_df, lines_df, fields | {"reason": coalesce("reason", *cast_errors)}
    )


def select_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed_df.filter(col("reason").isNull()).drop("line_text", "reason")


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).drop(*COLUMN_TYPES)


def _split_manifest_fields(lines_df: DataFrame) -> DataFrame:
    line = col("line_text")
    fields = col("_fields")
    records_df = lines_df.filter(
        (line != "") & ~line.startswith(f"{CSV_HEADERS[KEY]},")
    )
    raw_values = {
        column: unquote(get(fields, index)) for index, column in enumerate(COLUMN_TYPES)
    }
    has_wrong_field_count = size(fields) != len(raw_values)
    reason = when(~is_fully_parsed(fields, line), "broken quoting").when(
        has_wrong_field_count, "wrong field count"
    )
    return (
        records_df.withColumn("_fields", split_fields(line))
        .withColumns(raw_values | {"reason": reason})
        .withColumns({column: missing_to_null(col(column)) for column in raw_values})
    )


def _with_pushdown_barrier(
    df: DataFrame, lines_df: DataFrame, exprs: dict[str, Column]
) -> DataFrame:
    """Select the columns of ``lines_df`` plus ``exprs``, using a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, which would split each line dozens
    of times. It does not push a filter below the generator that produces the filtered columns.
    """
    return df.select(
        *lines_df.columns,
        inline(array(struct(*(exprs[name].alias(name) for name in exprs)))),
    )
