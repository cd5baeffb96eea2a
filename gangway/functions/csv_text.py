"""Strict parsing of single-line CSV records.

Spark's CSV reader silently repairs stray and unclosed quotes. These expressions detect them instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

# Field values treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "None")

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'

_INTEGER = r"\A-?[0-9]++\z"
_SHORT_INTEGER = r"\A-?[0-9]{1,18}\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_NUMBER_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DECIMAL}

# Fields guaranteed to be valid: any string, and numbers that are empty or too short to overflow.
_SIMPLE_FIELD_PATTERNS = {
    "string": _FIELD,
    "int": "[0-9]{0,9}",
    "bigint": "[0-9]{0,18}",
    "double": r"(?:[0-9]++(?:\.[0-9]++)?)?",
}


def is_simple_record(line: Column, types: Iterable[str]) -> Column:
    """Run a fast-path check against the field types. Accepts most valid lines and rejects all malformed ones."""
    return line.rlike(
        r"\A"
        + ",".join(f"(?:{_SIMPLE_FIELD_PATTERNS[data_type]})" for data_type in types)
        + r"\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first field with malformed quoting."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1)


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether :func:`split_fields` consumed the entire line, meaning its quoting is valid."""
    return array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its inner quotes."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def missing_to_null(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_as(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``. Numbers that overflow or are not in plain decimal notation become null."""
    if data_type == "string":
        return text
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def kind_of(text: Column) -> Column:
    """Infer a field's type: 'missing', 'integer' (guaranteed to fit a bigint), 'decimal' or 'text'."""
    return (
        when(text.isNull(), "missing")
        .when(text.rlike(_SHORT_INTEGER), "integer")
        .when(text.rlike(_DECIMAL), "decimal")
        .otherwise("text")
    )
