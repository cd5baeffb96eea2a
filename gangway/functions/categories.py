"""Categorical encoding with static lookup tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    format_string,
    lit,
    raise_error,
    try_element_at,
)


def lookup(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up ``value`` in ``mapping`` by exact match. Return ``default`` for null or unmapped values."""
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    code = try_element_at(map_col, value)
    return code if default is None else coalesce(code, lit(default))


def strict_lookup(value: Column, mapping: Mapping, field_name: str) -> Column:
    """Look up ``value`` in ``mapping``. A null or unmapped value fails the job and is reported in the error."""
    error_message = format_string(
        f"{field_name} must be one of {list(mapping)}, not: %s", value.cast("string")
    )
    return coalesce(lookup(value, mapping), raise_error(error_message))
