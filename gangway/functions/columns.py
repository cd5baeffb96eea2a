"""Helpers for referencing columns."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate simplification and pushdown."""
    return reduce(and_, (named(name).isNotNull() for name in column_names), lit(True))
