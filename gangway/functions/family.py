"""Features derived from a passenger's family size."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when


def family_size(sibsp: Column, parch: Column) -> Column:
    """Count the passenger plus their relatives aboard. Return null if either count is null."""
    return sibsp.cast("bigint") + parch.cast("bigint") + 1


def is_alone(size: Column) -> Column:
    """Return 1 if the family size is 1, otherwise 0 (including when it is null)."""
    return when(size == 1, 1).otherwise(0)


def fare_per_person(fare: Column, size: Column) -> Column:
    """Divide the fare by the family size. Return null if the size is 0."""
    return try_divide(fare, size)
