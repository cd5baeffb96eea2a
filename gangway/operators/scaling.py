"""Standardising features to mean 0 and standard deviation 1."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each feature's mean and scale, in model order. Both are None if fitted on no rows."""

    features: tuple[str, ...]
    centers: tuple[float | None, ...]
    spreads: tuple[float | None, ...]
    row_count: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute the mean and population standard deviation in one scan. A constant feature gets a scale of 1."""
        means, scales = [], []
        for feature in features:
            value = col(feature).cast("double")
            # Compare min and max, since rounding errors can give a constant feature a tiny non-zero standard deviation.
            is_constant = F.min(value) == F.max(value)
            means.append(when(is_constant, F.min(value)).otherwise(avg(value)))
            scales.append(when(is_constant, 1.0).otherwise(stddev_pop(value)))
        means, scales, row_count = df.agg(
            array(*means), array(*scales), count("*")
        ).first()
        return cls(tuple(features), tuple(means), tuple(scales), row_count)

    def scaled(self) -> dict[str, Column]:
        """Return the scaling expression for each feature. Input columns are resolved by name, never by position."""
        return {
            feature: (col(feature).cast("double") - lit(mean)) / lit(scale)
            for feature, mean, scale in zip(self.features, self.centers, self.spreads)
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value."""
        return df.withColumns(self.scaled())
