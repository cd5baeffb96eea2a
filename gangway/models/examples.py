"""Training examples, with the binning, aggregation and partitioning that each model type needs.

A tree can only distinguish rows that a candidate threshold separates. Once the thresholds are fixed, all rows
with the same label and the same bin for every feature can be aggregated into one weighted row, called a cell.
Training on cells gives the same tree as training on the original rows. The number of cells is bounded by the bins,
not the row count, so the hundreds of passes that boosting needs stay cheap on any dataset size. A random forest
bootstraps individual rows, so each tree weights a cell by the number of rows it sampled from that cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, when

from gangway.models.model import Classifier
from gangway.models.trees import NODE_SCHEMA, Trees
from gangway.operators.running import RangePartitionedTable
from gangway.operators.scaling import Scaler
from gangway.passengers import KEY, LABEL
from gangway.runtime import create_arrow_table
from gangway.storage import checkpointed

# Threshold position between two bins. At exactly 0.5, rounding errors would decide the bin of an unseen midpoint value.
_JUST_OVER_HALFWAY = 0.500001

# Number of Arrow batches that a task buffers at a time while computing value counts.
BATCHES_PER_COUNT = 16

Thresholds = Mapping[str, Sequence[float]]

# An MLlib model or a Classifier that expects features in the same representation as the examples (scaled or binned).
FittedModel = Transformer | Classifier


@dataclass(frozen=True)
class Examples:
    """Training rows with the ``features``, a ``label``, a ``key`` and a ``weight`` (the number of source rows).

    ``weight_<n>`` is the part of that weight in fold ``n``, and ``fold_sizes`` holds the total for each fold. The
    features contain scaled values, or 1-based bin numbers if ``thresholds`` is set.
    """

    rows: DataFrame
    features: Sequence[str]
    fold_sizes: Sequence[int]
    thresholds: Thresholds | None = None
    is_merged: bool = False

    @property
    def passengers(self) -> int:
        """The number of passengers that the examples represent."""
        return sum(self.fold_sizes)

    def split(self, fold: int) -> tuple[Examples, Examples]:
        """Return the training and validation examples for a fold, preserving partitioning and order."""

        def with_weight(weight: Column, row_count: int) -> Examples:
            df = self.rows.select(
                *self.features, "label", "key", weight.alias("weight")
            ).filter("weight > 0")
            return replace(
                self,
                rows=df.withColumn("weight_0", col("weight")),
                fold_sizes=[row_count],
            )

        fold_weight = col(f"weight_{fold}")
        fold_size = self.fold_sizes[fold]
        return with_weight(
            weight_outside(fold), self.passengers - fold_size
        ), with_weight(fold_weight, fold_size)

    def binned(self, thresholds: Thresholds) -> Examples:
        """Return the examples with scaled feature values replaced by bin numbers."""
        names = list(self.features)
        # Bucketizer includes the lower bound, whereas a tree routes a value equal to the threshold to the left.
        edges = [
            [
                -math.inf,
                *(math.nextafter(edge, math.inf) for edge in thresholds[name]),
                math.inf,
            ]
            for name in names
        ]
        bucketizer = Bucketizer(
            splitsArray=edges,
            inputCols=names,
            outputCols=[f"_{name}" for name in names],
        )
        # Bins are 1-based because MLlib only estimates the weight of zeros when searching for splits.
        bin_numbers = {name: (col(f"_{name}") + 1).cast("int") for name in names}
        binned_df = (
            bucketizer.transform(self.rows)
            .withColumns(bin_numbers)
            .select(*self.rows.columns)
        )
        return replace(self, rows=binned_df, thresholds=thresholds)

    def merged(self) -> Examples:
        """Aggregate examples with identical features and label into cells, summing weights and keeping the minimum key."""
        weight_sums = (
            F.sum(name).alias(name)
            for name in self.rows.columns
            if name.startswith("weight")
        )
        cells_df = self.rows.groupBy(*self.features, "label").agg(
            F.min("key").alias("key"), *weight_sums
        )
        return replace(self, rows=cells_df, is_merged=True)

    def in_cells(self, cells_per_task: int) -> Examples:
        """Aggregate into cells, with about ``cells_per_task`` per partition. Repeated calls share a single scan."""
        return self._cells.laid_out(
            math.ceil(self._cells.rows.count() / cells_per_task)
        )

    @cached_property
    def _cells(self) -> Examples:
        cells = self.merged()
        return replace(cells, rows=checkpointed(cells.rows))

    def laid_out(self, num_partitions: int) -> Examples:
        """Repartition the examples by key, sort each partition deterministically and checkpoint the result.

        MLlib generates random numbers per partition, so a seeded fit is reproducible only with a fixed layout.
        """
        sorted_df = self.rows.repartition(num_partitions, "key").sortWithinPartitions(
            *self.features, "label", "key"
        )
        return replace(self, rows=checkpointed(sorted_df))

    def vectors(self) -> DataFrame:
        """Return the examples as MLlib estimator input: a ``features`` vector, ``label`` and ``weight``."""
        vector = array_to_vector(array(*self.features))
        return self.rows.select(
            vector.alias("features"), col("label").cast("double"), "weight"
        )

    def upper_edge(self, feature: str, bin_no: int) -> float:
        """Return the inclusive upper bound of a bin as a scaled value."""
        return self.thresholds[feature][bin_no - 1]

    def scored(self, model: FittedModel) -> DataFrame:
        """Return the ``label``, ``weight`` and predicted survival ``probability`` of each example."""
        if isinstance(model, Classifier):
            df = self.rows
            probability = model.probability({name: col(name) for name in self.features})
        else:
            df = model.transform(self.vectors())
            probability = vector_to_array(col("probability"))[1]
        return df.select("label", "weight", probability.alias("probability"))

    def unbinned(self, classifier: Classifier) -> Classifier:
        """Convert a tree model's split thresholds from bin numbers to scaled values."""
        nodes = classifier.trees.nodes.to_pylist()
        for node in nodes:
            if node["feature"] is not None:
                node["threshold"] = self.upper_edge(
                    node["feature"], int(node["threshold"])
                )
        return replace(
            classifier,
            trees=Trees(
                create_arrow_table((node.values() for node in nodes), NODE_SCHEMA)
            ),
        )


def weight_outside(fold: int) -> Column:
    """Return an example's training weight when ``fold`` is held out."""
    return col("weight") - col(f"weight_{fold}")


def row_examples(
    df: DataFrame, scaler: Scaler, fold_sizes: Sequence[int] | None = None
) -> Examples:
    """Build one example per row that the scaler was fitted on. With ``fold_sizes``, ``df`` needs a ``fold`` column."""
    fold, fold_sizes = (
        (col("fold"), fold_sizes) if fold_sizes else (lit(0), [scaler.row_count])
    )
    weights = {
        f"weight_{fold_no}": (fold == fold_no).cast("int")
        for fold_no in range(len(fold_sizes))
    }
    columns = (
        scaler.scaled()
        | {"label": col(LABEL), "key": col(KEY), "weight": lit(1)}
        | weights
    )
    return Examples(
        df.select(*(value.alias(name) for name, value in columns.items())),
        scaler.features,
        fold_sizes,
    )


def bin_thresholds(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute thresholds that split each column into at most ``bins`` bins of roughly equal frequency.

    A column with at most ``bins`` distinct values gets one bin per value. Thresholds lie halfway between
    adjacent values and come from exact counts over all rows, so they are deterministic. A constant
    column has its value as the only threshold.
    """
    counts = RangePartitionedTable(_value_counts(df, columns), ["column"], ["value"])
    ranked_df = counts.running_totals({"rows": col("frequency"), "values": lit(1)})
    quantile_bin = floor(
        bins * (col("rows_before") + col("frequency") / 2) / col("rows_total")
    )
    bin_no = when(col("values_total") <= bins, col("values_before")).otherwise(
        quantile_bin
    )
    bin_bounds = (
        ranked_df.groupBy("column", bin_no)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .collect()
    )

    def compute_thresholds(column_index: int) -> list[float]:
        bounds = sorted(
            (row.low, row.high) for row in bin_bounds if row.column == column_index
        )
        midpoints = {
            lower + (upper - lower) * _JUST_OVER_HALFWAY
            for (_, lower), (upper, _) in pairwise(bounds)
        }
        return sorted(midpoints) or [bounds[0][1]]

    return {
        name: compute_thresholds(column_index)
        for column_index, name in enumerate(columns)
    }


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each ``value`` in each ``column``, identified by its index.

    Tasks pre-aggregate each column, so Spark sums partial counts instead of one row per passenger and column.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_COUNT)):
            for index, column in enumerate(pa.Table.from_batches(chunk).columns):
                values, counts = column.value_counts().flatten()
                yield pa.record_batch(
                    {
                        "column": pa.repeat(index, len(values)),
                        "value": values,
                        "part": counts,
                    }
                )

    numeric_df = df.select(*(col(column).cast("double") for column in columns))
    partial_counts_df = numeric_df.mapInArrow(
        count_values, "column bigint, value double, part bigint"
    )
    return partial_counts_df.groupBy("column", "value").agg(
        F.sum("part").alias("frequency")
    )
