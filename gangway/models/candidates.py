"""The three candidate classifiers and their hyperparameters. Small datasets are fitted with MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import Column
from pyspark.sql.functions import col

from gangway.models.bagging import grow_forest
from gangway.models.boosting import MAX_DEPTH, fit_boosted_trees
from gangway.models.examples import Examples, FittedModel
from gangway.models.mllib import export_trees
from gangway.models.model import BOOSTING, FOREST, LOGISTIC, Classifier
from gangway.models.newton import solve_logistic
from gangway.passengers import SEED

# Default number of bins per feature for tree models. A tree can split only at bin boundaries.
TREE_BINS = 64

# Datasets with more rows than this count as large. This selects the training implementation, not the hyperparameters.
MAX_SHORT_LIST = 40_000


class Candidate(Protocol):
    """Interface for training a candidate classifier.

    A candidate with ``bins`` trains on binned features. One that ``uses_cells`` always aggregates identical rows into
    weighted cells, so its fits need little memory and can run concurrently.
    """

    name: ClassVar[str]
    uses_cells: ClassVar[bool]
    bins: int | None

    def arrange(self, examples: Examples) -> Examples:
        """Prepare the data layout once, for reuse across fits on the examples or their folds."""

    def fit(self, examples: Examples) -> FittedModel:
        """Fit a classification model to the examples."""

    def fit_together(
        self, examples: Examples, weights: Sequence[Column]
    ) -> list[Classifier] | None:
        """Fit one model per weight column in shared passes, or return None if they should be fitted separately."""

    def export(self, model: FittedModel, examples: Examples) -> Classifier:
        """Convert a fitted model to a ``Classifier`` that operates on scaled features."""


@dataclass(frozen=True)
class Forest:
    """A random forest on bootstrap samples, trying the square root of the number of features at each split.

    Every tree samples individual rows, regardless of the dataset size or the number of duplicates. Each feature is
    discretized into at most ``bins`` bins; more bins give finer thresholds but slower training.

    MLlib stores a sample count per row and tree, so it is used only for small datasets. Large ones are aggregated into
    cells, from which :mod:`gangway.models.bagging` draws samples with the same distribution.
    """

    trees: int = 200
    depth: int = 6
    seed: int = SEED
    bins: int = TREE_BINS

    name: ClassVar[str] = FOREST
    uses_cells: ClassVar[bool] = False
    # Every task emits a histogram for each active node of each tree, so small tasks would mostly shuffle histograms.
    rows_per_task: ClassVar[int] = 40_000

    def arrange(self, examples: Examples) -> Examples:
        return (
            examples.in_cells(self.rows_per_task)
            if _is_large_dataset(examples)
            else examples.laid_out(1)
        )

    def fit(self, examples: Examples) -> FittedModel:
        # MLlib's built-in "sqrt" strategy rounds up.
        features_per_split = math.isqrt(len(examples.features))
        if examples.is_merged:
            trees = grow_forest(
                examples, self.trees, self.depth, features_per_split, self.seed
            )
            return Classifier(self.name, trees=trees)
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=str(features_per_split),
            impurity="gini",
            bootstrap=True,
            cacheNodeIds=True,
            maxBins=self.bins,
            seed=self.seed,
        )
        # Declare both classes so the model outputs two probabilities even if the training data contains only one class.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return estimator.fit(examples.vectors().withMetadata("label", label_metadata))

    def fit_together(
        self, examples: Examples, weights: Sequence[Column]
    ) -> list[Classifier] | None:
        return None

    def export(self, model: FittedModel, examples: Examples) -> Classifier:
        if isinstance(model, Classifier):
            return examples.unbinned(model)

        def read_node(_: int, class_counts: list[float]) -> tuple[float, int, float]:
            positive_rate = class_counts[1] / sum(class_counts)
            return (
                positive_rate,
                round(sum(class_counts)),
                2 * positive_rate * (1 - positive_rate),
            )

        return Classifier(self.name, trees=export_trees(model, examples, read_node))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss, on features discretized into at most ``bins`` bins each."""

    stages: int = 200
    depth: int = 4
    learning_rate: float = 0.1
    seed: int = SEED
    bins: int = TREE_BINS

    name: ClassVar[str] = BOOSTING
    uses_cells: ClassVar[bool] = True
    # Each level of each tree is one cheap pass, so tasks must be large to amortize the scheduling overhead.
    rows_per_task: ClassVar[int] = 50_000

    def arrange(self, examples: Examples) -> Examples:
        return examples.in_cells(self.rows_per_task)

    def fit(self, examples: Examples) -> FittedModel:
        if classifiers := self.fit_together(examples, [col("weight")]):
            return classifiers[0]
        estimator = GBTClassifier(
            maxIter=self.stages,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            lossType="logistic",
            maxBins=self.bins,
            seed=self.seed,
            weightCol="weight",
        )
        return estimator.fit(examples.vectors())

    def fit_together(
        self, examples: Examples, weights: Sequence[Column]
    ) -> list[Classifier] | None:
        if not (
            _is_large_dataset(examples)
            and examples.is_merged
            and self.depth <= MAX_DEPTH
        ):
            return None
        ensembles = fit_boosted_trees(
            examples, weights, self.stages, self.depth, self.learning_rate
        )
        return [
            Classifier(self.name, learning_rate=self.learning_rate, trees=trees)
            for trees in ensembles
        ]

    def export(self, model: FittedModel, examples: Examples) -> Classifier:
        if isinstance(model, Classifier):
            return examples.unbinned(model)
        # MLlib's trees sum to half the log-odds, and the first tree is not scaled by the learning rate.
        scale_factors = [
            2 * weight / self.learning_rate for weight in model.treeWeights
        ]

        def read_node(tree_id: int, moments: list[float]) -> tuple[float, int, float]:
            count, total, sum_squares = moments
            mean = total / count
            return (
                scale_factors[tree_id] * mean,
                round(count),
                max(sum_squares / count - mean * mean, 0.0),
            )

        return Classifier(
            self.name,
            learning_rate=self.learning_rate,
            trees=export_trees(model, examples, read_node),
        )


@dataclass(frozen=True)
class Logistic:
    """L2 logistic regression: minimizes the summed log loss plus ``penalty`` times half the squared coefficients."""

    max_iterations: int = 1_000
    penalty: float = 1.0
    tolerance: float = 1e-10

    name: ClassVar[str] = LOGISTIC
    uses_cells: ClassVar[bool] = False
    bins: ClassVar[None] = None

    def arrange(self, examples: Examples) -> Examples:
        return examples

    def fit(self, examples: Examples) -> FittedModel:
        estimator = LogisticRegression(
            maxIter=self.max_iterations,
            # MLlib adds the penalty to the mean loss, not the summed loss.
            regParam=self.penalty / examples.passengers,
            standardization=False,
            tol=self.tolerance,
            family="binomial",
            weightCol="weight",
        )
        return estimator.fit(examples.vectors())

    def fit_together(
        self, examples: Examples, weights: Sequence[Column]
    ) -> list[Classifier] | None:
        if not _is_large_dataset(examples):
            return None
        solutions = solve_logistic(
            examples, weights, self.penalty, self.max_iterations, self.tolerance
        )
        return [
            Classifier(self.name, intercept, coefficients=coefficients)
            for intercept, *coefficients in solutions
        ]

    def export(self, model: FittedModel, examples: Examples) -> Classifier:
        if isinstance(model, Classifier):
            return model
        return Classifier(
            self.name,
            model.intercept,
            coefficients=model.coefficients.toArray().tolist(),
        )


def _is_large_dataset(examples: Examples) -> bool:
    return examples.passengers > MAX_SHORT_LIST


CANDIDATES = (Forest(), Boosting(), Logistic())
