"""Train and cross-validate candidate models on a shared training set."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from gangway.models.candidates import CANDIDATES, Candidate
from gangway.models.examples import (
    Examples,
    FittedModel,
    bin_thresholds,
    row_examples,
    weight_outside,
)
from gangway.models.model import Classifier, Model, predicted_class
from gangway.operators.features import (
    feature_names,
    prepare_model_input,
    filter_valid_rows,
)
from gangway.operators.imputation import FillValues
from gangway.operators.keys import keyed_table
from gangway.operators.leaderboard import leaderboard, mark_best
from gangway.operators.scaling import Scaler
from gangway.operators.splitting import NUM_FOLDS, fold_sizes, assign_stratified_folds
from gangway.passengers import KEY, LABEL
from gangway.runtime import run_concurrently, create_small_dataframe
from gangway.storage import scratch_table

logger = logging.getLogger(__name__)

FOLD_SCORE_SCHEMA = "model_name string, fold int, fit_rows bigint, held_out_rows bigint, held_out_survivors bigint, accuracy double"


@contextmanager
def training_rows(passengers: DataFrame, fills: FillValues) -> Iterator[DataFrame]:
    """Yield the key, label and features of valid rows, materialized because training scans them repeatedly.

    If the key column is missing or contains nulls, surrogate keys are generated for all rows.
    """
    valid_df = filter_valid_rows(prepare_model_input(passengers, fills))
    columns = [LABEL, *feature_names(valid_df)]
    has_key = KEY in valid_df.columns and passengers.filter(col(KEY).isNull()).isEmpty()
    with (
        scratch_table(valid_df.select(KEY, *columns))
        if has_key
        else keyed_table(valid_df.select(*columns), KEY)
    ) as df:
        yield df


@dataclass(frozen=True)
class Comparison:
    """Cross-validation results: per-fold accuracy, the leaderboard with ``is_best``, and the best model if refitted."""

    fold_scores: DataFrame
    leaderboard: DataFrame
    best_model: Model | None


class Trainer:
    """Fits candidate models on the output of :func:`training_rows`.

    The scaler, fold assignment and bin thresholds are computed from the full dataset and shared by all fits.
    """

    def __init__(
        self, rows: DataFrame, fills: FillValues, folds: int | None = None
    ) -> None:
        # Compute the label mean together with the feature statistics to avoid an extra scan.
        stats = Scaler.fit(rows, [*feature_names(rows), LABEL])
        self.scaler = Scaler(
            stats.features[:-1], stats.centers[:-1], stats.spreads[:-1], stats.row_count
        )
        self.has_both_labels = 0 < (stats.centers[-1] or 0) < 1
        self._spark = rows.sparkSession
        self._fills = fills
        self._folds = folds
        sizes = fold_sizes(stats.row_count, folds) if folds else None
        self._rows = row_examples(
            assign_stratified_folds(rows, folds=folds) if folds else rows,
            self.scaler,
            sizes,
        )
        self._binned: dict[int, Examples] = {}
        self._binning_lock = Lock()

    def fit(self, candidate: Candidate) -> Model:
        """Fit a candidate on the full dataset."""
        return self._model(candidate, self.examples(candidate))

    def compare(
        self, candidates: Sequence[Candidate] = CANDIDATES, refit: bool = False
    ) -> Comparison:
        """Cross-validate the candidates, breaking ties by input order. If ``refit``, refit the best on all rows."""
        if not self._folds:
            raise ValueError(
                f"cross-validation needs a trainer with folds, such as folds={NUM_FOLDS}"
            )
        names = [candidate.name for candidate in candidates]
        scores, refit_fns = zip(
            *run_concurrently(
                self._spark, [partial(self._try, c, refit) for c in candidates]
            )
        )

        scores_df = create_small_dataframe(
            self._spark, [row for rows in scores for row in rows], FOLD_SCORE_SCHEMA
        )
        with_size_df = scores_df.withColumn(
            "train_rows", col("fit_rows") + col("held_out_rows")
        )
        # All candidates have the same train_rows, so they are ranked in a single group.
        leaderboard_df = mark_best(
            leaderboard(with_size_df, ["model_name", "train_rows"]),
            ["train_rows"],
            names,
        )
        best_model = (
            refit_fns[
                names.index(leaderboard_df.filter("is_best").first().model_name)
            ]()
            if refit
            else None
        )
        return Comparison(scores_df, leaderboard_df, best_model)

    def examples(self, candidate: Candidate) -> Examples:
        """Return all training examples with the binning and layout that the candidate requires."""
        if self.scaler.row_count < (min_rows := self._folds or 1):
            raise ValueError(
                f"training needs at least {min_rows} usable rows, but found {self.scaler.row_count}"
            )
        if not candidate.bins:
            return candidate.arrange(self._rows)
        with self._binning_lock:
            if candidate.bins not in self._binned:
                thresholds = bin_thresholds(
                    self._rows.rows, self.scaler.features, candidate.bins
                )
                self._binned[candidate.bins] = self._rows.binned(thresholds)
            return candidate.arrange(self._binned[candidate.bins])

    def _try(
        self, candidate: Candidate, refit: bool
    ) -> tuple[list[tuple], Callable[[], Model]]:
        """Return a candidate's per-fold scores and a callable that returns its model fitted on the full dataset.

        If the candidate supports it, all fits share the same scans. Otherwise, row-level fits run sequentially because
        each caches its own copy of the data, and only the best candidate is refitted. Fits on aggregated cells run
        concurrently, since each is a long sequence of short jobs that leaves the cluster mostly idle.
        """
        examples = self.examples(candidate)
        weights = [
            *map(weight_outside, range(self._folds)),
            *([col("weight")] if refit else []),
        ]
        if models := candidate.fit_together(examples, weights):
            scores = _score_folds(examples, models[: self._folds])
            return scores, partial(
                self._model, candidate, examples, *models[self._folds :]
            )
        cv_tasks = [
            partial(self._try_fold, candidate, examples, fold)
            for fold in range(self._folds)
        ]
        refit_fn = cache(partial(self._model, candidate, examples))
        tasks = [*cv_tasks, refit_fn] if refit and candidate.uses_cells else cv_tasks
        return (
            run_concurrently(
                self._spark, tasks, len(tasks) if candidate.uses_cells else 1
            )[: len(cv_tasks)],
            refit_fn,
        )

    def _try_fold(self, candidate: Candidate, examples: Examples, fold: int) -> tuple:
        train, validation = examples.split(fold)
        (totals,) = (
            validation.scored(candidate.fit(train))
            .agg(_outcome_counts("probability", "weight"))
            .first()
        )
        return _fold_score(candidate.name, examples, fold, *totals)

    def _model(
        self,
        candidate: Candidate,
        examples: Examples,
        fitted: FittedModel | None = None,
    ) -> Model:
        return Model(
            candidate.export(fitted or candidate.fit(examples), examples),
            self.scaler,
            self._fills,
        )


def _score_folds(examples: Examples, fold_models: Sequence[Classifier]) -> list[tuple]:
    """Evaluate each classifier on its held-out fold, using a single scan for all folds."""
    inputs = {name: col(name) for name in examples.features}
    probabilities = {
        f"probability_{fold}": model.probability(inputs)
        for fold, model in enumerate(fold_models)
    }
    agg_exprs = (
        _outcome_counts(name, f"weight_{fold}")
        for fold, name in enumerate(probabilities)
    )
    totals = examples.rows.withColumns(probabilities).agg(*agg_exprs).first()
    return [
        _fold_score(model.name, examples, fold, *totals[fold])
        for fold, model in enumerate(fold_models)
    ]


def _outcome_counts(probability_col: str, weight_col: str) -> Column:
    """Build an aggregate expression for the weighted counts of passengers, survivors and correct predictions."""
    label = col("label").cast("int")
    is_correct = (predicted_class(col(probability_col)) == label).cast("int")
    return array(
        F.sum(weight_col),
        F.sum(col(weight_col) * label),
        F.sum(col(weight_col) * is_correct),
    )


def _fold_score(
    name: str,
    examples: Examples,
    fold: int,
    num_rows: int,
    num_survivors: int,
    num_correct: int,
) -> tuple:
    logger.info("%s, fold %d: accuracy %.4f", name, fold, num_correct / num_rows)
    return (
        name,
        fold,
        examples.passengers - examples.fold_sizes[fold],
        num_rows,
        num_survivors,
        num_correct / num_rows,
    )
