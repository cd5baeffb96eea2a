"""Rank candidate models by their cross-validation results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from gangway.functions.categories import lookup
from gangway.operators.metrics import is_evaluable
from gangway.passengers import LABEL

# Mean accuracies within this tolerance differ only by floating-point error and are treated as tied.
TIE_TOLERANCE = 1e-12


def fold_accuracies(
    predictions_df: DataFrame, group_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Compute ``accuracy`` per group and ``fold``, counting duplicate results for the same ``id_col`` once."""
    is_correct = (col(LABEL) == col("predicted")).alias("correct")
    deduped_df = (
        predictions_df.filter(is_evaluable())
        .select(*group_cols, "fold", id_col, is_correct)
        .distinct()
    )
    return deduped_df.groupBy(*group_cols, "fold").agg(
        (count_if("correct") / count("*")).alias("accuracy")
    )


def leaderboard(accuracies_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's accuracies in fold order, with their count, mean and population standard deviation."""
    ordered_scores = sort_array(collect_list(struct("fold", "accuracy")))["accuracy"]
    scores = col("cv_scores")
    num_folds = col("folds")
    mean = col("mean_cv")
    # Sum in fold order so that floating-point results do not depend on task completion order.
    sum_of_squares = aggregate(
        scores, lit(0.0), lambda acc, score: acc + (score - mean) * (score - mean)
    )
    return (
        accuracies_df.groupBy(*group_cols)
        .agg(count("*").cast("int").alias("folds"), ordered_scores.alias("cv_scores"))
        .withColumn(
            "mean_cv",
            aggregate(scores, lit(0.0), lambda acc, score: acc + score) / num_folds,
        )
        .withColumn("std_cv", sqrt(sum_of_squares / num_folds))
    )


def mark_best(
    leaderboard_df: DataFrame, group_cols: Sequence[str], model_order: Sequence[str]
) -> DataFrame:
    """Flag the model with the highest ``mean_cv`` in each group as ``is_best``, and add a ``candidates`` count.

    Ties are broken by the position of ``model_name`` in ``model_order``. Unlisted models come last, sorted by name.
    """
    window = Window.partitionBy(*group_cols)
    priority = lookup(
        col("model_name"),
        {name: index for index, name in enumerate(model_order)},
        len(model_order),
    )
    flagged_df = leaderboard_df.withColumn(
        "_leads", F.max("mean_cv").over(window) - col("mean_cv") <= TIE_TOLERANCE
    )
    rank = row_number().over(window.orderBy(desc("_leads"), priority, "model_name"))
    num_candidates = count("*").over(window).cast("int")
    return flagged_df.withColumns(
        {"is_best": rank == 1, "candidates": num_candidates}
    ).drop("_leads")
