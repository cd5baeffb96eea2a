"""Area under the ROC curve (AUC), per group.

AUC is the fraction of positive-negative row pairs in which the positive row has the higher ``probability``
(concordant pairs), with ties counting as half. Pairs are never materialised: the positive count at each distinct
score is multiplied by the running total of negatives with a lower score.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    expr,
    percentile_approx,
    when,
)

from gangway.functions.numbers import finite, is_binary, round_fraction
from gangway.operators.quantiles import SKETCH_ACCURACY, coalesce_for_sketching
from gangway.operators.running import (
    RANGE_PARTITION_ID,
    add_range_partition_id,
    exclusive_running_sum,
)
from gangway.passengers import LABEL

# The approximate AUC has an error of at most 1 / SKETCH_POINTS + 2 / SKETCH_ACCURACY, which is 0.0009.
SKETCH_POINTS = 2_000


def roc_auc(
    predictions: DataFrame,
    by: Sequence[str],
    decimals: int = 4,
    also_count: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact, rounded ``roc_auc`` per group and count ``positives`` and ``negatives`` with a finite score.

    AUC is null unless both classes are present. ``also_count`` names extra conditions to count in the same pass.
    Rows are aggregated by score and then range-partitioned, so skewed groups or scores cannot overload one task.
    Pairs within a partition are counted locally, and pairs across partitions are derived from the partition totals.
    """
    score = finite(col("probability"))
    conditions = {
        "positives": score.isNotNull() & (col(LABEL) == 1),
        "negatives": score.isNotNull() & (col(LABEL) == 0),
        **(also_count or {}),
    }
    score_counts = predictions.groupBy(*by, score.alias("score")).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )

    # A concordant pair adds 2 to "points" and a tied pair adds 1. Use decimals, as pair counts can overflow a bigint.
    positives = col("positives").cast("decimal(19,0)")
    negatives = col("negatives")

    def merge_counts(
        partial_counts: DataFrame, group_keys: Sequence[str], order: str
    ) -> DataFrame:
        points = col("points") + 2 * positives * exclusive_running_sum(
            negatives, group_keys, [order]
        )
        totals = (F.sum(name).alias(name) for name in [*conditions, "points"])
        return (
            partial_counts.withColumn("points", points)
            .groupBy(*group_keys)
            .agg(*totals)
        )

    tie_counts = add_range_partition_id(score_counts, [*by, "score"]).withColumn(
        "points", positives * negatives
    )
    group_totals = merge_counts(
        merge_counts(tie_counts, [*by, RANGE_PARTITION_ID], "score"),
        by,
        RANGE_PARTITION_ID,
    )
    auc = round_fraction(col("points"), 2 * positives * negatives, decimals)
    return group_totals.select(*by, *conditions, auc.alias("roc_auc"))


def approximate_roc_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ``roc_auc`` per group to within 0.001 and count ``positives`` and ``negatives`` scored in [0, 1].

    Each class is summarised by evenly spaced quantiles of its scores. This takes one scan and shuffles only sketches.
    Unlike equal-width binning, it stays accurate however tightly the scores cluster.
    """
    label = when(is_binary(col(LABEL)), col(LABEL))
    score = when(
        label.isNotNull() & col("probability").between(0, 1), col("probability")
    )
    levels = expr(
        f"array({', '.join(f'{(step + 0.5) / SKETCH_POINTS}D' for step in range(SKETCH_POINTS))})"
    )
    class_quantiles = (
        coalesce_for_sketching(predictions)
        .groupBy(*by, label.alias("label"))
        .agg(
            count(score).alias("class_size"),
            percentile_approx(score, levels, SKETCH_ACCURACY).alias("quantiles"),
        )
    )

    # From here on a group has at most 2 * SKETCH_POINTS + 1 rows.
    is_positive = col("label") == 1
    is_negative = col("label") == 0
    score_counts = (
        class_quantiles.repartition(*by)
        .select(*by, "label", "class_size", explode_outer("quantiles").alias("score"))
        .groupBy(*by, "score")
        .agg(
            count_if(is_positive).alias("hits"),
            count(when(is_negative, col("score"))).alias("misses"),
            F.max(when(is_positive, col("class_size")).otherwise(0)).alias("positives"),
            F.max(when(is_negative, col("class_size")).otherwise(0)).alias("negatives"),
        )
    )
    concordant_pairs = col("hits") * (
        exclusive_running_sum("misses", by, ["score"]) + col("misses") / 2
    )
    positives = F.max("positives")
    negatives = F.max("negatives")
    auc = when((positives > 0) & (negatives > 0), F.sum("wins") / SKETCH_POINTS**2)
    return (
        score_counts.withColumn("wins", concordant_pairs)
        .groupBy(*by)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            auc.alias("roc_auc"),
        )
    )
