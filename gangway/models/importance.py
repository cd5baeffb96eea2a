"""Impurity-based feature importances for tree models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
)

from gangway.functions.numbers import ratio_or_zero
from gangway.models.model import FOREST, Model
from gangway.models.store import node_table

TOP_FEATURES = 15


def compute_feature_importances(
    nodes_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the importance of each of the ``features`` for every model in a table of tree nodes.

    A split's gain is its node's impurity minus that of its two children, each weighted by sample count. A forest's
    gains are normalized per tree so that all trees count equally; boosted trees count in proportion to their gain.
    """
    tree_keys = ["model_name", "tree_no"]
    node_no = col("node_no")
    weighted_impurity = col("sample_count") * col("impurity")

    # Emit each node's weighted impurity twice: once for its own split and once for its parent's.
    contributions = array(
        struct(
            node_no.alias("split_no"),
            "feature",
            weighted_impurity.alias("own"),
            lit(0.0).alias("below"),
        ),
        struct(
            shiftright(node_no, 1).alias("split_no"),
            lit(None).cast("string").alias("feature"),
            lit(0.0).alias("own"),
            weighted_impurity.alias("below"),
        ),
    )
    gain = when(F.max("feature").isNotNull(), F.sum("own") - F.sum("below")).otherwise(
        0.0
    )
    splits_df = (
        nodes_df.repartition(*tree_keys)
        .select(*tree_keys, inline(contributions))
        .groupBy(*tree_keys, "split_no")
        .agg(F.max("feature").alias("feature"), gain.alias("gain"))
    )

    normalized_gain = ratio_or_zero(
        col("gain"), F.sum("gain").over(Window.partitionBy(*tree_keys))
    )
    gains_df = splits_df.withColumn(
        "gain",
        when(col("model_name") == FOREST, normalized_gain).otherwise(col("gain")),
    )
    importances = (
        ratio_or_zero(
            F.sum(when(col("feature") == feature, col("gain"))), F.sum("gain")
        )
        for feature in features
    )
    by_model_df = gains_df.groupBy("model_name").agg(
        array(*importances).alias("shares")
    )
    by_feature_df = by_model_df.select(
        "model_name", posexplode("shares").alias("index", "importance")
    )
    feature = lit(list(features))[col("index")].alias("feature")
    return by_feature_df.select(
        "model_name", feature, (col("index") + 1).alias("feature_no"), "importance"
    )


def top_features(importances_df: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return each model's ``top_n`` features by importance, ranked in ``place``. Ties are broken by feature order."""
    window = Window.partitionBy("model_name").orderBy(desc("importance"), "feature_no")
    return importances_df.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )


def model_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return a model's most important features, or an empty DataFrame if it has no trees."""
    return top_features(
        compute_feature_importances(node_table(spark, model), model.features)
    )
