"""Save and load models as three Parquet tables, which other tools can also read and write.

``saved_scaler``
    One row per ``feature``, with its ``feature_no``, ``center`` and ``spread``.
``saved_models``
    One row per ``model_name``, with its ``intercept``, ``learning_rate`` and ``coefficients``.
``saved_tree_nodes``
    One row per ``model_name``, ``tree_no`` and ``node_no``, as described in :class:`gangway.models.trees.Trees`.

The tables may hold several models that share a scaler. A training run saves only the best model, along with a commit
marker that records the model's name and fill values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gangway.models.model import FOREST, LOGISTIC, MODEL_NAMES, Classifier, Model
from gangway.models.trees import NODE_SCHEMA, Trees
from gangway.operators.scaling import Scaler
from gangway.runtime import run_concurrently, collect_as_arrow, create_small_dataframe
from gangway.sources.receipts import read_commit_marker, receipted
from gangway.sources.tables import DECLARED_SCHEMAS, read_table, store_table, table_path

SCALER_SCHEMA = (
    "feature string, feature_no bigint, row_count bigint, center double, spread double"
)


def scaler_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    """Convert a scaler to ``saved_scaler`` rows, including the ``row_count`` that it was fitted on."""
    feature_stats = enumerate(
        zip(scaler.features, scaler.centers, scaler.spreads), start=1
    )
    rows = [
        (feature, feature_no, scaler.row_count, center, spread)
        for feature_no, (feature, center, spread) in feature_stats
    ]
    return create_small_dataframe(spark, rows, SCALER_SCHEMA)


def node_table(spark: SparkSession, model: Model) -> DataFrame:
    """Convert a model's trees to ``saved_tree_nodes`` rows. The result is empty if the model has no trees."""
    trees = model.classifier.trees
    nodes_df = (
        spark.createDataFrame(trees.nodes)
        if trees
        else create_small_dataframe(spark, [], NODE_SCHEMA)
    )
    return nodes_df.select(lit(model.name).alias("model_name"), "*")


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model to ``folder``, overwriting any existing model."""
    classifier = model.classifier
    model_rows = [
        (
            classifier.name,
            classifier.intercept,
            classifier.learning_rate,
            list(classifier.coefficients),
        )
    ]
    tables = {
        "saved_scaler": scaler_table(spark, model.scaler),
        "saved_models": create_small_dataframe(
            spark, model_rows, DECLARED_SCHEMAS["saved_models"]
        ),
        "saved_tree_nodes": node_table(spark, model),
    }
    with receipted(
        spark,
        folder,
        [f"{name}.parquet" for name in tables],
        name=model.name,
        fills=dict(model.fills),
    ):
        run_concurrently(
            spark,
            [
                partial(store_table, df, table_path(folder, name))
                for name, df in tables.items()
            ],
        )


def has_model(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` holds a complete model from :func:`save_model`, with no part missing or from another run."""
    return read_commit_marker(spark, folder) is not None


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a model written by :func:`save_model`, using only the contents of ``folder``."""
    commit_marker = read_commit_marker(spark, folder)
    if commit_marker is None:
        raise FileNotFoundError(f"{folder} holds no complete model")
    return replace(
        read_model(spark, folder, commit_marker["name"]), fills=commit_marker["fills"]
    )


def read_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Read the scaler from the ``saved_scaler`` table in ``folder``."""
    scaler_df = spark.read.schema(SCALER_SCHEMA).parquet(
        table_path(folder, "saved_scaler")
    )
    columns = (
        collect_as_arrow(scaler_df, "saved_scaler").sort_by("feature_no").to_pydict()
    )
    return Scaler(
        *(tuple(columns[name]) for name in ("feature", "center", "spread")),
        columns["row_count"][0],
    )


def read_models(
    spark: SparkSession, folder: str, names: Sequence[str] = MODEL_NAMES
) -> list[Model]:
    """Read the named models from the tables in ``folder``. Fill values are not included."""
    read_tasks = [partial(_read_classifier, spark, folder, name) for name in names]
    scaler, *classifiers = run_concurrently(
        spark, [partial(read_scaler, spark, folder), *read_tasks]
    )
    return [Model(classifier, scaler) for classifier in classifiers]


def read_model(spark: SparkSession, folder: str, name: str) -> Model:
    """Read a single model by name from the tables in ``folder``."""
    return read_models(spark, folder, [name])[0]


def _read_classifier(spark: SparkSession, folder: str, name: str) -> Classifier:
    def read_model_rows(table: str) -> pa.Table:
        rows = collect_as_arrow(
            read_table(spark, folder, table)
            .filter(col("model_name") == name)
            .drop("model_name"),
            table,
        )
        if not rows.num_rows:
            raise LookupError(f"{table} has no rows for the model {name!r}")
        return rows

    params = {} if name == FOREST else read_model_rows("saved_models").to_pylist()[0]
    return Classifier(
        name,
        **params,
        trees=None if name == LOGISTIC else Trees(read_model_rows("saved_tree_nodes")),
    )
