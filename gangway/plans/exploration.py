"""Exploratory analysis of the training list. Each job returns the table behind one listing or chart."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from gangway.functions.names import raw_title, title_group
from gangway.functions.numbers import is_binary, round_fraction
from gangway.operators import distributions, features, profiling
from gangway.operators.correlation import correlations
from gangway.operators.imputation import FillValues, modes
from gangway.operators.layout import numeric_columns, union_tables
from gangway.operators.quantiles import QUARTILES
from gangway.passengers import (
    FEATURES,
    KEY,
    LABEL,
    MEDIAN_IMPUTED_COLUMNS,
    MODE_IMPUTED_COLUMNS,
)
from gangway.runtime import run_concurrently
from gangway.sources.tables import read_table, store_table
from gangway.storage import new_scratch_path

_FARE_GROUP_KEYS = ("pclass", LABEL)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five passengers of the list."""
    return profiling.get_first_rows_by_key(_read_train(spark, data_dir), KEY)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of the list, and the type and number of values of each column."""
    return profiling.summarize_columns(_read_train(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns with gaps, placed by how many they have."""
    return profiling.rank_missing_counts(table_info(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, extremes and exact quartiles of every numeric column but the key."""
    passengers = _read_train(spark, data_dir).drop(KEY)
    summary = profiling.describe(passengers, numeric_columns(passengers))
    return summary.select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes and approximate quartiles of every numeric column but the key, from a single scan."""
    passengers = _read_train(spark, data_dir).drop(KEY)
    summary = profiling.describe(
        passengers, numeric_columns(passengers), approximate=True
    )
    return summary.select(
        "column_name", "value_count", "min_value", *QUARTILES, "max_value"
    )


def compare_table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and typical values of the three passenger lists side by side, to see whether one scaler suits them all."""
    lists = {
        side: read_table(spark, data_dir, f"passengers_{side}")
        for side in ("train", "test", "unlabeled")
    }
    return profiling.compare_profiles(
        lists, ["pclass", "age", "sibsp", "parch", "fare"], baseline="train"
    )


def label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value of the label occurs, valid or not, with its share in percent."""
    return profiling.value_counts(_read_train(spark, data_dir), LABEL).select(
        LABEL,
        col("frequency").alias("passengers"),
        round_fraction(100 * col("frequency"), col("total"), 1).alias("share_pct"),
        col("place").cast("int"),
    )


def raw_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each title occurs as written, and the group that it ends up in."""
    titles = _read_train(spark, data_dir).select(
        raw_title(col("full_name")).alias("raw_title")
    )
    return profiling.value_counts(titles, "raw_title").select(
        "raw_title",
        title_group(col("raw_title")).alias("title_group"),
        col("frequency").alias("passengers"),
        (col("frequency") / col("total")).alias("share"),
        "place",
    )


def survival_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival rate by sex and, separately, by travel class, on raw values."""
    return profiling.compute_survival_rates_by_attribute(
        _read_train(spark, data_dir), ["sex", "pclass"]
    )


def survival_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival rate for each title code of the processed table."""
    return profiling.compute_survival_rates(
        features.build_processed_table(_read_train(spark, data_dir), fills={}),
        ["title"],
    )


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival rate for each family size of the processed table."""
    return profiling.compute_survival_rates(
        features.build_processed_table(_read_train(spark, data_dir), fills={}),
        ["family_size"],
    )


def survival_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size, survival rate and share of all passengers for each ticket."""
    return profiling.compute_survival_rates(
        _read_train(spark, data_dir), ["ticket"], with_share=True
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of passengers per outcome in 30 age bins."""
    bins = distributions.histogram(
        _read_labelled_train(spark, data_dir), "age", [LABEL]
    )
    return bins.withColumnRenamed("frequency", "passengers")


def age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smooth age distribution per outcome, with the height at which it lies over :func:`age_histogram`."""
    return distributions.density_curves(
        _read_labelled_train(spark, data_dir), "age", [LABEL]
    ).drop("bandwidth")


def approx_fare_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """A smooth fare distribution per outcome, approximated because fares take very many values."""
    curves = distributions.density_curves(
        _read_labelled_train(spark, data_dir), "fare", [LABEL], approximate=True
    )
    return curves.drop("curve_height")


def fare_box_stats(
    spark: SparkSession, data_dir: str, approximate: bool = False
) -> DataFrame:
    """The box plot of fares for each class and outcome, from exact quartiles."""
    boxes = distributions.box_stats(
        _read_labelled_train(spark, data_dir), "fare", _FARE_GROUP_KEYS, approximate
    )
    size = col("group_size").alias("passengers")
    return boxes.select(
        *_FARE_GROUP_KEYS, size, *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def approx_fare_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`fare_box_stats`, from approximate quartiles and without shuffling any fares."""
    return fare_box_stats(spark, data_dir, approximate=True)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passengers whom :func:`fare_box_stats` counts as outliers, with the fence that their fare crossed."""
    return distributions.outliers(
        _read_labelled_train(spark, data_dir), "fare", _FARE_GROUP_KEYS
    ).select(KEY, *_FARE_GROUP_KEYS, "fare", "direction", "fence")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of every pair among the label and the features of the processed table."""
    passengers = _read_train(spark, data_dir)
    return _compute_feature_correlations(passengers, features.fit_fills(passengers))


# The sections of the report, each with the column that is summed up as its control total.
REPORT_SECTIONS = {
    first_rows: "pclass",
    table_info: "non_null_count",
    describe_numeric: "mean",
    missing_counts: "missing_count",
    label_shares: "passengers",
    survival_by_attribute: "survival_rate",
    age_histogram: "passengers",
    age_density: "density",
    fare_box_stats: "median",
    feature_correlations: "r",
    survival_by_family_size: "survival_rate",
    survival_by_title: "survival_rate",
}


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each section as a table of its name, and return the stored tables' row counts and control totals.

    Sections build on each other where they can: the gaps come from the stored shape, and the medians that fill the
    processed table from the stored summary.
    """
    out_dir, passengers, stored = (
        out_dir or new_scratch_path(spark, "exploration"),
        _read_train(spark, data_dir),
        {},
    )

    def store(
        section: Callable[[SparkSession, str], DataFrame], rows: DataFrame | None = None
    ) -> DataFrame:
        rows = section(spark, data_dir) if rows is None else rows
        stored[section] = store_table(rows, f"{out_dir}/{section.__name__}")
        return stored[section]

    def store_shape_and_gaps() -> None:
        store(missing_counts, profiling.rank_missing_counts(store(table_info)))

    def store_summary_and_correlations() -> None:
        summary = store(describe_numeric).filter(
            col("column_name").isin(*MEDIAN_IMPUTED_COLUMNS)
        )
        medians = dict(summary.select("column_name", "median").collect())
        store(
            feature_correlations,
            _compute_feature_correlations(
                passengers, medians | modes(passengers, MODE_IMPUTED_COLUMNS)
            ),
        )

    chained = {table_info, missing_counts, describe_numeric, feature_correlations}
    alone = [
        partial(store, section) for section in REPORT_SECTIONS if section not in chained
    ]
    run_concurrently(
        spark,
        [store_summary_and_correlations, store_shape_and_gaps, *alone],
        len(REPORT_SECTIONS),
    )

    def totals(rows: DataFrame, column: str) -> DataFrame:
        total = coalesce(F.sum(column).cast("double"), lit(0.0))
        return rows.agg(count("*").alias("row_count"), total.alias("total"))

    sections = {
        section.__name__: totals(stored[section], column)
        for section, column in REPORT_SECTIONS.items()
    }
    return union_tables(sections, "section_name")


def _compute_feature_correlations(
    passengers: DataFrame, fills: FillValues
) -> DataFrame:
    return correlations(
        features.build_processed_table(passengers, fills), [LABEL, *FEATURES]
    )


def _read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers_train")


def _read_labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_train(spark, data_dir).filter(is_binary(col(LABEL)))
