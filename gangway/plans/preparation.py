"""Jobs that turn raw passenger data into model input: cleaning, feature engineering, scaling, holdouts and folds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, size

from gangway.functions.categories import lookup
from gangway.functions.columns import all_not_null
from gangway.functions.names import raw_title, title_code, title_group
from gangway.models.store import scaler_table
from gangway.operators import features, splitting
from gangway.operators.imputation import fill_missing, flag_missing, medians, modes
from gangway.operators.layout import union_tables
from gangway.operators.scaling import Scaler
from gangway.passengers import FEATURES, KEY, LABEL, MEDIAN_IMPUTED_COLUMNS, PORT_CODES
from gangway.runtime import run_concurrently
from gangway.sources.csv_files import write_and_reload_csv
from gangway.sources.tables import read_table, store_table
from gangway.storage import new_scratch_path, output_path


def labelled_features(passengers: DataFrame) -> DataFrame:
    """Return unscaled features for the valid rows of a labelled dataset, imputed from its own statistics."""
    return features.filter_valid_rows(
        features.prepare_model_input(passengers, features.fit_fills(passengers))
    )


def rejected_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed validation rule for each train or test passenger excluded from the model input."""
    splits = _read_raw_splits(spark, data_dir)
    rejected_by_split = {
        split: features.find_invalid_rows(df).select(KEY, "reasons")
        for split, df in splits.items()
    }
    return union_tables(rejected_by_split, "side").select(
        "side",
        KEY,
        explode("reasons").alias("reason"),
        size("reasons").alias("broken_rules"),
    )


def impute_median(
    spark: SparkSession, data_dir: str, approximate: bool = False
) -> DataFrame:
    """Impute missing training ages and fares with the column median (exact by default) and flag the imputed values."""
    df = read_table(spark, data_dir, "passengers_train").select(
        KEY, *MEDIAN_IMPUTED_COLUMNS
    )
    return fill_missing(
        flag_missing(df, MEDIAN_IMPUTED_COLUMNS),
        medians(df, MEDIAN_IMPUTED_COLUMNS, approximate),
    )


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`impute_median` with approximate medians computed in a single scan."""
    return impute_median(spark, data_dir, approximate=True)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null embarkation ports in the unlabeled dataset with its own mode and flag the imputed values."""
    ports = read_table(spark, data_dir, "passengers_unlabeled").select(KEY, "embarked")
    imputed = fill_missing(
        flag_missing(ports, ["embarked"]), modes(ports, ["embarked"])
    )
    return imputed.withColumnRenamed("embarked_was_missing", "was_missing")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each training passenger's sex and embarkation port, flagging values missing from the lookup tables."""
    passengers = read_table(spark, data_dir, "passengers_train")
    flagged = passengers.withColumn(
        "embarked_defaulted", lookup(col("embarked"), PORT_CODES).isNull()
    )
    return features.encode_categories(flagged).select(
        KEY,
        col("sex").alias("sex_code"),
        col("sex").isNull().alias("sex_rejected"),
        col("embarked").alias("embarked_code"),
        "embarked_defaulted",
    )


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each training passenger's raw title, title group and title code."""
    return (
        read_table(spark, data_dir, "passengers_train")
        .select(KEY, raw_title(col("full_name")).alias("raw_title"))
        .withColumn("title_group", title_group(col("raw_title")))
        .withColumn("title", title_code(col("title_group")))
    )


def family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each training passenger's family size, ``is_alone`` flag and fare per person, without imputation."""
    derived = features.derive_features(read_table(spark, data_dir, "passengers_train"))
    return derived.select(KEY, "family_size", "is_alone", "fare_per_person")


def prepare_processed_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the processed training table as CSV to ``processed``, and rows with unknown sex to ``quarantine``."""
    out_dir = out_dir or new_scratch_path(spark, "processed")
    passengers = read_table(spark, data_dir, "passengers_train")
    processed, _ = run_concurrently(
        spark,
        [
            lambda: write_and_reload_csv(
                features.build_processed_table(
                    passengers, features.fit_fills(passengers)
                ),
                f"{out_dir}/processed",
            ),
            lambda: store_table(
                passengers.filter(~features.has_known_sex(passengers)),
                f"{out_dir}/quarantine",
            ),
        ],
    )
    return processed


def prepare_with_frozen_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for unlabeled passengers using fill values fitted on the training set, and flag scorable rows."""
    fill_values = features.fit_fills(read_table(spark, data_dir, "passengers_train"))
    prepared = features.prepare_model_input(
        read_table(spark, data_dir, "passengers_unlabeled"), fill_values
    )
    return prepared.select(KEY, *FEATURES, all_not_null(FEATURES).alias("scorable"))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and unscaled features of the valid train and test rows, imputing each split independently."""
    return union_tables(_prepare_feature_splits(spark, data_dir), "side")


def fit_scaler(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the scaler on the valid training rows, write its parameters, and return the written table."""
    scaler = Scaler.fit(
        labelled_features(read_table(spark, data_dir, "passengers_train")), FEATURES
    )
    scaler_df = store_table(
        scaler_table(spark, scaler), output_path(spark, out_dir, "scaler")
    )
    return scaler_df.withColumn("feature_no", col("feature_no").cast("int"))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise :func:`model_features` using the train split's statistics. Returns no rows if that split is empty."""
    splits = _prepare_feature_splits(spark, data_dir)
    scaler = Scaler.fit(splits["train"], FEATURES)
    return scaler.transform(union_tables(splits, "side")).filter(
        lit(scaler.row_count > 0)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled training passenger to a split, holding out exactly 20% and preserving label proportions."""
    return splitting.stratified_split(
        read_table(spark, data_dir, "passengers_train").select(KEY, LABEL)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled training passenger to a stratified cross-validation fold."""
    return splitting.assign_stratified_folds(
        read_table(spark, data_dir, "passengers_train").select(KEY, LABEL)
    )


def _read_raw_splits(spark: SparkSession, data_dir: str) -> Mapping[str, DataFrame]:
    return {
        split: read_table(spark, data_dir, f"passengers_{split}")
        for split in ("train", "test")
    }


def _prepare_feature_splits(
    spark: SparkSession, data_dir: str
) -> Mapping[str, DataFrame]:
    splits = _read_raw_splits(spark, data_dir)
    feature_dfs = run_concurrently(
        spark, [partial(labelled_features, df) for df in splits.values()]
    )
    return {
        split: df.select(KEY, LABEL, *FEATURES)
        for split, df in zip(splits, feature_dfs)
    }
