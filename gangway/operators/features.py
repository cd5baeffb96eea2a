"""Feature engineering for raw passenger data.

Each step adapts to the input schema: features that cannot be derived are skipped and omitted from the feature list.
Except for :func:`fit_fills`, the steps are projections and also support streaming DataFrames.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, greatest, lit, when

from gangway.functions.categories import lookup, strict_lookup
from gangway.functions.columns import all_not_null
from gangway.functions.family import family_size, fare_per_person, is_alone
from gangway.functions.names import raw_title, title_code, title_group
from gangway.functions.numbers import finite, is_binary, round_double
from gangway.operators.imputation import FillValues, fill_missing, medians, modes
from gangway.operators.layout import drop_columns
from gangway.passengers import (
    DEFAULT_PORT_CODE,
    FEATURES,
    LABEL,
    MEDIAN_IMPUTED_COLUMNS,
    MODE_IMPUTED_COLUMNS,
    NON_FEATURE_COLUMNS,
    PORT_CODES,
    SEX_CODES,
)
from gangway.runtime import run_concurrently

FARE_DECIMALS = 4


def fit_fills(passengers: DataFrame, approximate: bool = False) -> FillValues:
    """Compute imputation values from all rows: the median age and fare, and the most frequent port."""
    median_cols = [
        column for column in MEDIAN_IMPUTED_COLUMNS if column in passengers.columns
    ]
    mode_cols = [
        column for column in MODE_IMPUTED_COLUMNS if column in passengers.columns
    ]
    tasks = [
        partial(medians, passengers, median_cols, approximate),
        partial(modes, passengers, mode_cols),
    ]
    numeric_fills, categorical_fills = run_concurrently(passengers.sparkSession, tasks)
    return {**numeric_fills, **categorical_fills}


def derive_features(passengers: DataFrame) -> DataFrame:
    """Add ``family_size``, ``is_alone`` and ``fare_per_person``, plus ``title`` if ``full_name`` is present."""
    size = _family_size(passengers)
    features = {
        "family_size": size,
        "is_alone": is_alone(size),
        "fare_per_person": round_double(
            fare_per_person(finite(_column_or_zero(passengers, "fare")), size),
            FARE_DECIMALS,
        ),
    }
    if "full_name" in passengers.columns:
        features = {
            "title": title_code(title_group(raw_title(col("full_name"))))
        } | features
    return passengers.withColumns(features)


def encode_categories(passengers: DataFrame, strict: bool = False) -> DataFrame:
    """Encode ``sex`` and ``embarked`` as numeric codes.

    An unknown port maps to the default code. An unknown sex becomes null, or fails the job if ``strict``.
    """
    codes = {
        "sex": (
            strict_lookup(col("sex"), SEX_CODES, "sex")
            if strict
            else lookup(col("sex"), SEX_CODES)
        ),
        "embarked": lookup(col("embarked"), PORT_CODES, DEFAULT_PORT_CODE),
    }
    return passengers.withColumns(
        {column: code for column, code in codes.items() if column in passengers.columns}
    )


def build_processed_table(passengers: DataFrame, fills: FillValues) -> DataFrame:
    """Build the processed table for analysts: keep rows with a known sex, derive features, then impute and encode.

    Features are derived before imputation, so ``fare_per_person`` stays null when the fare is missing.
    """
    features_df = derive_features(passengers.filter(has_known_sex(passengers)))
    return encode_categories(
        fill_missing(drop_columns(features_df, NON_FEATURE_COLUMNS), fills)
    )


def prepare_model_input(passengers: DataFrame, fills: FillValues) -> DataFrame:
    """Convert all rows to model input. Imputation runs first, so a missing fare still yields ``fare_per_person``."""
    # Convert NaN and infinities to null even in columns with no fill value, so that those rows are not scored.
    imputed_df = fill_missing(
        passengers, {**dict.fromkeys(MEDIAN_IMPUTED_COLUMNS), **fills}
    )
    return encode_categories(
        drop_columns(derive_features(imputed_df), NON_FEATURE_COLUMNS)
    )


def feature_names(df: DataFrame) -> list[str]:
    """Return the available ``FEATURES`` in model order. Other columns are excluded because some leak the label."""
    return [feature for feature in FEATURES if feature in df.columns]


def filter_valid_rows(prepared_df: DataFrame) -> DataFrame:
    """Keep the prepared rows valid for training or evaluation: those with a 0/1 label and no null features."""
    return prepared_df.filter(
        is_binary(col(LABEL)) & all_not_null(feature_names(prepared_df))
    )


def has_known_sex(passengers: DataFrame) -> Column:
    """Check whether the raw ``sex`` value can be encoded. Always true if the column is absent."""
    if "sex" not in passengers.columns:
        return lit(True)
    return col("sex").isNotNull() & col("sex").isin(*SEX_CODES)


def find_invalid_rows(passengers: DataFrame) -> DataFrame:
    """Return the raw rows that imputation cannot fix, listing the failed validation rules in ``reasons``."""

    def check_if_present(column: str, violation: Column) -> Column:
        return violation if column in passengers.columns else lit(False)

    size = _family_size(passengers)
    rules = {
        "label": check_if_present(LABEL, col(LABEL).isNull() | ~is_binary(col(LABEL))),
        "sex": ~has_known_sex(passengers),
        "pclass": check_if_present("pclass", col("pclass").isNull()),
        "family": size.isNull() | (size == 0),
    }
    reasons = array_compact(
        array(*(when(violation, name) for name, violation in rules.items()))
    )
    return passengers.filter(greatest(*rules.values())).withColumn("reasons", reasons)


def _family_size(passengers: DataFrame) -> Column:
    return family_size(
        _column_or_zero(passengers, "sibsp"), _column_or_zero(passengers, "parch")
    )


def _column_or_zero(passengers: DataFrame, column: str) -> Column:
    return col(column) if column in passengers.columns else lit(0)
