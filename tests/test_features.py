"""Tests for data cleaning, feature engineering and scaling on hand-written rows."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from gangway.operators import features, layout
from gangway.operators.imputation import fill_missing, medians, modes
from gangway.operators.requests import encode_requests
from gangway.operators.scaling import Scaler
from gangway.passengers import FEATURES
from gangway.runtime import create_small_dataframe
from tests.support import collect_dicts, collect_sorted_tuples

PASSENGER = {
    "survived int": 1,
    "pclass int": 2,
    "full_name string": "A, Mme. B",
    "sex string": "female",
    "age double": 30.0,
    "sibsp int": 1,
    "parch int": 1,
    "fare double": 10.0,
    "embarked string": "Q",
    "alive string": "yes",
}
FILL_VALUES = {"age": 28.0, "fare": 20.0, "embarked": "C"}


def passengers(spark, *overrides):
    """Create a DataFrame with one row per dict of column overrides, using PASSENGER for the defaults."""
    rows = [
        [override.get(field.split()[0], value) for field, value in PASSENGER.items()]
        for override in overrides
    ]
    return create_small_dataframe(spark, rows, ", ".join(PASSENGER))


def test_columns_are_dropped_and_renamed_by_exact_name(spark):
    df = create_small_dataframe(
        spark, [(1, 2, True)], "`home.dest` int, name int, flag boolean"
    )
    assert layout.drop_columns(df, ["home.dest", "Name", "absent"]).columns == [
        "name",
        "flag",
    ]
    assert layout.rename_columns(df, {"home.dest": "home", "Name": "x"}).columns == [
        "home",
        "name",
        "flag",
    ]
    assert layout.numeric_columns(df) == ["home.dest", "name"]
    assert collect_sorted_tuples(
        layout.ensure_columns(df, {"name": "string", "cabin": "string"})
    ) == [(1, 2, True, None)]


def test_drop_columns_is_case_sensitive(spark):
    df = spark.range(1).selectExpr("1 AS Boat", "2 AS boat", "3 AS x")
    assert layout.drop_columns(df, ["Boat"]).first().asDict() == {"boat": 2, "x": 3}
    assert layout.drop_columns(df, ["boat"]).first().asDict() == {"Boat": 1, "x": 3}


def test_missing_values_are_imputed_with_interpolated_median(spark):
    values = [1.0, 2.0, 3.0, 4.0, None, math.nan, math.inf]
    df = create_small_dataframe(
        spark, [(value, math.nan) for value in values], "x double, void double"
    )
    imputed_df = fill_missing(df, medians(df, ["x", "void"]))
    assert collect_sorted_tuples(imputed_df) == [
        (value, None) for value in [1.0, 2.0, 2.5, 2.5, 2.5, 3.0, 4.0]
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_small_dataframe(
        spark,
        [(port, None) for port in [*"SSCCX", None, None, None]],
        "port string, void string",
    )
    assert modes(df, ["port", "void"]) == {"port": "C", "void": None}


def test_null_port_is_imputed_and_unknown_port_gets_default_code(spark):
    prepared_df = features.prepare_model_input(
        passengers(spark, {"embarked": None}, {"embarked": "X"}, {}), FILL_VALUES
    )
    assert [row.embarked for row in prepared_df.collect()] == [1, 0, 2]


def test_fare_per_person_uses_imputed_fare_only_in_model_input(spark):
    df = passengers(spark, {"fare": None})
    assert collect_sorted_tuples(
        features.build_processed_table(df, FILL_VALUES).select(
            "fare", "fare_per_person"
        )
    ) == [(20.0, None)]
    assert collect_sorted_tuples(
        features.prepare_model_input(df, FILL_VALUES).select("fare", "fare_per_person")
    ) == [(20.0, 6.6667)]


def test_non_finite_values_become_null_without_fill_values(spark):
    df = passengers(spark, {"age": math.nan, "fare": -math.inf})
    assert collect_sorted_tuples(
        features.prepare_model_input(df, fills={}).select("age", "fare")
    ) == [(None, None)]


def test_feature_names_include_only_available_known_features(spark):
    assert features.feature_names(
        features.prepare_model_input(passengers(spark, {}), FILL_VALUES)
    ) == list(FEATURES)
    minimal_df = passengers(spark, {}).select("survived", "alive")
    prepared_df = features.filter_valid_rows(
        features.prepare_model_input(minimal_df, features.fit_fills(minimal_df))
    )
    expected = {"family_size": 1, "is_alone": 1, "fare_per_person": 0.0}
    assert collect_dicts(prepared_df.select(features.feature_names(prepared_df))) == [
        expected
    ]
    assert features.find_invalid_rows(minimal_df).isEmpty()


def test_every_row_is_either_valid_or_rejected(spark, awkward_dir):
    df = spark.read.parquet(f"{awkward_dir}/passengers_train.parquet")
    valid_df = features.filter_valid_rows(
        features.prepare_model_input(df, FILL_VALUES)
    ).select("passenger_id")
    rejected_df = features.find_invalid_rows(df).select("passenger_id")
    assert collect_sorted_tuples(valid_df.union(rejected_df)) == collect_sorted_tuples(
        df.select("passenger_id")
    )


def test_strict_encoding_raises_on_unknown_sex(spark):
    assert (
        features.encode_categories(passengers(spark, {}), strict=True).first().sex == 1
    )
    with pytest.raises(SparkRuntimeException, match="Male"):
        features.encode_categories(
            passengers(spark, {"sex": "Male"}), strict=True
        ).collect()


def test_scaler_uses_population_stddev_and_scales_constant_columns_to_zero(spark):
    df = create_small_dataframe(
        spark, [(x, 0.1) for x in (1, 2, 3, 4)] * 3, "x int, constant double"
    ).repartition(5)
    scaler = Scaler.fit(df, ["x", "constant"])
    assert scaler.centers == (2.5, 0.1)
    assert scaler.spreads == (pytest.approx(math.sqrt(1.25)), 1.0)
    assert {row.constant for row in scaler.transform(df).collect()} == {0.0}


def test_default_request_encodes_to_expected_features(spark):
    schema = "pclass int, sex string, age int, sibsp int, parch int, fare double, embarked string, title string"
    request_df = create_small_dataframe(
        spark, [(3, "Male", 28, 0, 0, 32.0, "Southampton (S)", "Mr")], schema
    )
    encoded_df = encode_requests(request_df, keep_redeliveries=True).select(
        "error_field", *FEATURES
    )
    assert collect_sorted_tuples(encoded_df) == [
        (None, 3, 0, 28.0, 0, 0, 32.0, 0, 1, 1, 1, 32.0)
    ]
