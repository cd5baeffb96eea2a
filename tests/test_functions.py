"""Tests for column expressions against Python reference logic. The malformed names and lines are synthetic."""

import csv
import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, transform, when

from gangway.functions import csv_text, names, numbers
from gangway.functions.categories import lookup, strict_lookup
from gangway.runtime import create_small_dataframe


def evaluate_column_function(spark, func, rows, schema):
    """Call `func` with all input columns as arguments and return the results in row order."""
    df = create_small_dataframe(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(func(*map(col, df.columns))).collect()]


def generate_random_texts(tokens, count=3000, max_tokens=8):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate_column_function(spark, numbers.finite, values, "x double") == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_round_double_matches_numpy_on_halfway_values(spark):
    values = [step / 20_000 for step in range(-2000, 2000)]
    assert (
        evaluate_column_function(
            spark, lambda x: numbers.round_double(x, 4), values, "x double"
        )
        == np.round(values, 4).tolist()
    )


def test_round_fraction_is_exact(spark):
    fractions = [
        (numerator, denominator)
        for denominator in (3, 160, 800, 20_000)
        for numerator in range(min(denominator, 400))
    ]
    fractions += [(10**14 + 1, 2 * 10**18), (3 * 10**14 - 1, 2 * 10**18)]
    rounded = evaluate_column_function(
        spark,
        lambda a, b: numbers.round_fraction(a, b, 4),
        [*fractions, (1, 0)],
        "a bigint, b bigint",
    )
    assert rounded == [
        *(float(round(Fraction(*fraction), 4)) for fraction in fractions),
        None,
    ]


def test_lookup_matches_exactly(spark):
    values = ["C", "c", "C ", "", None]
    assert evaluate_column_function(
        spark, lambda x: lookup(x, {"C": 1}), values, "x string"
    ) == [1, None, None, None, None]
    assert evaluate_column_function(
        spark, lambda x: lookup(x, {"C": 1}, default=0), values, "x string"
    ) == [1, 0, 0, 0, 0]


@pytest.mark.parametrize("value", ["Male", None])
def test_strict_lookup_error_includes_invalid_value(spark, value):
    with pytest.raises(
        SparkRuntimeException, match=f"sex must be one of .*: {value or 'null'}"
    ):
        evaluate_column_function(
            spark,
            lambda x: strict_lookup(x, {"male": 0}, "sex"),
            ["male", value],
            "x string",
        )


def test_raw_title_extracts_first_text_between_comma_and_period(spark):
    texts = generate_random_texts(
        [
            ",",
            ",",
            ".",
            ".",
            "Mr",
            " ",
            "\t",
            "\n",
            "\xa0",
            "\N{IDEOGRAPHIC SPACE}",
            "\N{SHIP}",
        ]
    )
    matches = [re.search(r",([^.]+)\.", text) for text in texts]
    assert evaluate_column_function(spark, names.raw_title, texts, "x string") == [
        match and match[1].strip() for match in matches
    ]


def test_raw_title_handles_very_long_names(spark):
    texts = ["x," * 500_000, ",." * 500_000 + ", Dr. X", "x" * 1_000_000 + ", Mr. X"]
    assert evaluate_column_function(spark, names.raw_title, texts, "x string") == [
        None,
        "Dr",
        "Mr",
    ]


def test_titles_are_grouped_and_encoded(spark):
    codes = {
        "Mr": 1,
        "Miss": 2,
        "Mlle": 2,
        "Ms": 2,
        "Mrs": 3,
        "Mme": 3,
        "Master": 4,
        "Dr": 5,
        "mr": 5,
        "": 5,
        None: 5,
    }
    assert evaluate_column_function(
        spark, lambda x: names.title_code(names.title_group(x)), codes, "x string"
    ) == [*codes.values()]


def test_placeholder_name_derives_title_from_sex_and_age(spark):
    expected_titles = {
        ("male", 14.9): "Master",
        ("male", 15.0): "Mr",
        ("male", None): "Mr",
        ("female", 17.9): "Miss",
        ("female", 18.0): "Mrs",
        ("Male", 3.0): "Miss",
        (None, None): "Mrs",
    }
    actual = evaluate_column_function(
        spark, names.placeholder_name, expected_titles, "sex string, age double"
    )
    assert actual == [
        f"Doe, {title}. Placeholder" for title in expected_titles.values()
    ]


def test_split_fields_matches_strict_csv_reader(spark):
    def parse_line(line):
        fields = csv_text.split_fields(line)
        return when(
            csv_text.is_fully_parsed(fields, line), transform(fields, csv_text.unquote)
        )

    field_pattern = '("([^"]|"")*"|[^,"]*)'
    lines = [
        line
        for line in generate_random_texts(
            [",", ",", '"', '"', '""', "a", " ", "\\", "\N{SHIP}"]
        )
        if line
    ]
    expected = [
        (
            next(csv.reader([line]))
            if re.fullmatch(f"{field_pattern}(,{field_pattern})*", line)
            else None
        )
        for line in lines
    ]
    assert evaluate_column_function(spark, parse_line, lines, "x string") == expected


def test_field_type_inference(spark):
    expected_types = {
        None: "missing",
        "-7": "integer",
        "9" * 18: "integer",
        "9" * 19: "decimal",
        "1.50": "decimal",
    }
    expected_types |= dict.fromkeys(["1.", ".5", " 1", "1\n", "+1", "1e3", "-"], "text")
    assert evaluate_column_function(
        spark, csv_text.kind_of, expected_types, "x string"
    ) == [*expected_types.values()]
