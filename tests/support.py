"""Helpers for building small tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    try:
        connection.execute(
            "SET TimeZone = 'UTC'; SET memory_limit = '8GB'; SET temp_directory = ''"
        )
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()
    finally:
        connection.close()


def collect_dicts(table):
    """Collect the rows of a DataFrame or Arrow table as dicts."""
    return (table.toArrow() if hasattr(table, "toArrow") else table).to_pylist()


def collect_sorted_tuples(table):
    """Collect the rows of a DataFrame or Arrow table as tuples, in a sort order largely insensitive to rounding errors."""

    def sort_key(row):
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | list)
        ]
        return (
            repr(exact_values),
            [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(
        (tuple(record.values()) for record in collect_dicts(table)), key=sort_key
    )


def is_close(actual, expected, tolerance=1e-9):
    """Check equality with a tolerance for floats, recursing into lists and tuples."""
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two results have the same columns and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    differences = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not is_close(*pair, tolerance)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, as (actual, expected): {differences[:2]}"


def assert_near_quantile(estimate, values, p):
    """Assert that a quantile estimate has a rank error of at most 0.1%, plus one rank of slack."""
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def fit_reference_logistic(features, labels):
    """Return the intercept and weights that minimise the summed log loss plus half the squared L2 norm of the weights."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * (design_matrix.shape[1] - 1))
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = design_matrix.T @ (p - np.asarray(labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (design_matrix.T * p * (1 - p)) @ design_matrix + penalty, gradient
        )
    return coefficients


def predict_reference_probabilities(train_pdf, test_pdf, feature_cols):
    """Fit an exact logistic regression on standardised ``train_pdf`` and score ``test_pdf``. Both are pandas DataFrames."""
    train_features = train_pdf[list(feature_cols)].to_numpy(float)
    mean = train_features.mean(axis=0)
    std = train_features.std(axis=0)
    coefficients = fit_reference_logistic(
        (train_features - mean) / std, train_pdf["survived"]
    )
    return 1 / (
        1
        + np.exp(
            -(
                coefficients[0]
                + (test_pdf[list(feature_cols)].to_numpy(float) - mean)
                / std
                @ coefficients[1:]
            )
        )
    )


def snapshot_file_metadata(directory):
    """Return the size and modification time of every file under a directory."""
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns)
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
