"""Tests for edge cases in chart statistics and for the error bounds of the approximate jobs."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from gangway.operators.correlation import correlations
from gangway.operators.distributions import box_stats, density_curves, histogram
from gangway.operators.quantiles import QUARTILES
from gangway.plans import exploration, exploration_sql, preparation
from gangway.runtime import create_small_dataframe
from tests.support import assert_near_quantile, assert_same_rows, collect_dicts, run_sql


def create_single_group_df(spark, values):
    return create_small_dataframe(
        spark, [(0, float(value)) for value in values], "g int, x double"
    )


def read_train_pandas(data_dir):
    return pd.read_parquet(f"{data_dir}/passengers_train.parquet").replace(
        [math.inf, -math.inf], math.nan
    )


def test_histogram_includes_max_value_in_last_bin(spark):
    bins = (
        histogram(
            create_single_group_df(spark, [0, 1, 4, 4, math.nan]), "x", ["g"], bins=4
        )
        .orderBy("bin_no")
        .collect()
    )
    assert [(row.bin_start, row.frequency) for row in bins] == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 2),
    ]


def test_constant_column_widens_histogram_range_and_has_no_density_curve(spark):
    df = create_single_group_df(spark, [0.1] * 3)
    bins = histogram(df, "x", ["g"], bins=2).orderBy("bin_no").collect()
    assert (bins[0].bin_start, bins[1].bin_end, [row.frequency for row in bins]) == (
        -0.4,
        0.6,
        [0, 3],
    )
    assert density_curves(df, "x", ["g"]).isEmpty()


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    (box,) = box_stats(
        create_single_group_df(spark, [0, 0, 0, 100]), "x", ["g"]
    ).collect()
    assert (box.q3, box.whisker_high, box.outliers) == (25, 25, 1)


def test_correlations_match_pandas_with_nulls_and_large_offset(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(5)
    noise = [rng.random() for _ in range(3000)]
    data = [
        (x, 1e9 + x + rng.random(), max(x, 0.9), -x * x if x < 0.9 else None, None)
        for x in sorted(noise)[::-1]
    ]
    columns = ["plain", "offset", "flat_where_shared", "gappy", "void"]
    pdf = pd.DataFrame(data, columns=columns, dtype=float)
    expected = (pdf - pdf.min()).corr()
    pairs = collect_dicts(
        correlations(
            create_small_dataframe(
                spark, data, ", ".join(f"{name} double" for name in columns)
            ),
            columns,
        )
    )
    assert len(pairs) == 10
    for pair in pairs:
        pair_columns = [pair["column_a"], pair["column_b"]]
        expected_r = expected.loc[pair_columns[0], pair_columns[1]]
        assert pair["pair_count"] == len(pdf[pair_columns].dropna())
        assert pair["r"] == (
            None if math.isnan(expected_r) else pytest.approx(expected_r, rel=1e-6)
        )


def test_approx_describe_stays_within_error_bound(spark, data_dir):
    passengers_pdf = read_train_pandas(data_dir)
    summaries = collect_dicts(exploration.approx_describe(spark, data_dir))
    assert len(summaries) == 7
    for summary in summaries:
        values = passengers_pdf[summary.pop("column_name")].dropna()
        assert summary.pop("value_count") == len(values)
        if values.empty:
            assert set(summary.values()) == {None}
            continue
        assert (summary["min_value"], summary["max_value"]) == (
            values.min(),
            values.max(),
        )
        for name, p in QUARTILES.items():
            assert_near_quantile(summary[name], values, p)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_median_imputation_fills_only_missing_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    passengers_pdf = read_train_pandas(data_dir).set_index("passenger_id").sort_index()
    imputed_pdf = (
        preparation.approx_impute_median(spark, data_dir)
        .toPandas()
        .set_index("passenger_id")
        .sort_index()
    )
    for column in ("age", "fare"):
        is_missing = passengers_pdf[column].isna()
        assert imputed_pdf[f"{column}_was_missing"].tolist() == is_missing.tolist()
        assert (
            imputed_pdf[column][~is_missing].tolist()
            == passengers_pdf[column].dropna().tolist()
        )
        (fill_value,) = imputed_pdf[column][is_missing].unique()
        assert_near_quantile(fill_value, passengers_pdf[column].dropna(), 0.5)


def test_approx_box_stats_are_consistent_with_estimated_quartiles(spark, data_dir):
    passengers_pdf = read_train_pandas(data_dir).dropna(subset=["fare"])
    groups = passengers_pdf[passengers_pdf["survived"].isin([0, 1])].groupby(
        ["pclass", "survived"]
    )["fare"]
    boxes = exploration.approx_fare_box_stats(spark, data_dir).collect()
    assert len(boxes) == groups.ngroups
    for box in boxes:
        fares = groups.get_group((box.pclass, box.survived))
        for name, p in QUARTILES.items():
            assert_near_quantile(box[name], fares, p)
        inliers = fares[
            fares.between(
                box.q1 - 1.5 * (box.q3 - box.q1), box.q3 + 1.5 * (box.q3 - box.q1)
            )
        ]
        assert (box.passengers, box.outliers) == (len(fares), len(fares) - len(inliers))
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())


def test_approx_fare_density_is_within_tolerance_at_every_point(spark, data_dir):
    expected = run_sql(data_dir, exploration_sql.EXACT_FARE_DENSITY)
    assert_same_rows(
        exploration.approx_fare_density(spark, data_dir), expected, tolerance=0.003
    )


@pytest.mark.parametrize(("approximate", "tolerance"), [(False, 1e-9), (True, 0.003)])
def test_kde_is_accurate_when_bandwidth_is_far_below_grid_spacing(
    spark, approximate, tolerance
):
    values = np.append(np.random.default_rng(6).normal(500, 20, 20_000), [0, 100_000])
    curve = density_curves(
        create_single_group_df(spark, values),
        "x",
        ["g"],
        points=50,
        approximate=approximate,
    ).toPandas()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(
        -(((curve["x"].to_numpy()[:, None] - values) / bandwidth) ** 2) / 2
    )
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
    assert len(curve) == 50
    np.testing.assert_allclose(curve["density"], expected, rtol=tolerance, atol=1e-300)
