from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest

from fareloom.operators.sketches import approximate_key_counts, approximate_quantiles
from fareloom.plans import evaluation, explanation, features, monitoring
from fareloom.schemas import FEATURES
from fareloom.sources.readers import read_table
from tests.support import as_pandas, assert_same_rows, collect_rows


def assert_near_quantiles(values, probabilities, estimates):
    """Assert that the estimates occur in `values`, are non-decreasing and have a rank error of at most 0.001."""
    values = np.sort(values.dropna())
    estimates = estimates.to_numpy()
    if len(values) == 0:
        assert np.isnan(estimates).all()
        return
    assert np.isin(estimates, values).all() and (np.diff(estimates) >= 0).all()
    assert (
        np.searchsorted(values, estimates, "left") / len(values)
        <= probabilities + 0.001
    ).all()
    assert (
        np.searchsorted(values, estimates, "right") / len(values)
        >= probabilities - 0.001
    ).all()


def test_quantiles_stay_accurate_when_many_sketches_merge(spark):
    df = spark.range(0, 400_000, 1, 40).selectExpr(
        "if(id % 3 = 0, 5D, exp(id / 40000)) AS v"
    )
    actual = as_pandas(
        approximate_quantiles(df, [], {"v": "q"}, range(1, 256), 256, "step")
    ).sort_values("step")
    assert_near_quantiles(as_pandas(df).v, actual.step / 256, actual.q)


def test_approximate_qq_plots(spark, awkward_dir):
    plots = (
        as_pandas(evaluation.residual_qq_approx(spark, awkward_dir))
        .sort_values("percent_no")
        .groupby("run_id")
    )
    for run_id, residuals in (
        as_pandas(evaluation.residuals(spark, awkward_dir)).groupby("run_id").residual
    ):
        plot = plots.get_group(run_id)
        assert list(plot.theoretical) == pytest.approx(
            [NormalDist().inv_cdf(i / 100) for i in range(1, 100)]
        )
        assert set(plot.n) == {len(residuals)}
        assert_near_quantiles(residuals, plot.percent_no / 100, plot.residual)


def test_approximate_bin_edges(spark, awkward_dir):
    trips = as_pandas(features.trip_features(spark, awkward_dir)).dropna(
        subset="fare_amount"
    )
    bins = (
        as_pandas(monitoring.feature_bin_edges_approx(spark, awkward_dir))
        .sort_values("edge_no")
        .groupby("feature")
    )
    for name in FEATURES:
        edges = bins.get_group(name)
        assert list(edges.edge_no) == list(range(1, 256)) and set(edges.n_values) == {
            trips[name].count()
        }
        assert_near_quantiles(trips[name], edges.edge_no / 256, edges.edge)


def test_approximate_shap_quantiles(spark, awkward_dir):
    actual = as_pandas(explanation.shap_spread_approx(spark, awkward_dir)).sort_values(
        "percent_no"
    )
    for key, group in as_pandas(read_table(spark, awkward_dir, "attributions")).groupby(
        ["model", "feature"]
    ):
        quantiles = actual.groupby(["model", "feature"]).get_group(key)
        assert list(quantiles.percent_no) == [5, 25, 50, 75, 95] and set(
            quantiles.n
        ) == {len(group)}
        assert_near_quantiles(
            group.shap_value, quantiles.percent_no / 100, quantiles.shap_quantile
        )
        assert_near_quantiles(
            group.feature_value, quantiles.percent_no / 100, quantiles.value_quantile
        )


def test_low_cardinality_key_counts_are_exact(spark, awkward_dir, empty_dir):
    trips = as_pandas(features.trip_features(spark, awkward_dir)).dropna(
        subset="trip_sk"
    )
    expected = [
        ("zip", int(code), len(keys), keys.nunique())
        for code, keys in trips.groupby("pickup_zip").trip_sk
    ]
    expected.append(("all", None, len(trips), trips.trip_sk.nunique()))
    assert_same_rows(monitoring.trip_key_count_approx(spark, awkward_dir), expected)
    assert_same_rows(
        monitoring.trip_key_count_approx(spark, empty_dir), [("all", None, 0, 0)]
    )


def test_high_cardinality_key_counts_are_within_tolerance_and_ignore_duplicates(spark):
    source_df = spark.range(0, 200_000, 1, 1).selectExpr("id", "id % 2 AS half")
    counts, counts_with_duplicates = (
        {
            half: estimate
            for _, half, _, estimate in collect_rows(
                approximate_key_counts(df, ["id"], "half")
            )
        }
        for df in (source_df, source_df.union(source_df).repartition(7))
    )
    assert (
        counts
        == counts_with_duplicates
        == pytest.approx({0: 100_000, 1: 100_000, None: 200_000}, rel=0.05)
    )
