from __future__ import annotations

from math import inf, nan
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareloom.operators.bootstrap import bootstrap_mae_interval
from fareloom.operators.metrics import build_metric_report
from fareloom.operators.residuals import residual_histogram
from fareloom.plans import evaluation, scoring
from fareloom.runtime import create_local_dataframe
from tests.support import as_pandas, assert_same_rows, collect_rows


def filliben_quantiles(n: int) -> list[float]:
    positions = [(i - 0.3175) / (n + 0.365) for i in range(1, n + 1)]
    positions[0], positions[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    return [NormalDist().inv_cdf(position) for position in positions]


def test_metric_report_skips_invalid_pairs_and_supports_custom_metrics(spark):
    pairs = [
        (10, 12),
        (12, 13),
        (14, 14),
        (16, 14),
        (18, 15),
        (99, None),
        (nan, 1),
        (50, inf),
    ]
    custom_metrics = {"greatest.actual": lambda actual, predicted: F.max(actual)}
    report_df = build_metric_report(
        create_local_dataframe(spark, pairs, "actual double, predicted double"),
        [],
        further=custom_metrics,
    )
    expected = {
        "r2": 0.55,
        "mean_absolute_error": 1.6,
        "mean_squared_error": 3.6,
        "root_mean_squared_error": 3.6**0.5,
        "greatest.actual": 18.0,
    }
    assert_same_rows(report_df, [(name, value, 5) for name, value in expected.items()])


@pytest.mark.parametrize(("values", "bins"), [([-2, -1, 0, 2, 3], 5), ([1, 1], 50)])
def test_histograms_match_numpy(spark, values, bins):
    df = create_local_dataframe(
        spark, [("run", value) for value in values], "run_id string, residual double"
    )
    counts, edges = np.histogram(values, bins)
    expected = [("run", i + 1, edges[i], edges[i + 1], counts[i]) for i in range(bins)]
    assert_same_rows(residual_histogram(df, ["run_id"], bins), expected)


def test_qq_plot_ranks_every_residual(any_spark, awkward_dir):
    residuals_by_run = (
        as_pandas(evaluation.residuals(any_spark, awkward_dir))
        .groupby("run_id")
        .residual
    )
    expected = [
        (run_id, rank, *point)
        for run_id, values in residuals_by_run
        for rank, point in enumerate(
            zip(filliben_quantiles(len(values)), sorted(values)), 1
        )
    ]
    assert_same_rows(evaluation.residual_qq(any_spark, awkward_dir), expected)


def test_residual_report_contains_all_three_panels(any_spark, awkward_dir):
    scored_pdf = as_pandas(scoring.batch_score(any_spark, awkward_dir)).dropna(
        subset="fare_amount"
    )
    points = scored_pdf.assign(
        x=scored_pdf.predicted_fare,
        y=scored_pdf.fare_amount - scored_pdf.predicted_fare,
    )[["x", "y"]]
    bins = np.minimum(
        50, 1 + np.floor(50 * (points - points.min()) / (points.max() - points.min()))
    ).astype(int)
    edges = np.linspace(points.y.min(), points.y.max(), 51)
    expected = [
        *[
            ("scatter", cell_id, *cell.mean(), len(cell))
            for cell_id, cell in points.groupby(50 * (bins.x - 1) + bins.y)
        ],
        *[
            (
                "histogram",
                bin_id,
                edges[bin_id - 1],
                edges[bin_id],
                (bins.y == bin_id).sum(),
            )
            for bin_id in range(1, 51)
        ],
        *[
            ("qq", rank, x, y, 1)
            for rank, (x, y) in enumerate(
                zip(filliben_quantiles(len(points)), sorted(points.y)), 1
            )
        ],
    ]
    assert_same_rows(evaluation.residual_report_job(any_spark, awkward_dir), expected)


def test_bootstrap_intervals_agree_with_numpy_resampling(spark):
    rng = np.random.default_rng(0)
    residuals_by_run = {
        "small": rng.normal(size=30),
        "large": rng.lognormal(size=3_000),
        "one outlier": np.append(rng.normal(size=60), 1e4),
        "two values": np.append(np.zeros(38), [1, -1]),
        "constant": np.full(50, 0.1),
        "too small": rng.normal(size=29),
    }
    rows = [
        (run, value) for run, values in residuals_by_run.items() for value in values
    ]
    residuals_df = create_local_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "id long, run string, residual double",
    )
    intervals = collect_rows(bootstrap_mae_interval(residuals_df, ["run"], "id"))
    assert len(intervals) == len(residuals_by_run)
    assert_same_rows(
        bootstrap_mae_interval(residuals_df.repartition(5), ["run"], "id"), intervals
    )
    for run, n, mae, low, high in intervals:
        errors = np.abs(residuals_by_run[run])
        assert (n, mae) == (len(errors), pytest.approx(errors.mean()))
        if n < 30:
            assert low is None and high is None
            continue
        bounds = np.quantile(
            rng.choice(errors, (10_000, n)).mean(axis=1), [0.001, 0.1, 0.9, 0.999]
        )
        assert (
            bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
            and bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9
        ), run
        assert errors.min() <= low <= high <= errors.max()
