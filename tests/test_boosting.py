from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fareloom.models import boosting, histograms, stumps
from fareloom.models.boosting import BoostingSettings, FitSpec, fit_together, fit_trees
from fareloom.models.histograms import compute_quantile_edges
from fareloom.models.scoring import recompute_node_covers, score
from fareloom.models.stumps import fit_stumps
from fareloom.runtime import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, collect_rows

FEATURE_NAMES = ["a", "b", "c"]
SCHEMA = "a double, b double, c double, y double"


@pytest.fixture(scope="module")
def table() -> np.ndarray:
    """Generate training data: three features with informative missing values, and a noisy label."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, [40, 5, 12], (300, 3)).astype(float)
    x[rng.random(x.shape) < 0.1] = np.nan
    y = np.nan_to_num(x[:, 0], nan=-10) / 4 + 3 * (x[:, 1] > 2) * np.nan_to_num(
        x[:, 2], nan=20
    )
    return np.column_stack([x, y + rng.normal(size=300)])


def predict_rows(model, rows: np.ndarray) -> list[float]:
    return [brute_force.predict(model, dict(zip(FEATURE_NAMES, row))) for row in rows]


def test_trees_match_exact_greedy_boosting(large_spark, table, monkeypatch):
    monkeypatch.setattr(boosting, "APPLICATIONS_PER_REWRITE", 2)
    monkeypatch.setattr(histograms, "FAN_IN", 3)
    labelled_df = create_local_dataframe(large_spark, table, SCHEMA)
    unlabelled_df = create_local_dataframe(
        large_spark, [(1, 1, 1, None), (1, 1, 1, np.inf)], SCHEMA
    )
    fit_result = fit_trees(
        labelled_df.union(unlabelled_df).repartition(5),
        FEATURE_NAMES,
        "y",
        BoostingSettings(n_trees=3, max_depth=3),
    )
    staged_predictions = brute_force.compute_staged_predictions(
        table[:, :3], table[:, 3], n_trees=3, max_depth=3
    )
    for n_trees, (expected, stage) in enumerate(
        zip(staged_predictions, fit_result.stages, strict=True), 1
    ):
        assert predict_rows(fit_result.model(n_trees), table) == pytest.approx(expected)
        assert stage.train_rmse == pytest.approx(
            np.sqrt(np.mean((table[:, 3] - expected) ** 2))
        )
    covers = [
        (node.tree_id, node.node_id, node.cover) for node in fit_result.model().nodes
    ]
    assert_same_rows(
        recompute_node_covers(labelled_df, fit_result.model()).select(
            "tree_id", "node_id", "n_rows"
        ),
        covers,
    )


def test_fit_together_trains_each_model_on_its_own_subset(spark, table):
    low_b_mask = table[:, 1] < 3
    specs = [
        FitSpec(BoostingSettings(2, 2), col("b") < 3, watch=lit(True)),
        FitSpec(BoostingSettings(3, 1), col("b") >= 3),
    ]
    first_fit, second_fit = fit_together(
        create_local_dataframe(spark, table, SCHEMA), FEATURE_NAMES, "y", specs
    )
    for fit_result, subset, params in (
        (first_fit, table[low_b_mask], (2, 2)),
        (second_fit, table[~low_b_mask], (3, 1)),
    ):
        assert fit_result.n_rows == len(subset)
        assert predict_rows(fit_result.model(), subset) == pytest.approx(
            brute_force.compute_staged_predictions(
                subset[:, :3], subset[:, 3], *params
            )[-1]
        )
    validation_errors = np.abs(
        table[~low_b_mask, 3] - predict_rows(first_fit.model(), table[~low_b_mask])
    )
    assert (first_fit.stages[-1].watched_mae, second_fit.stages[-1].watched_mae) == (
        pytest.approx(validation_errors.mean()),
        None,
    )


def test_fit_with_shared_bins_matches_standalone_fit(spark, monkeypatch):
    monkeypatch.setattr(boosting, "APPLICATIONS_PER_REWRITE", 3)
    df = spark.range(2_000).selectExpr(
        "id", "sin(id) AS x", "cos(3 * id) AS z", "sin(id) * cos(3 * id) AS y"
    )
    train_filter = col("id") < 700
    settings = BoostingSettings(3, 3)
    shared_fit, _ = fit_together(
        df, ["x", "z"], "y", [FitSpec(settings, train_filter), FitSpec(settings)]
    )
    assert_same_rows(
        shared_fit.model().nodes,
        fit_trees(df.where(train_filter), ["x", "z"], "y", settings).model().nodes,
    )


def test_quantile_edges_are_computed_per_subset_and_cover_the_tail(any_spark):
    df = any_spark.range(20_000).selectExpr(
        "if(id < 19000, id % 10, id) AS x", "double(null) AS never", "id"
    )
    (full_edges, null_column_edges), (subset_edges, _) = compute_quantile_edges(
        df, ["x", "never"], [lit(True), col("id") < 5], 32
    )
    assert list(subset_edges) == [0, 1, 2, 3, 4] and len(null_column_edges) == 0
    assert (
        len(full_edges) <= 32
        and list(full_edges[:10]) == list(range(10))
        and (full_edges > 19_000).sum() >= 15
    )


def test_constant_label_produces_single_leaf_trees(spark):
    df = create_local_dataframe(spark, [(None, 1, i, 2.5) for i in range(5)], SCHEMA)
    model = fit_trees(df, FEATURE_NAMES, "y", BoostingSettings(2, 3)).model()
    assert [node.tree_weight * node.leaf_value for node in model.nodes] == [2.5, 0.0]


def test_fit_requires_labelled_rows_and_valid_settings(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_trees(
            create_local_dataframe(spark, [(1, 1, 1, None)], SCHEMA),
            FEATURE_NAMES,
            "y",
            BoostingSettings(),
        )
    with pytest.raises(ValueError, match="positive"):
        BoostingSettings(n_trees=0)


@pytest.mark.parametrize("n_ranges", [6, 1_024])
def test_histograms_and_candidate_table_produce_same_stumps(
    spark, table, monkeypatch, n_ranges
):
    df = create_local_dataframe(spark, table, SCHEMA)
    histogram_stumps = collect_rows(fit_stumps(df, FEATURE_NAMES, "y", n_stumps=3))
    staged_predictions = brute_force.compute_staged_predictions(
        table[:, :3], table[:, 3], n_trees=3, max_depth=1, directions=[False]
    )
    assert [stump[-1] for stump in histogram_stumps] == pytest.approx(
        [np.sqrt(np.mean((table[:, 3] - y_pred) ** 2)) for y_pred in staged_predictions]
    )
    monkeypatch.setattr(stumps, "MAX_HISTOGRAM_VALUES", 10)
    monkeypatch.setattr(stumps, "N_RANGES", n_ranges)
    assert_same_rows(fit_stumps(df, FEATURE_NAMES, "y", n_stumps=3), histogram_stumps)


def test_stumps_break_ties_by_first_feature_and_lowest_threshold(spark):
    df = create_local_dataframe(
        spark, [(7, x, x, y) for x, y in ((1, 0), (2, 1), (3, 0))], SCHEMA
    )
    assert collect_rows(fit_stumps(df, FEATURE_NAMES, "y", n_stumps=1))[0][:4] == (
        1,
        "b",
        1.0,
        1,
    )


def test_fit_stumps_returns_empty_without_split_candidates(spark):
    assert fit_stumps(
        create_local_dataframe(spark, [(1, None, 2, 5), (1, 3, None, 6)], SCHEMA),
        FEATURE_NAMES,
        "y",
    ).isEmpty()
