from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fareloom.models import ensemble, redundancy, shapley
from fareloom.models.assessment import permutation_importance
from fareloom.models.ensemble import TreeEnsemble
from fareloom.operators import attributions as views
from fareloom.operators.interactions import with_interaction_partner
from fareloom.plans import evaluation, explanation
from fareloom.runtime import create_local_dataframe
from fareloom.schemas import ATTRIBUTIONS
from fareloom.sources.readers import read_table
from tests import brute_force
from tests.support import as_pandas, assert_same_rows, get_physical_plan, collect_rows


def test_permutation_importance_approximates_exact_expectation(spark):
    model = TreeEnsemble(
        ("a", "b", "unused"), brute_force.make_random_model(["a", "b"], [3, 3]).nodes
    )
    distinct_rows = [
        {"a": a, "b": b, "unused": 1.0}
        for a in (None, 1.0, 4.0, 8.0)
        for b in (0.0, 5.0, 9.5)
    ]
    rows = [
        {**row, "y": brute_force.predict(model, row) + 0.25}
        for row in distinct_rows + distinct_rows[:1] * 6
    ]
    df = create_local_dataframe(
        spark,
        [row.values() for row in rows] * 500,
        "a double, b double, unused double, y double",
    )
    results = collect_rows(permutation_importance(df, model, "y"))
    assert sorted(row[0] for row in results) == ["a", "b", "unused"]
    assert_same_rows(permutation_importance(df.repartition(5), model, "y"), results)
    for feature, n, base_mae, resampled_mae, mae_increase in results:
        permuted_rows = [
            {**row, feature: donor[feature]} for row in rows for donor in rows
        ]
        errors = np.abs(
            [row["y"] - brute_force.predict(model, row) for row in permuted_rows]
        )
        assert (n, base_mae, mae_increase) == (
            9_000,
            pytest.approx(0.25),
            pytest.approx(resampled_mae - 0.25),
        )
        assert (
            abs(resampled_mae - errors.mean()) <= 5 * errors.std() / math.sqrt(n) + 1e-9
        )


def test_trip_distance_is_most_important_champion_feature(spark, sample_dir, empty_dir):
    importance = as_pandas(
        explanation.permutation_importance(spark, sample_dir)
    ).set_index("feature")
    assert importance.mae_increase.idxmax() == "trip_distance"
    assert_same_rows(
        explanation.permutation_importance(spark, empty_dir),
        [(name, 0, None, None, None) for name in importance.index],
    )


@pytest.mark.parametrize("learned", [False, True])
def test_scaled_feature_copy_clusters_with_original(spark, learned):
    df = spark.range(6_000).selectExpr(
        "id", "id % 20 AS x", "id div 20 % 15 AS z", "1 AS k"
    )
    df = df.selectExpr("*", "-3 * x AS copy", "double(x + z) AS y")
    feature_cols = ["x", "copy", "z", "k"]
    if learned:
        distances = redundancy.compute_learned_distances(
            df, feature_cols, "y", held_out=col("id") >= 4_800
        )
    else:
        distances = redundancy.compute_binned_distances(df, feature_cols, "y")
    assert distances == pytest.approx(
        {pair: 0 if pair == ("copy", "x") else 1 for pair in distances}, abs=0.01
    )
    rows = collect_rows(redundancy.build_cluster_table(spark, distances))
    clusters = {(a, cluster_a) for a, _, _, cluster_a, _ in rows} | {
        (b, cluster_b) for _, b, _, _, cluster_b in rows
    }
    assert clusters == {("copy", "copy"), ("x", "copy"), ("z", "z"), ("k", "k")}


def test_redundancy_in_individual_zip_codes_requires_full_bin_resolution(spark):
    df = spark.range(24_000).selectExpr(
        "id", "id % 240 AS zip", "int(id % 240 IN (17, 101, 203)) AS airport"
    )
    args = (
        df.selectExpr("*", "10D * airport AS y"),
        ["zip", "airport"],
        "y",
        col("id") >= 19_200,
    )
    assert redundancy.compute_learned_distances(*args)["airport", "zip"] < 0.01
    assert (
        redundancy.compute_learned_distances(*args, bins=64)["airport", "zip"]
        > redundancy.DISTANCE_CUTOFF
    )


def test_learned_models_find_distance_and_duration_redundant(spark, sample_dir):
    pairs = as_pandas(explanation.feature_redundancy_learned(spark, sample_dir))
    redundant_pairs = pairs[pairs.cluster_a == pairs.cluster_b]
    assert len(pairs) == 28 and pairs.distance.between(0, 1).all()
    assert list(zip(redundant_pairs.feature_a, redundant_pairs.feature_b)) == [
        ("trip_distance", "trip_duration")
    ]


def test_clustered_importance_keeps_clusters_adjacent_and_aggregates_remainder(spark):
    ranked_features = ["a", "b", "c", "d", "e", "f"]
    rows = [
        ("m", name, 8.0 - rank, rank) for rank, name in enumerate(ranked_features, 1)
    ] + [("n", "c", 1.0, 1)]
    importance_df = create_local_dataframe(
        spark,
        rows,
        "model string, feature string, mean_abs_shap double, importance_rank int",
    )
    distances = {("a", "d"): 0.1, ("c", "d"): 0.5, ("a", "c"): 0.9, ("a", "b"): 0.51}
    expected = [
        ("m", 1, "a", 1, 7.0, "a", 0.1),
        ("m", 2, "d", 1, 4.0, "a", 0.1),
        ("m", 3, "c", 1, 5.0, "a", 0.5),
        ("m", 4, "b", 1, 6.0, "b", None),
        ("m", 5, None, 2, 5.0, None, None),
        ("n", 1, "c", 1, 1.0, "a", 0.5),
    ]
    assert_same_rows(
        redundancy.compute_clustered_importance(importance_df, distances, max_bars=5),
        expected,
    )


def test_clustered_report_preserves_total_importance(spark, sample_dir):
    bars = as_pandas(
        explanation.clustered_importance_report(spark, sample_dir)
    ).groupby("model")
    features = as_pandas(explanation.shap_global_importance(spark, sample_dir)).groupby(
        "model"
    )
    assert list(bars.size()) == list(features.size().clip(upper=10))
    assert list(bars.n_features.sum()) == list(features.size())
    assert list(bars.mean_abs_shap.sum()) == pytest.approx(
        list(features.mean_abs_shap.sum())
    )


@pytest.fixture(scope="module")
def attributions(spark):
    """Return attributions in which `a` interacts with `b` and `noise` has no effect."""
    rows = []
    for i in range(200):
        a, b, noise = i // 20, i % 2, i * 7 % 5
        rows += [
            ("m", i, "a", a, a * (1 + b), 1),
            ("m", i, "b", b, b, 1),
            ("m", i, "noise", noise, 0, 1),
        ]
    return create_local_dataframe(spark, rows, ATTRIBUTIONS)


def test_interaction_partner_can_be_an_unselected_feature(attributions):
    result_pdf = as_pandas(with_interaction_partner(attributions, ["a"]))
    assert (len(result_pdf), set(result_pdf.feature), set(result_pdf.partner)) == (
        200,
        {"a"},
        {"b"},
    )
    assert (result_pdf.partner_value == result_pdf.instance_id % 2).all()


def test_views_filter_by_feature_and_instance(attributions):
    assert_same_rows(
        views.dependence(attributions, ["b"]),
        [("m", "b", x, 100, x, x, x) for x in (0.0, 1.0)],
    )
    expected_steps = [
        ("m", 41, 1, "a", 2.0, 1, 4.0, 1.0, 5.0),
        ("m", 41, 2, None, None, 2, 1.0, 5.0, 6.0),
    ]
    assert_same_rows(views.waterfall(attributions, [41], max_steps=2), expected_steps)


def test_feature_dependence_limits_and_colour_are_optional(attributions):
    assert_same_rows(
        views.get_feature_dependence(attributions, "m", "b"),
        [(i, i % 2, i % 2, None) for i in range(200)],
    )


def test_zoom_preserves_interaction_partner(spark, sample_dir):
    points_df = explanation.shap_interaction(spark, sample_dir).where(
        "model = 'forest' AND feature = 'trip_distance'"
    )
    expected_df = points_df.where("feature_value BETWEEN 0 AND 5").drop(
        "model", "feature", "partner_score"
    )
    assert_same_rows(explanation.shap_partner_zoom(spark, sample_dir), expected_df)


def test_large_model_is_explained_in_tree_batches(spark, monkeypatch):
    model = brute_force.make_random_model(["a", "b"], [3] * 9)
    df = spark.range(60).selectExpr("double(id % 10) AS a", "nullif(id div 6, 3) AS b")
    expected = collect_rows(shapley.explain(df, model))
    monkeypatch.setattr(shapley, "MAX_TABLE_ENTRIES", 100)
    batched_df = shapley.explain(df, model)
    assert get_physical_plan(batched_df).count("ArrowEvalPython") > 1
    assert_same_rows(batched_df, expected)


def test_backtest_batches_versions_when_total_nodes_exceed_limit(
    spark, sample_dir, monkeypatch
):
    expected = collect_rows(evaluation.model_version_backtest(spark, sample_dir))
    node_counts_df = (
        read_table(spark, sample_dir, "model_nodes").groupBy("run_id").count()
    )
    monkeypatch.setattr(
        ensemble, "MAX_NODES", node_counts_df.agg(F.max("count")).first()[0]
    )
    assert_same_rows(evaluation.model_version_backtest(spark, sample_dir), expected)
