"""Physical plan tests for queries whose input tables all exceed the broadcast threshold."""

from __future__ import annotations

import re

import pytest

from fareloom.operators import interactions, joins, ordering
from fareloom.plans.index import discover_queries
from fareloom.runtime import materialize
from tests.support import get_physical_plan


@pytest.fixture
def plan_of(large_spark, sample_dir, monkeypatch):
    """Return a function that concatenates a query's materialized ranking and summary plans with its final plan."""
    intermediate_plans = []

    def record_and_materialize(df):
        intermediate_plans.append(get_physical_plan(df))
        return materialize(df)

    def get_plan(name: str) -> str:
        final_plan = get_physical_plan(
            discover_queries()[name](large_spark, sample_dir)
        )
        return "".join([*intermediate_plans, final_plan])

    for module in (joins, ordering):
        monkeypatch.setattr(module, "materialize", record_and_materialize)
    return get_plan


@pytest.mark.parametrize(
    "name",
    ["trip_features", "feature_matrix", "stable_key_split", "model_input_conform"],
)
def test_projections_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    "name", ["batch_score", "champion_fallback_score", "custom_predictor_score"]
)
@pytest.mark.filterwarnings("ignore:.*scoring with its challenger")
def test_scoring_uses_one_scan_and_one_arrow_udf(plan_of, name):
    assert re.findall(r"Exchange|\w*Python\b|FileScan", plan_of(name)) == [
        "ArrowEvalPython",
        "FileScan",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "holdout_evaluate",
        "champion_challenger_compare",
        "model_version_backtest",
        "worst_errors_per_zip",
        "prediction_log_replay",
        "shap_values",
        "metric_bootstrap_interval",
    ],
)
def test_python_udfs_run_once_when_output_is_reused(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("name", ["residual_qq", "shap_summary", "error_by_segment"])
def test_large_group_ranking_avoids_single_partition_and_cross_join(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "SinglePartition|CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert "_slice" in plan


def test_explain_worst_errors_scores_and_explains_once(plan_of):
    python_nodes = re.findall(
        r"ArrowEvalPython|MapInArrow", plan_of("explain_worst_errors")
    )
    assert python_nodes == ["ArrowEvalPython", "MapInArrow"]


def test_shap_interaction_materializes_siblings_column_once(
    large_spark, sample_dir, monkeypatch
):
    written_cols = []
    for module in (interactions, joins, ordering):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: written_cols.extend(df.columns) or materialize(df),
        )
    discover_queries()["shap_interaction"](large_spark, sample_dir)
    assert written_cols.count("siblings") == 1


def test_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan_of(
        "pickup_hour"
    )
    assert "note" not in plan_of("model_feature_select")
    assert "EqualTo(model,forest)" in plan_of("shap_feature_zoom")


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
