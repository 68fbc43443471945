from __future__ import annotations

import random
from functools import partial
from math import inf, nan

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from fareloom.errors import SchemaError
from fareloom.models.ensemble import Node, TreeEnsemble
from fareloom.models.leaves import LeafFinder, bin_columns
from fareloom.models.scoring import score
from fareloom.models.shapley import explain, require_additivity, build_shapley_tables
from fareloom.runtime import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows

FEATURE_NAMES = ("a", "b", "c", "d", "e")
FEATURE_VALUES = [None, nan, inf, -inf, -1.0, -0.0, 2.5, 3.0, 4.0, 7.0, 9.0, 1e300]

HAND_WRITTEN_MODEL = TreeEnsemble.of(
    ["miles", "minutes", "hour", "weekday", "unused"],
    [
        Node(0, 0, 1.0, "miles", 3.0, 1, 2, cover=128),
        Node(0, 1, 1.0, "minutes", 8.0, 3, 4, cover=80),
        Node(0, 2, 1.0, "miles", 8.0, 5, 6, cover=48),
        Node(0, 3, 1.0, leaf_value=6.0, cover=40),
        Node(0, 4, 1.0, leaf_value=10.0, cover=40),
        Node(0, 5, 1.0, leaf_value=17.0, cover=36),
        Node(0, 6, 1.0, leaf_value=33.0, cover=12),
        Node(1, 0, 0.5, "hour", 15.0, 1, 2, cover=128),
        Node(1, 1, 0.5, leaf_value=-0.5, cover=80),
        Node(1, 2, 0.5, "weekday", 1.0, 3, 4, cover=48),
        Node(1, 3, 0.5, leaf_value=0.5, cover=12),
        Node(1, 4, 0.5, leaf_value=1.5, cover=36),
    ],
)
HAND_WRITTEN_SCHEMA = "unused int, weekday int, hour int, minutes long, miles double"


def test_hand_written_model_returns_expected_predictions_and_shap_values(spark):
    input_df = create_local_dataframe(
        spark,
        [(1, 2, 0, 2, 0.5), (2, 1, 16, 9, 3.0), (None, 5, 18, 39, 11.67)],
        HAND_WRITTEN_SCHEMA,
    )
    explained_df = explain(
        score(input_df, HAND_WRITTEN_MODEL), HAND_WRITTEN_MODEL
    ).select("predicted_fare", "base_value", "shap_values")
    expected = [
        (5.75, 12.953125, [-5.25, -1.625, -0.3515625, 0.0234375, 0.0]),
        (10.25, 12.953125, [-4.5, 1.625, 0.4296875, -0.2578125, 0.0]),
        (33.75, 12.953125, [19.5, 0.625, 0.5859375, 0.0859375, 0.0]),
    ]
    assert_same_rows(explained_df, expected)


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    depths=st.lists(st.integers(0, 8), min_size=1, max_size=3),
    seed=st.integers(0, 1000),
)
def test_lookup_tables_match_brute_force_predictions_and_shap_values(depths, seed):
    model = brute_force.make_random_model(FEATURE_NAMES, depths, seed)
    rng = random.Random(seed)
    rows = [
        {name: rng.choice(FEATURE_VALUES) for name in FEATURE_NAMES} for _ in range(300)
    ]
    columns = [
        pa.array([row[name] for row in rows], pa.float64()) for name in FEATURE_NAMES
    ]
    leaf_finder = LeafFinder(model)
    shapley_tables = build_shapley_tables(model)
    expected_predictions = [brute_force.predict(model, row) for row in rows]
    shap_values = shapley_tables.explain(bin_columns(columns, shapley_tables.cuts))
    assert leaf_finder.predict(bin_columns(columns, leaf_finder.cuts)) == pytest.approx(
        expected_predictions, abs=1e-12
    )
    assert shapley_tables.base_value + shap_values.sum(axis=1) == pytest.approx(
        expected_predictions, abs=1e-11
    )
    for row, actual in zip(rows[:4], shap_values):
        expected = brute_force.shapley_values(
            FEATURE_NAMES, partial(brute_force.subset_worth, model, row)
        )
        assert actual == pytest.approx(expected, abs=1e-11)


def test_score_reports_missing_feature_column(spark):
    with pytest.raises(SchemaError, match="lacks miles"):
        score(
            create_local_dataframe(spark, [], HAND_WRITTEN_SCHEMA).drop("miles"),
            HAND_WRITTEN_MODEL,
        )


def test_shap_additivity_violation_fails_job(spark):
    explained_df = explain(
        create_local_dataframe(spark, [(1, 2, 0, 2, 0.5)], HAND_WRITTEN_SCHEMA),
        HAND_WRITTEN_MODEL,
    )
    with pytest.raises(PySparkException, match="do not add up"):
        require_additivity(
            explained_df, HAND_WRITTEN_MODEL.followed_by(HAND_WRITTEN_MODEL)
        ).collect()
