"""Tests for the results and shuffle cost of attribution views that group features by instance."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fareloom.jobs import reports
from fareloom.operators import block_correlations, ordering
from fareloom.operators.attributions import group_by_instance, waterfall
from fareloom.operators.interactions import with_interaction_partner
from fareloom.plans.common import load_trips_with_features
from fareloom.runtime import create_local_dataframe, materialize
from fareloom.sources.readers import read_table
from fareloom.sources.registry import ModelRegistry
from fareloom.sources.tables import Table
from fareloom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_shuffle_schemas

SCHEMA = "model string, instance_id string, feature string, feature_value double, shap_value double, base_value double"


def find_partners_by_sorting(rows: list[tuple]) -> list[tuple]:
    feature_values = {row[:3]: row[3] for row in rows}
    result = []
    for model, feature in {(row[0], row[2]) for row in rows}:
        feature_rows = [row for row in rows if (row[0], row[2]) == (model, feature)]
        feature_rows.sort(key=lambda row: (row[3] is None, row[3] or 0, row[1]))
        block_size = max(1, min(50, len(feature_rows) // 10))
        scores = dict.fromkeys(
            {row[2] for row in rows if row[0] == model} - {feature}, 0.0
        )
        for candidate in scores:
            pairs = [
                (feature_values.get((model, row[1], candidate)), row[4])
                for row in feature_rows
            ]
            for start in range(0, len(pairs), block_size):
                block = np.array(
                    [
                        pair
                        for pair in pairs[start : start + block_size]
                        if pair[0] is not None
                    ]
                )
                if len(block) and np.ptp(block, axis=0).all():
                    scores[candidate] += abs(np.corrcoef(block.T)[0, 1])
        partner = min(
            scores, key=lambda name: (-round(scores[name], 6), name), default=None
        )
        for _, instance_id, _, feature_value, shap_value, _ in feature_rows:
            partner_fields = (
                partner,
                scores.get(partner),
                feature_values.get((model, instance_id, partner)),
            )
            result.append(
                (
                    model,
                    feature,
                    instance_id,
                    feature_value,
                    shap_value,
                    *partner_fields,
                )
            )
    return result


@pytest.mark.parametrize("rows_per_slice", [50, 400])
def test_interaction_partners_are_independent_of_slice_size(
    spark, monkeypatch, rows_per_slice
):
    rng = random.Random(3)
    values_by_feature = {
        "constant": [0.1],
        "flag": [0.0, -0.0, 1.0],
        "gappy": [None, 2.0, 3.0],
        "fine": np.arange(999.0),
    }
    rows = [
        (
            model,
            f"trip-{i}",
            feature,
            rng.choice(values_by_feature[feature]),
            rng.random(),
            1.0,
        )
        for model, n_instances, features in [
            ("wide", 1_230, values_by_feature),
            ("pair", 64, ["flag", "fine"]),
            ("single", 7, ["flag"]),
        ]
        for i in range(n_instances)
        for feature in features
        if rng.random() < 0.95
    ]
    monkeypatch.setattr(block_correlations, "ROWS_PER_SLICE", rows_per_slice)
    assert_same_rows(
        with_interaction_partner(create_local_dataframe(spark, rows, SCHEMA)),
        find_partners_by_sorting(rows),
    )


def test_waterfall_sums_smallest_steps_for_long_and_grouped_input(spark):
    shap_values = {"d": 0.5, "c": 2.0, "b": -2.0, "a": -1.0}
    long_df = create_local_dataframe(
        spark,
        [
            ("m", "i", name, 7.0, shap_value, 10.0)
            for name, shap_value in shap_values.items()
        ],
        SCHEMA,
    )
    expected_steps = [
        (1, "b", 7.0, 1, -2.0, 10.0, 8.0),
        (2, "c", 7.0, 1, 2.0, 8.0, 10.0),
        (3, None, None, 2, -0.5, 10.0, 9.5),
    ]
    for df in (long_df, group_by_instance(long_df)):
        assert_same_rows(
            waterfall(df, max_steps=3), [("m", "i", *step) for step in expected_steps]
        )


def test_plots_job_does_not_regroup_or_rank_attributions(
    large_spark, sample_dir, warehouse, monkeypatch
):
    shuffled_columns = set()

    def capture_shuffled_columns(outputs, *_):
        shuffled_columns.update(*get_shuffle_schemas(outputs["waterfall"]))
        return outputs

    monkeypatch.setattr(reports, "_publish", capture_shuffled_columns)
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: shuffled_columns.update(df.columns) or materialize(df),
    )
    features_df = read_table(large_spark, sample_dir, "stored_features")
    trips_df = load_trips_with_features(large_spark, sample_dir)
    registry = ModelRegistry.from_tables(large_spark, sample_dir)
    reports.report_explanation_plots(
        features_df, trips_df, registry, Warehouse(large_spark, warehouse.settings)
    )
    assert shuffled_columns and "instance_id" not in shuffled_columns


def test_hex_keys_compress_to_near_binary_size(spark, folder):
    Table(folder).replace(
        spark.range(0, 20_000, 1, 1).selectExpr("sha2(string(id), 256) AS trip_sk")
    )
    assert folder.n_bytes() < 20_000 * 40
