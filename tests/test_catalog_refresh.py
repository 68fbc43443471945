"""Tests for shuffle and copy behavior when refreshing catalog tables."""

from __future__ import annotations

import pytest

from fareloom.operators.features import merge_features
from fareloom.runtime import create_local_dataframe
from fareloom.sources.catalog import run_in_scratch_database
from tests.support import assert_same_rows, get_shuffle_schemas


def test_merge_shuffles_packed_keys(large_spark):
    stored_df = create_local_dataframe(
        large_spark, [("ab" * 32, 1), ("AB" * 32, 2), ("plain", 3)], "k string, x int"
    )
    incoming_df = create_local_dataframe(
        large_spark, [("ab" * 32, 4), ("cd" * 32, 5), ("plain", 3)], "k string, x int"
    )
    merged_df = merge_features(stored_df, incoming_df, ["k"])
    assert [shuffle["k"] for shuffle in get_shuffle_schemas(merged_df)] == [
        "binary"
    ] * 2
    changed_rows = [("ab" * 32, 4, "updated"), ("cd" * 32, 5, "inserted")]
    assert_same_rows(
        merged_df, [*changed_rows, ("AB" * 32, 2, "kept"), ("plain", 3, "unchanged")]
    )


@pytest.mark.parametrize(("catalog", "stays"), [("in-memory", True), ("hive", False)])
def test_scratch_rows_are_copied_only_when_database_is_dropped(
    spark, monkeypatch, catalog, stays
):
    databases = []

    def create_table(database: str):
        databases.append(database)
        spark.range(3).write.saveAsTable(f"{database}.numbers")
        return spark.table(f"{database}.numbers")

    def fake_conf_get(key, *default, original_get=spark.conf.get):
        return (
            catalog
            if key == "spark.sql.catalogImplementation"
            else original_get(key, *default)
        )

    monkeypatch.setattr(spark.conf, "get", fake_conf_get)
    result_df = run_in_scratch_database(spark, create_table)
    assert_same_rows(result_df, spark.range(3))
    assert {"/numbers/" in file for file in result_df.inputFiles()} == {stays}
    assert spark.catalog.databaseExists(*databases) == stays
