"""Tests for shuffle behavior when reading a keyed table after upserts."""

from __future__ import annotations

import pytest

from fareloom.folders import Folder
from fareloom.sources.tables import KeyedTable
from tests.support import assert_same_rows, collect_rows, get_shuffle_schemas


@pytest.mark.parametrize(("n_stored", "n_shuffles"), [(300, 1), (9_000, 3)])
def test_upserts_are_merged_on_packed_keys(large_spark, tmp_path, n_stored, n_shuffles):
    table = KeyedTable(Folder(large_spark, str(tmp_path)), ["k"])
    expected = {}
    key_expr = "if(id % 7 = 0, string(id), sha2(string(id), 256)) AS k"
    for batch_id, id_range in enumerate([(0, n_stored), (100, 600), (500, 900)]):
        batch_df = large_spark.range(*id_range, 1, 1).selectExpr(
            key_expr, f"{-batch_id} AS x"
        )
        table.append(batch_df, f"upsert-{batch_id}")
        expected.update(collect_rows(batch_df))
    assert [shuffle["k"] for shuffle in get_shuffle_schemas(table.read())] == [
        "binary"
    ] * n_shuffles
    assert_same_rows(table.read(), expected.items())
