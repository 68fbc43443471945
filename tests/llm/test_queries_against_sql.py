from __future__ import annotations

import duckdb
import pytest

from fareloom.llm import queries
from fareloom.llm.plain_sql import BENCHMARK_LEAKS_SQL, NEAR_DUPLICATES_SQL
from fareloom.sources.readers import table_path
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_leaks, BENCHMARK_LEAKS_SQL),
        (queries.near_duplicates, NEAR_DUPLICATES_SQL),
    ],
    ids=["benchmark_leaks", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(table_path(sample_dir, table_name)).create_view(
            table_name
        )
    expected = connection.sql(statement)
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns and len(expected) > 0
    assert_same_rows(result_df, expected.fetchall())
