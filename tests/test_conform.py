from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from fareloom.errors import SchemaError
from fareloom.operators.conform import conform, downcast_integers
from fareloom.runtime import create_local_dataframe
from tests.support import assert_same_rows, make_session

SCHEMA = "id int, b long, unused long, a long, x double"


def test_out_of_range_rows_are_rejected_with_column_names(spark):
    rows = [
        (1, 2**31 - 1, 2**40, -(2**31), 1.0),
        (2, None, 0, None, None),
        (3, 2**31, 0, -(2**31) - 1, 1.0),
    ]
    accepted_df, rejected_df = conform(
        create_local_dataframe(spark, rows, SCHEMA), ["x", "a", "b"], ["id"]
    )
    assert accepted_df.dtypes == [
        ("id", "int"),
        ("x", "double"),
        ("a", "int"),
        ("b", "int"),
    ]
    assert_same_rows(
        accepted_df, [(1, 1.0, -(2**31), 2**31 - 1), (2, None, None, None)]
    )
    assert_same_rows(rejected_df, [(*rows[2], ["a", "b"])])


def test_no_rows_are_rejected_without_integer_inputs(spark):
    accepted_df, rejected_df = conform(
        create_local_dataframe(spark, [(1, 2**40, 0, 0, 1.0)], SCHEMA), ["x"]
    )
    assert (accepted_df.count(), rejected_df.count()) == (1, 0)


def test_missing_input_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="lacks miles"):
        conform(create_local_dataframe(spark, [], SCHEMA), ["x", "miles"])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_downcast_raises_on_overflow(spark, ansi):
    df = make_session(spark, {"spark.sql.ansi.enabled": ansi}).range(2**31, 2**31 + 1)
    with pytest.raises(PySparkException, match="id does not fit in 32 bits"):
        downcast_integers(df, ["id"]).collect()
