"""Conform a batch to a model's input schema: select the required columns in order and cast integers to int32."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, raise_error, when

from fareloom.errors import SchemaError
from fareloom.functions.numeric import quoted

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class ConformedBatch(NamedTuple):
    """A batch split into valid model inputs and rejected rows."""

    accepted: DataFrame
    set_aside: DataFrame


def require_columns(
    rows: DataFrame, required_columns: Sequence[str], source_name: str = "the batch"
) -> None:
    """Raise `SchemaError` if any required column is missing."""
    existing_columns = set(rows.columns)
    if missing_columns := [
        name for name in required_columns if name not in existing_columns
    ]:
        raise SchemaError(f"{source_name} lacks {', '.join(missing_columns)}")


def select_inputs(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns followed by the features in model order. Raise `SchemaError` if any are missing."""
    require_columns(rows, [*keep, *features])
    return rows.select(*keep, *features)


def downcast_integers(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast integer features to int32. An overflow fails the job whether or not ANSI mode is enabled."""
    return rows.withColumns(
        {
            name: when(
                _overflows_int32(name), raise_error(f"{name} does not fit in 32 bits")
            ).otherwise(col(quoted(name)).cast("int"))
            for name in _get_non_int32_features(rows, features)
        }
    )


def conform(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> ConformedBatch:
    """Select the model inputs and cast integer features to int32, rejecting rows that would overflow.

    Rejected rows retain all their columns and list the overflowing features in `offending_features`.
    """
    inputs = select_inputs(rows, features, keep)
    integer_features = _get_non_int32_features(rows, features)
    has_overflow = _overflows_int32(*integer_features)
    overflow_features = array_compact(
        array(*[when(_overflows_int32(name), name) for name in integer_features]).cast(
            "array<string>"
        )
    )
    return ConformedBatch(
        accepted=downcast_integers(inputs.where(~has_overflow), features),
        set_aside=rows.where(has_overflow).withColumn(
            "offending_features", overflow_features
        ),
    )


def _get_non_int32_features(rows: DataFrame, features: Sequence[str]) -> list[str]:
    dtypes = dict(rows.dtypes)
    return [
        name for name in features if dtypes[name] in ("bigint", "smallint", "tinyint")
    ]


def _overflows_int32(*column_names: str) -> Column:
    conditions = [
        f"({quoted(name)} NOT BETWEEN {INT_MIN} AND {INT_MAX}) IS TRUE"
        for name in column_names
    ]
    return expr(" OR ".join(conditions) or "false")
