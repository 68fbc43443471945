"""One row per key: choosing it, providing it and checking for it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct
from pyspark.sql.types import StructType

from fareloom.errors import KeyViolation
from fareloom.functions.numeric import quoted
from fareloom.runtime import create_local_dataframe

DIGEST_BYTES = 32
KEY_COUNT = "_key_count"


def get_string_keys(rows: DataFrame, keys: Iterable[str]) -> list[str]:
    """Those of the keys that are plain strings, which `pack_keys` takes."""
    return [key for key in keys if (key, "string") in rows.dtypes]


def pack_keys(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """String keys as bytes that are equal only if the strings are, to be shuffled in their place.

    A hex SHA-256 becomes its digest, half as long. Any other text gets a prefix that no digest is long enough for.
    Null becomes no bytes and so equals itself; otherwise a join would pack each key once more to filter out nulls.
    """

    def packed(key: str) -> Column:
        digest = f"if(octet_length({key}) = {2 * DIGEST_BYTES} AND lower({key}) = {key}, unhex({key}), null)"
        return expr(
            f"coalesce({digest}, X'{'00' * (DIGEST_BYTES + 1)}' || binary({key}), X'')"
        )

    return rows.withColumns({key: packed(quoted(key)) for key in keys})


def unpack_keys(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Undo `pack_keys`."""

    def text(key: str) -> Column:
        other = f"string(substr(nullif({key}, X''), {DIGEST_BYTES + 2}))"
        return expr(f"if(length({key}) = {DIGEST_BYTES}, lower(hex({key})), {other})")

    return rows.withColumns({key: text(quoted(key)) for key in keys})


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Each key's greatest row by the `order` columns, null being lowest, plus any `aggregates` over all its rows.

    The remaining columns break ties, so the choice never depends on row order. As an aggregation this combines
    a hot key before the shuffle, and it works on streams too.
    """
    others = [name for name in rows.columns if name not in (*keys, *order)]
    aggregates = aggregates or {}
    return (
        rows.groupBy(*keys)
        .agg(
            F.max(struct(*order, *others)).alias("_row"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
        .select(*keys, "_row.*", *aggregates)
    )


def add_placeholder_keys(rows: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Add an otherwise null row for each value, so that grouping by `key` returns it even if no real row has it."""
    placeholders = create_local_dataframe(
        rows.sparkSession,
        [(value,) for value in values],
        StructType([rows.schema[key]]),
    )
    return rows.unionByName(placeholders.coalesce(1), allowMissingColumns=True)


def with_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `KEY_COUNT`, the number of rows with each row's key, which lets a keyed table check them as it writes them.

    This is meant for rows that are partitioned and sorted by `keys` anyway. Any others would be shuffled whole.
    """
    return rows.withColumn(KEY_COUNT, count("*").over(Window.partitionBy(*keys)))


def observe_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Observation | None]:
    """The rows without `KEY_COUNT`, and if they had it, the tally that writing them makes for `require_unique_keys`."""
    if KEY_COUNT not in rows.columns:
        return rows, None
    tally = Observation()
    n_doubtful = expr(
        f"count_if({KEY_COUNT} IS DISTINCT FROM 1 OR {_any_null_sql(keys)}) AS n_doubtful"
    )
    return rows.observe(tally, n_doubtful).drop(KEY_COUNT), tally


def require_unique_keys(
    rows: DataFrame, keys: Sequence[str], tally: Observation | None = None
) -> None:
    """Raise `KeyViolation`, naming a few offenders, if a key repeats or has a null part.

    The rows are not read again if the `tally` from writing them shows every key to be sound. Otherwise, keys whose
    64-bit hashes all differ are unique, so the keys themselves are shuffled only if that is in doubt.
    """
    if tally and tally.get["n_doubtful"] == 0:
        return
    has_null = _any_null_sql(keys)
    key_hash = expr(
        f"if({has_null}, null, xxhash64({', '.join(map(quoted, keys))})) AS key_hash"
    )
    if (
        rows.groupBy(key_hash).count().where("count > 1 OR key_hash IS NULL").count()
        == 0
    ):
        return
    offenders = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where(f"_rows > 1 OR {has_null}")
        .take(3)
    )
    if offenders:
        examples = ", ".join(
            f"{tuple(row[:-1])} in {row[-1]} row(s)" for row in offenders
        )
        raise KeyViolation(
            f"({', '.join(keys)}) must be unique and not null, but found {examples}"
        )


def _any_null_sql(keys: Sequence[str]) -> str:
    return " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
