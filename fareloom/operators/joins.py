"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from fareloom.functions.numeric import quoted
from fareloom.operators.keys import pack_keys
from fareloom.runtime import (
    fits_one_task,
    is_broadcastable,
    materialize,
    get_shuffle_partitions,
)

# Fraction of rows sampled to detect hot keys. Sampling affects the join's partitioning, never its result.
SKEW_SAMPLE_FRACTION = 0.01
# The most frequent keys with at least this estimated row count are hot. Adaptive execution handles remaining skew.
MIN_HOT_ROWS = 50_000
MAX_HOT_KEYS = 1_000
# A hot key gets one salt, and one replica of its lookup row, per this many rows, capped per shuffle partition.
ROWS_PER_SALT = 2_000
SALTS_PER_PARTITION = 4


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
    key_source: DataFrame | None = None,
    digests: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must be unique by `keys`.

    The lookup table is broadcast if it is small enough. Otherwise, if `df` is small, as in a micro-batch, the lookup
    table is filtered with a broadcast semi join to avoid shuffling it, and the matches are broadcast if they fit.
    Otherwise both sides are shuffled: hot keys in `df`, including null, are salted across partitions, and their lookup
    rows are replicated for each salt. `key_source` can supply a cheaper DataFrame with the same keys as `df`.

    For a hex SHA-256 key, `digests` can supply an expression that computes its bytes from other columns of `df`.
    The key column then need not be shuffled with `df`, and the lookup table shuffles it in packed form.
    """
    digests = dict(digests or {})
    key_source = (
        (df if key_source is None else key_source).withColumns(digests).select(*keys)
    )
    lookup_df = pack_keys(lookup_df, digests)
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}

    def build_join_condition(key_exprs: Mapping[str, Column]) -> Column:
        pairs = [
            (key_exprs.get(key, col(quoted(key))), col(alias))
            for key, alias in key_aliases.items()
        ]
        return reduce(
            operator.and_,
            [
                left.eqNullSafe(right) if match_nulls else left == right
                for left, right in pairs
            ],
        )

    join_condition = build_join_condition(digests)
    if is_broadcastable(lookup_df):
        lookup_df = broadcast(lookup_df)
    elif fits_one_task(key_source):
        distinct_keys_df = broadcast(
            key_source.distinct().withColumnsRenamed(key_aliases)
        )
        lookup_df = materialize(
            lookup_df.join(distinct_keys_df, build_join_condition({}), "left_semi")
        )
        lookup_df = broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df
    elif salt_count_sql := _build_salt_count_sql(key_source):
        # Salt by input partition ID: this spreads exact duplicates and is deterministic across task retries.
        df = (
            df.withColumns(digests)
            .selectExpr("*", f"spark_partition_id() % {salt_count_sql} AS _salt")
            .drop(*digests)
        )
        lookup_df = lookup_df.selectExpr(
            "*", f"explode(sequence(0, {salt_count_sql} - 1)) AS _table_salt"
        )
        join_condition &= expr("_salt = _table_salt")
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, "left"
    )
    return joined_df.drop("_salt", "_table_salt", *key_aliases.values())


def join_group_summary(
    df: DataFrame, summary: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Left join `df` to its per-group `summary` using null-safe equality.

    A summary of a large table is materialized first to get its actual size. It is usually small enough to
    broadcast, which avoids shuffling `df`.
    """
    return join_lookup(
        df,
        summary if is_broadcastable(summary) else materialize(summary),
        groups,
        match_nulls=True,
    )


def _build_salt_count_sql(keys: DataFrame) -> str | None:
    """Build SQL for each key's salt count (1 unless the key is hot), or return None if there are no hot keys."""
    # Equal values of different types hash differently, so cast the key to the same type on both sides.
    cast_keys_sql = ", ".join(
        f"try_cast({quoted(name)} AS {dtype})" for name, dtype in keys.dtypes
    )
    key_hash = f"xxhash64({cast_keys_sql})"
    counts_df = (
        keys.sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(expr(key_hash)).count()
    )
    hot_keys = (
        counts_df.where(col("count") >= MIN_HOT_ROWS * SKEW_SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(keys.sparkSession)
    hashes = ", ".join(f"{value}L" for value, _ in hot_keys)
    salt_counts = ", ".join(
        str(min(max_salts, math.ceil(count / SKEW_SAMPLE_FRACTION / ROWS_PER_SALT)))
        for _, count in hot_keys
    )
    return f"if({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({salt_counts}))[{key_hash}], 1)"
