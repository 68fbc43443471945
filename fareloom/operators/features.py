"""Derive keyed feature rows from raw trips and convert them to model input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from fareloom.functions.numeric import finite_or_null, finite_sql, quoted
from fareloom.functions.trips import (
    calendar_features,
    elapsed_minutes,
    key_digest,
    surrogate_key,
)
from fareloom.operators.keys import (
    KEY_COUNT,
    get_latest_per_key,
    pack_keys,
    get_string_keys,
    unpack_keys,
    with_key_counts,
)
from fareloom.operators.ordering import top_n_rows
from fareloom.schemas import DROPOFF_TIME, FEATURES, KEY, KEY_PARTS, LABEL, PICKUP_TIME

# Grouping by the natural key is equivalent to grouping by the surrogate key but shuffles 16 bytes instead of 64.
# The timestamp comes first because it decides most comparisons.
NATURAL_KEY = tuple(reversed(KEY_PARTS))


def has_key() -> Column:
    """Return a predicate that is true when all key columns of a raw trip are non-null."""
    return expr(" AND ".join(f"{part} IS NOT NULL" for part in KEY_PARTS))


def trip_status() -> Column:
    """Classify a raw trip as `no_key`, `no_label` or `ok` (valid for training)."""
    return (
        when(~has_key(), "no_key")
        .when(expr(f"{finite_sql(LABEL)} IS NULL"), "no_label")
        .otherwise("ok")
    )


def pickup_date() -> Column:
    """Return the date of the pickup timestamp, aliased as `pickup_date`."""
    return expr(f"date({PICKUP_TIME}) AS pickup_date")


def filter_labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows with a finite label."""
    return df.where(f"abs({quoted(label)}) < double('inf')")


def with_features(trips: DataFrame) -> DataFrame:
    """Add the surrogate key and derived features to raw trips."""
    return trips.withColumns(
        {
            **_derive_key_columns(),
            "trip_duration": elapsed_minutes(PICKUP_TIME, DROPOFF_TIME),
        }
    )


def trip_features(trips: DataFrame) -> DataFrame:
    """Return the key, eight features and label of every raw trip, without filtering."""
    return with_features(trips).select(KEY, *FEATURES, LABEL)


def aggregate_features_by_key(
    trips: DataFrame,
    aggregates: Mapping[str, Column] | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate batch or streaming trips to one feature row per non-null key, excluding keys in `known`.

    Trips that share a key can differ only in duration and distance. Keep the longest duration, breaking ties by
    the greatest distance.
    """
    duration = elapsed_minutes(PICKUP_TIME, DROPOFF_TIME).alias("trip_duration")
    measures_df = trips.where(has_key()).select(*NATURAL_KEY, duration, "trip_distance")
    deduped_df = get_latest_per_key(
        measures_df, NATURAL_KEY, ["trip_duration", "trip_distance"], aggregates
    )
    if known is not None:
        deduped_df = deduped_df.join(
            pack_keys(known.select(KEY), [KEY]),
            key_digest(*KEY_PARTS) == col(KEY),
            "left_anti",
        )
    return deduped_df.withColumns(_derive_key_columns()).select(
        KEY, *FEATURES, *(aggregates or {})
    )


def merge_features(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str], count_keys: bool = False
) -> DataFrame:
    """Upsert `updates` into `stored`, both unique by key, and record each key's outcome in `merge_action`.

    The action is `inserted`, `updated`, `unchanged`, or `kept` for a key missing from `updates`. An update overwrites
    every feature, even with nulls.

    With `count_keys`, the result includes `KEY_COUNT` as in `with_key_counts`, exposing duplicate keys in either
    input. The counts reuse the sort order that the join already requires.
    """
    feature_struct = struct(*[name for name in updates.columns if name not in keys])
    string_keys = get_string_keys(stored, get_string_keys(updates, keys))

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        df = pack_keys(df, string_keys).select(*keys, feature_struct.alias(name))
        return (
            with_key_counts(df, keys).withColumnRenamed(KEY_COUNT, f"n_{name}")
            if count_keys
            else df
        )

    joined_df = prepare_join_side(stored, "old").join(
        prepare_join_side(updates, "new"), list(keys), "full"
    )
    count_cols = (
        [expr(f"coalesce(n_old, 1) * coalesce(n_new, 1) AS {KEY_COUNT}")]
        if count_keys
        else []
    )
    action_sql = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                     WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    merged_df = joined_df.withColumns(
        {"merged": coalesce("new", "old"), "merge_action": expr(action_sql)}
    )
    return unpack_keys(
        merged_df.select(*keys, "merged.*", "merge_action", *count_cols), string_keys
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, with null for missing or non-finite values."""
    return expr(
        f"array({', '.join(f'double({finite_sql(name)})' for name in features)})"
    )


def feature_matrix(
    training_set: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Return the keys, `features` and `label`, treating every column except the keys and label as a feature."""
    features = [name for name in training_set.columns if name not in (*keys, label)]
    return training_set.select(
        *keys,
        feature_vector(features).alias("features"),
        finite_or_null(label).alias("label"),
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot features to long format: the `keep` columns, a 0-based `feature_no` and `feature_value`."""
    return df.select(
        *keep, posexplode(feature_vector(features)).alias("feature_no", "feature_value")
    )


def feature_name(features: Sequence[str]) -> Column:
    """Map `feature_no` to its feature name, aliased as `feature`."""
    return get(lit(list(features)), col("feature_no")).alias("feature")


def input_example(
    df: DataFrame, order_by: Sequence[str | Column], size: int = 5
) -> DataFrame:
    """Return the first `size` rows by `order_by`, numbered in `example_no`, independent of file layout."""
    return top_n_rows(df, order_by, size, "example_no").select(
        "example_no", *df.columns
    )


def _derive_key_columns() -> dict[str, Column]:
    return {KEY: surrogate_key(*KEY_PARTS), **calendar_features(PICKUP_TIME)}
