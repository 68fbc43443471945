"""Build a training set by joining a spine DataFrame to feature tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from fareloom.errors import SchemaError
from fareloom.functions.trips import key_digest
from fareloom.operators.conform import require_columns
from fareloom.operators.features import with_features
from fareloom.operators.joins import join_lookup
from fareloom.schemas import FEATURES, KEY, KEY_PARTS


@dataclass(frozen=True)
class FeatureLookup:
    """The `features` (default: all non-key columns) to select from a `table` that is unique by `keys`.

    Keys in `digests` are computed from the spine's columns, as in `join_lookup`, and need not exist in the spine.
    """

    table: DataFrame
    keys: Sequence[str]
    features: Sequence[str] | None = None
    digests: Mapping[str, Column] = field(default_factory=dict)

    @property
    def taken(self) -> list[str]:
        if self.features is not None:
            return list(self.features)
        return [name for name in self.table.columns if name not in self.keys]


def look_up_features(spine: DataFrame, lookups: Sequence[FeatureLookup]) -> DataFrame:
    """Left join each lookup's features onto the spine; a null or unmatched key yields nulls for that lookup.

    Join keys come only from the spine, so lookup order does not matter. Raises `SchemaError` if a feature name
    conflicts with another column.
    """
    name_counts = Counter(
        name.lower()
        for name in [*spine.columns, *(name for spec in lookups for name in spec.taken)]
    )
    if duplicate_names := sorted(
        name for name, count in name_counts.items() if count > 1
    ):
        raise SchemaError(
            f"looked-up features clash with other columns: {', '.join(duplicate_names)}"
        )
    result_df = spine
    for lookup in lookups:
        require_columns(
            spine,
            [key for key in lookup.keys if key not in lookup.digests],
            "the spine",
        )
        require_columns(
            lookup.table, [*lookup.keys, *lookup.taken], "the feature table"
        )
        lookup_df = lookup.table.select(*lookup.keys, *lookup.taken)
        result_df = join_lookup(
            result_df, lookup_df, lookup.keys, key_source=spine, digests=lookup.digests
        )
    return result_df


def join_derived_and_stored_features(
    trips: DataFrame, feature_table: DataFrame
) -> DataFrame:
    """Add the key and the `derived` and `stored` feature structs to raw trips; `stored` is null for unmatched keys."""
    feature_struct = struct(*FEATURES)
    stored_df = feature_table.select(KEY, feature_struct.alias("stored"))
    # Derive the key and features after the join, so that only the raw trip columns are shuffled.
    joined_df = join_lookup(
        trips, stored_df, [KEY], digests={KEY: key_digest(*KEY_PARTS)}
    )
    return with_features(joined_df).select(
        *trips.columns, KEY, feature_struct.alias("derived"), "stored"
    )
