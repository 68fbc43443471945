"""Tests that hex keys still match exactly when shuffled as digests, hashes or component columns."""

from __future__ import annotations

import pytest

from fareloom.errors import KeyViolation
from fareloom.functions.trips import key_digest, surrogate_key
from fareloom.operators import joins
from fareloom.operators.features import aggregate_features_by_key
from fareloom.operators.keys import pack_keys, require_unique_keys, unpack_keys
from fareloom.operators.lookup import FeatureLookup, look_up_features
from fareloom.runtime import create_local_dataframe
from fareloom.sources.readers import read_table
from tests.support import assert_same_rows, collect_rows, get_shuffle_schemas


def test_packed_keys_round_trip_without_collisions(spark):
    keys = [
        "61" * 32,
        "a" * 32,
        "ab" * 32,
        "AB" * 32,
        "g" * 64,
        "é" * 32,
        "0" * 63,
        "0" * 64,
        "\0" * 32,
        "",
        None,
    ]
    packed_df = pack_keys(create_local_dataframe(spark, zip(keys), "k string"), ["k"])
    assert len(set(collect_rows(packed_df))) == len(keys) and (
        b"\xab" * 32,
    ) in collect_rows(packed_df)
    assert_same_rows(unpack_keys(packed_df, ["k"]), zip(keys))


def test_hash_collisions_are_not_treated_as_duplicate_keys(spark):
    df = create_local_dataframe(spark, [([1, None],), ([None, 1],)], "k array<int>")
    assert df.selectExpr("xxhash64(k)").distinct().count() == 1
    require_unique_keys(df, ["k"])
    with pytest.raises(KeyViolation):
        require_unique_keys(df.union(df), ["k"])


def test_digest_lookup_does_not_shuffle_hex_keys(any_spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 500)
    spine_df = any_spark.range(6_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS part"
    )
    lookup_df = any_spark.range(3_000).select(surrogate_key("id").alias("k"), "id")
    result_df = look_up_features(
        spine_df, [FeatureLookup(lookup_df, ["k"], digests={"k": key_digest("part")})]
    )
    assert all(
        "string" not in shuffle.values() for shuffle in get_shuffle_schemas(result_df)
    )
    assert_same_rows(
        result_df, spine_df.selectExpr("part", "if(part < 3000, part, null)")
    )


def test_missing_features_are_found_without_shuffling_hex_keys(large_spark, sample_dir):
    trips_df, stored_df = (
        read_table(large_spark, sample_dir, name)
        for name in ("trips", "stored_features")
    )
    missing_df = aggregate_features_by_key(trips_df, known=stored_df)
    assert all(
        "string" not in shuffle.values() for shuffle in get_shuffle_schemas(missing_df)
    )
    assert_same_rows(
        missing_df,
        aggregate_features_by_key(trips_df).join(stored_df, "trip_sk", "left_anti"),
    )
