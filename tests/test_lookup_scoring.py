"""Tests for shuffle behavior when scoring a batch of trips with a feature lookup."""

from __future__ import annotations

from fareloom.operators.features import with_features
from fareloom.plans.common import load_champion
from fareloom.runtime import materialize
from fareloom.sources.readers import read_table
from fareloom.streaming import scoring
from tests.support import assert_same_rows, get_shuffle_schemas


def test_batch_scoring_does_not_shuffle_hex_keys_or_derived_features(
    large_spark, sample_dir, monkeypatch
):
    trips_df, stored_df = (
        read_table(large_spark, sample_dir, name)
        for name in ("trips", "stored_features")
    )
    intermediate_dfs = []
    monkeypatch.setattr(
        scoring,
        "materialize",
        lambda df: intermediate_dfs.append(df) or materialize(df),
    )
    scored_df = scoring.make_batch_scorer(
        stored_df, load_champion(large_spark, sample_dir).trees
    )(trips_df)
    shuffles = [
        shuffle
        for df in (*intermediate_dfs, scored_df)
        for shuffle in get_shuffle_schemas(df)
    ]
    assert shuffles and not any(
        "derived" in shuffle or "string" in shuffle.values() for shuffle in shuffles
    )
    matched_df = with_features(trips_df).join(stored_df, "trip_sk", "left_semi")
    assert_same_rows(
        scored_df.where("feature_source = 'stored'").select("trip_sk"),
        matched_df.select("trip_sk"),
    )
