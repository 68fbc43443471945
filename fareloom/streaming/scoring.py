"""Score requests and trips as they arrive, and serve each trip's latest prediction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import localtimestamp
from pyspark.sql.streaming import DataStreamWriter

from fareloom.functions.numeric import residual
from fareloom.jobs.inference import score_with_metadata
from fareloom.models.ensemble import TreeEnsemble
from fareloom.models.scoring import score
from fareloom.operators.conform import conform, require_columns
from fareloom.operators.features import with_features
from fareloom.operators.keys import pack_keys, unpack_keys
from fareloom.operators.lookup import join_derived_and_stored_features
from fareloom.operators.predictions import get_latest_predictions
from fareloom.runtime import materialize_bucketed, is_broadcastable, materialize
from fareloom.schemas import KEY, LABEL, PREDICTION
from fareloom.sources.registry import AliasedModel
from fareloom.sources.warehouse import Warehouse
from fareloom.streaming.inputs import deduplicate_stream
from fareloom.streaming.outputs import (
    BatchTransform,
    write_to,
    build_multi_table_writer,
)


def score_request_stream(
    requests: DataFrame, model: AliasedModel, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate requests, then score and log each exactly once, or quarantine it if an integer is out of range."""
    require_columns(requests, model.features)
    conform_batch = partial(
        conform, features=model.features, keep=["request_id", "requested_at"]
    )
    outputs = {
        warehouse.prediction_log: lambda df: score_with_metadata(
            conform_batch(df).accepted, model, localtimestamp()
        ),
        warehouse.quarantine("oversized_requests"): lambda df: conform_batch(
            df
        ).set_aside,
    }
    return build_multi_table_writer(
        deduplicate_stream(requests, ["request_id"]), outputs, "request-stream"
    )


def score_by_lookup(
    trips: DataFrame, stored: DataFrame, model: TreeEnsemble
) -> DataFrame:
    """Score trips with stored features, falling back to derived ones on a lookup miss, and record `feature_source`."""
    features_df = join_derived_and_stored_features(trips, stored).selectExpr(
        KEY,
        "if(stored IS NULL, 'derived', 'stored') AS feature_source",
        LABEL,
        "coalesce(stored, derived) AS chosen",
    )
    scored_df = score(features_df.select("*", "chosen.*"), model)
    return scored_df.select(
        KEY,
        "feature_source",
        LABEL,
        PREDICTION,
        residual(LABEL, PREDICTION).alias("residual"),
    )


def score_trip_stream(
    trips: DataFrame, stored: DataFrame, model: TreeEnsemble, warehouse: Warehouse
) -> DataStreamWriter:
    """Score incoming trips with `score_by_lookup` and append them. Joining per micro-batch allows salting hot keys."""
    return build_multi_table_writer(
        trips, {warehouse.scored_trips: make_batch_scorer(stored, model)}, "trip-stream"
    )


def make_batch_scorer(stored: DataFrame, model: TreeEnsemble) -> BatchTransform:
    """Return a transform that applies `score_by_lookup` to each micro-batch.

    A feature table that is too large to broadcast is bucketed by key once. Each micro-batch then shuffles only its
    distinct keys for the semi join, and the feature table is never shuffled again.
    """
    if is_broadcastable(stored):
        return partial(score_by_lookup, stored=stored, model=model)
    bucketed_df = materialize_bucketed(pack_keys(stored, [KEY]), [KEY])

    def score_batch(trips: DataFrame) -> DataFrame:
        lookup_keys_df = (
            pack_keys(with_features(trips).select(KEY), [KEY])
            .distinct()
            .hint("shuffle_hash")
        )
        matched_df = materialize(bucketed_df.join(lookup_keys_df, KEY, "left_semi"))
        return score_by_lookup(trips, unpack_keys(matched_df, [KEY]), model)

    return score_batch


def serve_latest_predictions(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest prediction for each trip. A late-arriving older prediction never overwrites a newer one."""
    return write_to(
        get_latest_predictions(log),
        warehouse.latest_predictions,
        "log-stream",
        "update",
    )
