"""Monitor model accuracy and feature attributions as labels and requests arrive."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from fareloom.functions.numeric import residual
from fareloom.functions.trips import surrogate_key
from fareloom.models.ensemble import TreeEnsemble
from fareloom.models.shapley import explain, to_long_format
from fareloom.operators.attributions import aggregate_attributions
from fareloom.operators.features import NATURAL_KEY, has_key, filter_labelled
from fareloom.operators.joins import MAX_HOT_KEYS, SALTS_PER_PARTITION
from fareloom.operators.keys import pack_keys, unpack_keys
from fareloom.operators.metrics import error_metrics
from fareloom.operators.predictions import BATCH_KEYS, filter_valid_predictions
from fareloom.runtime import estimate_input_bytes, get_shuffle_partitions
from fareloom.schemas import KEY, KEY_PARTS, LABEL, PICKUP_TIME, PREDICTION
from fareloom.sources.warehouse import Warehouse
from fareloom.streaming.inputs import bundle_by_key, deduplicate_stream
from fareloom.streaming.outputs import write_to

SALTS_FILE = "_salts.json"
FARES_PER_SALT = 100
# Input bytes per hash bucket for hot key detection. This is far fewer trips than the hot key threshold.
BYTES_PER_BUCKET = 256
SLOTS_FILE = "_slots.json"
# Target number of historical trips per hash slot in the join. MIN_SLOTS leaves headroom when the history is short.
TRIPS_PER_SLOT = 32
MIN_SLOTS = 2**16
# With this many slots, hash collisions are negligible.
MAX_SLOTS = 2**62


def track_run_metrics(pairs: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each run's regression metrics and its count of pairs with a null actual or predicted value."""
    count_col, *metric_cols = error_metrics(
        "actual", "predicted", "n", "r2", "mae", "mse", "rmse"
    )
    skipped_col = expr("count_if(actual IS NULL OR predicted IS NULL) AS n_skipped")
    metrics_df = pairs.groupBy("run_id").agg(count_col, skipped_col, *metric_cols)
    return write_to(metrics_df, warehouse.live_run_metrics, "pair-stream", "update")


def match_predictions_to_fares(
    log: DataFrame,
    trips: DataFrame,
    warehouse: Warehouse,
    within_days: int = 14,
    history: DataFrame | None = None,
) -> DataStreamWriter:
    """Append a residual for each distinct prediction-fare pair, for predictions made up to `within_days` after pickup.

    Either side may arrive first. Most trips never get a prediction, so trips are held only in the join state, and
    matches duplicated across micro-batches are dropped after the join. The historical trips in `history` determine the
    number of hash slots and which hot keys are salted across the join's partitions. Both settings are persisted on
    the first run because the join state depends on them.
    """
    folder = warehouse.live_residuals.folder
    if missing_files := [
        name for name in (SALTS_FILE, SLOTS_FILE) if not (folder / name).exists()
    ]:
        layout = (
            _compute_join_layout(history)
            if history
            else {SALTS_FILE: {}, SLOTS_FILE: MAX_SLOTS}
        )
        for name in missing_files:
            folder.write_file(name, json.dumps(layout[name]).encode())
    salt_counts, n_slots = (
        json.loads(folder.read_file(name)) for name in (SALTS_FILE, SLOTS_FILE)
    )
    predictions_df = _deduplicate_by_packed_key(
        filter_valid_predictions(log).select(KEY, *BATCH_KEYS, PREDICTION)
    )
    joined_df = join_salted(predictions_df, _select_fares(trips), salt_counts, n_slots)
    time_filter = f"prediction_timestamp BETWEEN {PICKUP_TIME} AND {PICKUP_TIME} + INTERVAL {within_days:d} DAYS"
    matched_df = _deduplicate_by_packed_key(
        joined_df.where(time_filter).drop(*KEY_PARTS)
    )
    residuals_df = matched_df.withColumn("residual", residual(LABEL, PREDICTION))
    return write_to(residuals_df, warehouse.live_residuals, "label-stream")


def salts_of_hot_keys(trips: DataFrame) -> dict[str, int]:
    """Return the number of salts for each hot key, based on its distinct fare count."""
    counts_df = (
        _select_fares(trips)
        .distinct()
        .groupBy(*NATURAL_KEY)
        .count()
        .where(col("count") > FARES_PER_SALT)
    )
    counts_df = counts_df.select(surrogate_key(*KEY_PARTS).alias(KEY), "count")
    max_salts = get_shuffle_partitions(trips.sparkSession) * SALTS_PER_PARTITION
    hot_keys = counts_df.orderBy(desc("count"), KEY).take(MAX_HOT_KEYS)
    return {
        key: min(max_salts, math.ceil(count / FARES_PER_SALT))
        for key, count in hot_keys
    }


def join_salted(
    predictions_df: DataFrame,
    fares_df: DataFrame,
    salt_counts: Mapping[str, int],
    n_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Join predictions to fares by key. For keys in `salt_counts`, salt the fares and replicate predictions per salt.

    The cost of a stream-stream join is dominated by four state store calls per row. To reduce it, the keys, which must
    not be null, are hashed into `n_slots`, and distinct fares that arrive in a slot together are joined as one row.

    `fares_df` may hold the natural key columns instead of the surrogate key, as they are much cheaper to shuffle and
    store. A one-byte fingerprint of the key filters out most collisions within a slot, so the surrogate key is only
    recomputed to confirm candidate matches.
    """
    fare_key = col(KEY) if KEY in fares_df.columns else surrogate_key(*KEY_PARTS)
    salt_count_map = create_map(
        *map(lit, chain.from_iterable(salt_counts.items()))
    ).cast("map<string, int>")
    n_salts = when(
        col(KEY).isin(list(salt_counts)), salt_count_map[col(KEY)]
    ).otherwise(1)
    replicated_df = predictions_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted_df = fares_df.withColumn(KEY, fare_key).withColumn(
        "_salt", pmod(F.hash(LABEL), n_salts)
    )
    slot = (pmod(xxhash64(KEY), lit(n_slots)) + col("_salt")).alias("_slot")
    fingerprint = pmod(F.hash(KEY), lit(256))
    probe_df = replicated_df.select(
        *predictions_df.columns, slot, fingerprint.alias("_wanted_tag")
    ).withColumnRenamed(KEY, "_wanted_key")
    grouped_fares_df = bundle_by_key(
        salted_df.select(*fares_df.columns, fingerprint.alias("_tag"), slot), "_slot"
    )
    candidate_fares = inline(
        F.filter("bundle", lambda fare: fare["_tag"] == col("_wanted_tag"))
    )
    joined_df = (
        pack_keys(probe_df, ["_wanted_key"])
        .join(grouped_fares_df, "_slot")
        .select("*", candidate_fares)
    )
    matched_df = unpack_keys(joined_df, ["_wanted_key"]).where(
        fare_key == col("_wanted_key")
    )
    fare_cols = [name for name in fares_df.columns if name != KEY]
    return matched_df.withColumn(KEY, col("_wanted_key")).select(
        *predictions_df.columns, *fare_cols
    )


def track_daily_importance(
    requests: DataFrame, model: TreeEnsemble, warehouse: Warehouse
) -> DataStreamWriter:
    """Compute attributions for deduplicated requests and maintain totals per feature and `request_date`."""
    inputs_df = requests.select(
        "request_id", expr("date(requested_at) AS request_date"), *model.features
    )
    attributions_df = to_long_format(
        explain(deduplicate_stream(inputs_df, ["request_id"]), model),
        model.features,
        ["request_date"],
    )
    totals_df = aggregate_attributions(attributions_df, ["request_date", "feature"])
    return write_to(totals_df, warehouse.daily_importance, "request-stream", "update")


def _select_fares(trips: DataFrame) -> DataFrame:
    return filter_labelled(trips).where(has_key()).select(*NATURAL_KEY, LABEL)


def _compute_join_layout(history: DataFrame) -> dict[str, object]:
    """Compute the salt counts and slot count from historical trips, keyed by the file that stores each."""
    candidates_df, n_trips = _filter_hot_key_candidates(history)
    return {
        SALTS_FILE: salts_of_hot_keys(candidates_df),
        SLOTS_FILE: max(MIN_SLOTS, n_trips // TRIPS_PER_SLOT),
    }


def _filter_hot_key_candidates(trips: DataFrame) -> tuple[DataFrame, int]:
    """Return the trips that may have a hot key, and the total trip count.

    A hash bucket's trip count is an upper bound on the distinct fares of any key in it, and can be computed without
    shuffling keys or fares. If too many buckets exceed the threshold to collect them, all trips remain candidates.
    """
    n_buckets = max(MIN_SLOTS, estimate_input_bytes(trips) // BYTES_PER_BUCKET)
    bucket = when(has_key(), pmod(xxhash64(*NATURAL_KEY), lit(n_buckets)))
    hot_bucket = when(col("count") > FARES_PER_SALT, col("bucket"))
    # All other buckets are summed in the null group.
    bucket_counts = dict(
        trips.groupBy(bucket.alias("bucket"))
        .count()
        .groupBy(hot_bucket)
        .sum("count")
        .take(MAX_HOT_KEYS + 1)
    )
    if len(bucket_counts) > MAX_HOT_KEYS:
        return trips, trips.count()
    return trips.where(bucket.isin(list(bucket_counts))), sum(bucket_counts.values())


def _deduplicate_by_packed_key(stream_df: DataFrame) -> DataFrame:
    """Apply `deduplicate_stream` with the trip key packed to reduce shuffle and state size."""
    return unpack_keys(deduplicate_stream(pack_keys(stream_df, [KEY])), [KEY])
