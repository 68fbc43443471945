"""Column names and declared schemas for the fare model's tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

KEY = "trip_sk"
LABEL = "fare_amount"
PREDICTION = "predicted_fare"
PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"

# Raw columns hashed, in this order, to build the trip's surrogate key.
KEY_PARTS = ("dropoff_zip", "pickup_zip", PICKUP_TIME)

# The model's inputs, in feature order.
FEATURE_TYPES = {
    "dropoff_zip": _INT,
    "pickup_zip": _INT,
    "trip_month": _INT,
    "trip_day": _INT,
    "trip_dow": _INT,
    "trip_pickup_hour": _INT,
    "trip_duration": _LONG,
    "trip_distance": _DOUBLE,
}
FEATURES = tuple(FEATURE_TYPES)
# Features stored as 64-bit integers but logged as 32-bit by jobs that downcast their input.
LONG_FEATURES = tuple(name for name, dtype in FEATURE_TYPES.items() if dtype == _LONG)

# Lineage metadata added to every logged prediction.
LINEAGE_COLUMNS = ("prediction_timestamp", "model_uri", "model_run_id")


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


TRIPS = _build_schema(
    tpep_pickup_datetime=_TIME,
    tpep_dropoff_datetime=_TIME,
    trip_distance=_DOUBLE,
    fare_amount=_DOUBLE,
    pickup_zip=_INT,
    dropoff_zip=_INT,
)
STORED_FEATURES = _build_schema(trip_sk=_TEXT, **FEATURE_TYPES)
ZONE_HOUR_FEATURES = _build_schema(
    pickup_zip=_INT, trip_pickup_hour=_INT, traffic_index=_DOUBLE, open_stands=_INT
)
SCORING_REQUESTS = _build_schema(
    request_id=_LONG,
    requested_at=_TIME,
    **{
        name: _LONG if dtype == _INT else dtype for name, dtype in FEATURE_TYPES.items()
    },
)
PREDICTION_LOG = _build_schema(
    **{
        name: _INT if dtype == _LONG else dtype for name, dtype in FEATURE_TYPES.items()
    },
    predicted_fare=_DOUBLE,
    prediction_timestamp=_TIME,
    model_uri=_TEXT,
    model_run_id=_TEXT,
    trip_sk=_TEXT,
)
EVAL_PAIRS = _build_schema(
    pair_id=_LONG, run_id=_TEXT, actual=_DOUBLE, predicted=_DOUBLE
)
ATTRIBUTIONS = _build_schema(
    model=_TEXT,
    instance_id=_LONG,
    feature=_TEXT,
    feature_value=_DOUBLE,
    shap_value=_DOUBLE,
    base_value=_DOUBLE,
)
MODEL_VERSIONS = _build_schema(
    model_name=_TEXT,
    version=_TEXT,
    run_id=_TEXT,
    created_at=_TIME,
    feature_names=ArrayType(_TEXT),
    description=_TEXT,
)
MODEL_ALIASES = _build_schema(model_name=_TEXT, alias_name=_TEXT, version=_TEXT)
MODEL_NODES = _build_schema(
    run_id=_TEXT,
    tree_id=_INT,
    node_id=_INT,
    tree_weight=_DOUBLE,
    feature=_TEXT,
    threshold=_DOUBLE,
    left_id=_INT,
    right_id=_INT,
    missing_left=BooleanType(),
    leaf_value=_DOUBLE,
    cover=_LONG,
)

SCHEMAS_BY_TABLE = {
    "trips": TRIPS,
    "stored_features": STORED_FEATURES,
    "zone_hour_features": ZONE_HOUR_FEATURES,
    "scoring_requests": SCORING_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "eval_pairs": EVAL_PAIRS,
    "attributions": ATTRIBUTIONS,
    "model_versions": MODEL_VERSIONS,
    "model_aliases": MODEL_ALIASES,
    "model_nodes": MODEL_NODES,
}
