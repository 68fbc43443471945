"""Add lineage metadata to predictions, and query and compact the append-only prediction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, isnull, lit

from fareloom.functions.trips import surrogate_key
from fareloom.operators.features import NATURAL_KEY, has_key, filter_labelled
from fareloom.operators.joins import join_group_summary, join_lookup
from fareloom.operators.keys import get_latest_per_key
from fareloom.operators.metrics import error_metrics
from fareloom.schemas import KEY, KEY_PARTS, LABEL, PREDICTION

# Columns that identify a single scoring run of a model.
BATCH_KEYS = ("prediction_timestamp", "model_run_id")


def with_lineage(
    predictions: DataFrame, run_time: Column, model_uri: str, run_id: str
) -> DataFrame:
    """Add the prediction timestamp, model URI and model run ID to every row."""
    return predictions.withColumns(
        {
            "prediction_timestamp": run_time,
            "model_uri": lit(model_uri),
            "model_run_id": lit(run_id),
        }
    )


def prediction_date() -> Column:
    """Return the date of the prediction timestamp."""
    return expr("date(prediction_timestamp)")


def get_latest_version_predictions(log: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each trip's prediction from the highest of one model's `versions`, and the trip's log row count.

    Versions are compared numerically, and each run maps to its highest version. Ties are broken by the latest
    timestamp, then the highest prediction.
    """
    run_versions_df = versions.groupBy(col("run_id").alias("model_run_id")).agg(
        expr("max(int(version)) AS model_version")
    )
    keyed_df = log.where(isnotnull(KEY)).select(KEY, *BATCH_KEYS, PREDICTION)
    versioned_df = join_group_summary(keyed_df, run_versions_df, ["model_run_id"]).drop(
        "model_run_id"
    )
    order_by = ["model_version", "prediction_timestamp", PREDICTION]
    return get_latest_per_key(versioned_df, [KEY], order_by, {"n_logged": count("*")})


def get_latest_predictions(log: DataFrame) -> DataFrame:
    """Return each trip's latest finite prediction and the timestamp of its first, for batch or streaming input."""
    order_by = ["prediction_timestamp", PREDICTION, "model_run_id"]
    aggregates = {"first_predicted_at": F.min("prediction_timestamp")}
    return get_latest_per_key(
        filter_valid_predictions(log).select(KEY, *order_by),
        [KEY],
        order_by,
        aggregates,
    )


def filter_valid_predictions(log: DataFrame) -> DataFrame:
    """Return the log rows with a non-null key and a finite prediction."""
    return filter_labelled(log, PREDICTION).where(isnotnull(KEY))


def filter_unscored(features: DataFrame, log: DataFrame) -> DataFrame:
    """Return the feature rows whose key has no finite prediction in the log."""
    return features.join(
        filter_valid_predictions(log).select(KEY).distinct(), KEY, "left_anti"
    )


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Drop exact duplicates from the log. Rows with a null key are all kept, since mock trips can be identical."""
    return log.where(isnotnull(KEY)).distinct().unionByName(log.where(isnull(KEY)))


def summarize_compaction(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Summarize a log compaction by prediction date and model URI.

    Reports row counts before and after compaction, plus the trip count and mean prediction after it.
    """
    groups = [prediction_date().alias("prediction_date"), "model_uri"]
    before_counts_df = before_df.groupBy(*groups).agg(count("*").alias("n_before"))
    per_trip_df = after_df.groupBy(*groups, KEY).agg(
        count("*").alias("n_after"),
        count(PREDICTION).alias("n_fares"),
        F.sum(PREDICTION).alias("fare_sum"),
    )
    return (
        per_trip_df.unionByName(before_counts_df, allowMissingColumns=True)
        .groupBy("prediction_date", "model_uri")
        .agg(
            F.sum("n_before").alias("n_before"),
            F.sum("n_after").alias("n_after"),
            count(KEY).alias("n_trips"),
            expr("try_divide(sum(fare_sum), sum(n_fares)) AS mean_predicted_fare"),
        )
    )


def compute_logged_accuracy(log: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute error metrics per logged batch against actual fares, averaging the fares of trips that share a key."""
    fares_df = (
        filter_labelled(trips)
        .where(has_key())
        .groupBy(*NATURAL_KEY)
        .agg(avg(LABEL).alias(LABEL))
        .select(surrogate_key(*KEY_PARTS).alias(KEY), LABEL)
    )
    joined_df = join_lookup(log.select(KEY, *BATCH_KEYS, PREDICTION), fares_df, [KEY])
    metrics = error_metrics(LABEL, PREDICTION, "n", "mae", "rmse", "mean_residual")
    return (
        joined_df.groupBy(*BATCH_KEYS)
        .agg(count("*").alias("n_logged"), *metrics)
        .withColumnRenamed("n", "n_matched")
    )


def compute_prediction_shift(log: DataFrame, replayed: Column) -> DataFrame:
    """Compute the shift between finite logged predictions and `replayed` predictions for each batch."""
    abs_shift = F.abs(col("replayed") - col(PREDICTION))
    return (
        filter_labelled(log, PREDICTION)
        .withColumn("replayed", replayed)
        .groupBy(*BATCH_KEYS)
        .agg(
            count("*").alias("n"),
            avg(PREDICTION).alias("mean_logged"),
            avg("replayed").alias("mean_replayed"),
            avg(abs_shift).alias("mean_abs_shift"),
            F.max(abs_shift).alias("max_abs_shift"),
        )
    )
