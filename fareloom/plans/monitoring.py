"""Data quality and drift queries for trips, the feature table and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fareloom.functions.schedule import week_start
from fareloom.models.scoring import recompute_node_covers
from fareloom.operators import monitoring, sketches
from fareloom.operators.drift import compute_psi
from fareloom.operators.features import has_key, filter_labelled, with_features
from fareloom.plans.common import load_trips_with_features, load_champion, read_tables
from fareloom.schemas import FEATURES, KEY_PARTS
from fareloom.sources.readers import read_table


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's minimum, maximum and frequency of missing values across all trips."""
    return monitoring.feature_ranges(
        load_trips_with_features(spark, data_dir), FEATURES
    )


def feature_bin_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 256 equal-frequency bins per feature from the labelled trips."""
    return sketches.approximate_bin_edges(
        filter_labelled(load_trips_with_features(spark, data_dir)), FEATURES
    )


def trip_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys, distinguishing exact duplicates from conflicting records."""
    return monitoring.find_key_collisions(read_table(spark, data_dir, "trips"))


def trip_key_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trip keys per pickup ZIP code and overall, to size the feature table."""
    trips_df = read_table(spark, data_dir, "trips").where(has_key())
    counts_df = sketches.approximate_key_counts(trips_df, KEY_PARTS, "pickup_zip")
    return counts_df.select(
        expr("if(is_total, 'all', 'zip') AS segment"),
        "pickup_zip",
        "n_rows",
        "approx_keys",
    )


def feature_store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day whose features are missing or stale in the feature table."""
    return monitoring.compute_store_freshness(
        *read_tables(spark, data_dir, "trips", "stored_features")
    )


def request_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request feature values outside the range observed in the labelled trips."""
    requests_df, trips_df = read_tables(spark, data_dir, "scoring_requests", "trips")
    return monitoring.find_out_of_range_values(
        requests_df, filter_labelled(with_features(trips_df)), FEATURES, "request_id"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weekly population stability index (PSI) for deduplicated requests against the trips."""
    requests_df, trips_df = read_tables(spark, data_dir, "scoring_requests", "trips")
    weekly_requests_df = requests_df.distinct().withColumn(
        "week_start", week_start("requested_at")
    )
    drift_df = compute_psi(
        weekly_requests_df, with_features(trips_df), FEATURES, "week_start"
    )
    return drift_df.withColumnRenamed("n", "n_requests")


def tree_cover_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current trips reaching each of the champion's tree nodes, alongside the node's training cover."""
    counts_df = recompute_node_covers(
        load_trips_with_features(spark, data_dir), load_champion(spark, data_dir).trees
    )
    return counts_df.withColumnsRenamed(
        {"n_rows": "n_trips", "rows_share": "trips_share"}
    )
