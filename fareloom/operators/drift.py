"""Measure feature drift against a baseline with the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    zip_with,
)

from fareloom.functions.numeric import count_cut_points_below, double_array
from fareloom.operators.features import feature_name, unpivot_features
from fareloom.operators.ordering import with_running_totals

# Values are assigned to bins 0 to 9 by the baseline deciles; missing values go in an extra final bin.
VALUE_BINS = 10
# Lower bound applied to bin fractions before taking logarithms, so an empty bin gives a large but finite PSI.
MIN_BIN_FRACTION = 0.0001


class DecileProfile(NamedTuple):
    """A feature's distinct decile cut points and the fraction of baseline rows in each bin."""

    cuts: list[float]
    shares: list[float]


def compute_psi(
    rows: DataFrame, baseline: DataFrame, features: Sequence[str], period: str
) -> DataFrame:
    """Compute the row count `n` and population stability index `psi` against `baseline`, per `period` and feature.

    PSI is the sum over bins of `(actual - expected) * ln(actual / expected)`, and is 0 for identical distributions.
    """
    profiles = compute_decile_profiles(baseline, features)
    bins = [
        coalesce(count_cut_points_below(name, profile.cuts), lit(VALUE_BINS))
        for name, profile in zip(features, profiles)
    ]
    bin_counts_sql = ", ".join(
        f"count_if(bin = {bin_no})" for bin_no in range(VALUE_BINS + 1)
    )
    counts = (
        rows.select(period, posexplode(array(*bins)).alias("feature_no", "bin"))
        .groupBy(period, "feature_no")
        .agg(F.count("*").alias("n"), expr(f"array({bin_counts_sql}) AS counts"))
    )
    expected = array(*[double_array(profile.shares) for profile in profiles])[
        col("feature_no")
    ]
    psi = aggregate(
        zip_with("counts", expected, _psi_term), lit(0.0), lambda acc, term: acc + term
    )
    return counts.select(period, feature_name(features), "n", psi.alias("psi"))


def compute_decile_profiles(
    baseline: DataFrame, features: Sequence[str]
) -> list[DecileProfile]:
    """Compute exact decile profiles in one scan, collecting at most nine values per feature to the driver."""
    counts = (
        unpivot_features(baseline, features)
        .groupBy("feature_no", "feature_value")
        .agg(F.count("*").alias("rows"), F.count("feature_value").alias("present"))
    )
    running_totals = with_running_totals(
        counts, ["feature_no"], ["feature_value"], ["rows", "present"]
    )
    deciles_before = (
        f"{VALUE_BINS} * (present_through - present) div greatest(present_total, 1)"
    )
    deciles_after = f"least({VALUE_BINS} * present_through div greatest(present_total, 1), {VALUE_BINS - 1})"
    cut_points = sorted(
        running_totals.where(f"{deciles_after} > {deciles_before}").collect(),
        key=lambda row: row.feature_value,
    )
    return [
        _build_profile([row for row in cut_points if row.feature_no == index], baseline)
        for index in range(len(features))
    ]


def _build_profile(cut_points: Sequence[Row], baseline: DataFrame) -> DecileProfile:
    if not cut_points:
        return DecileProfile(
            [], [0.0] * VALUE_BINS + [0.0 if baseline.isEmpty() else 1.0]
        )
    n_non_null = cut_points[0].present_total
    n_rows = cut_points[0].rows_total
    # Duplicate deciles produce fewer cut points, which leaves the unused bins empty.
    cum_counts = (
        [row.present_through for row in cut_points]
        + [n_non_null] * (VALUE_BINS - len(cut_points))
        + [n_rows]
    )
    bin_fractions = [
        (end - start) / n_rows for start, end in pairwise([0, *cum_counts])
    ]
    return DecileProfile([row.feature_value for row in cut_points], bin_fractions)


def _psi_term(count: Column, expected: Column) -> Column:
    actual = greatest(count / col("n"), lit(MIN_BIN_FRACTION))
    expected = greatest(expected, lit(MIN_BIN_FRACTION))
    return (actual - expected) * log(actual / expected)
