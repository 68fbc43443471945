"""Single-pass Poisson bootstrap confidence intervals for groups of any size.

Rows are pre-aggregated into a fixed number of random buckets, and each resample assigns a Poisson weight to every
bucket (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012). In a small group nearly every row
gets its own bucket, so this reduces to the ordinary bootstrap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, lit, pmod

from fareloom.functions.hashing import SEED, random_bits

NUM_BUCKETS = 1_024
NUM_RESAMPLES = 1_000


def bootstrap_mae_interval(
    residuals: DataFrame,
    group_keys: Sequence[str],
    row_id: str,
    confidence: float = 0.95,
    min_rows: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Compute each group's row count `n`, exact `mae` and confidence interval (`mae_low`, `mae_high`).

    The interval is null for groups with fewer than `min_rows` rows.
    """
    tail_prob = (1 - confidence) / 2

    def compute_intervals(bucket_lists: pa.Array) -> pa.Array:
        weights = (
            np.random.default_rng(seed)
            .poisson(size=(NUM_BUCKETS, NUM_RESAMPLES))
            .astype(np.float64)
        )
        intervals = [
            (
                np.quantile(
                    _resampled_means(buckets.values, weights),
                    [tail_prob, 1 - tail_prob],
                )
                if buckets.is_valid
                else None
            )
            for buckets in bucket_lists
        ]
        return pa.array(intervals, pa.list_(pa.float64()))

    abs_error = F.abs("residual")
    group_stats = (
        residuals.groupBy(
            *group_keys,
            pmod(random_bits(seed, row_id), lit(NUM_BUCKETS)).alias("bucket"),
        )
        .agg(
            count("*").alias("n"),
            F.sum(abs_error).alias("total"),
            F.min(abs_error).alias("min"),
            F.max(abs_error).alias("max"),
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS n"),
            expr("sum(total) / sum(n) AS mae"),
            expr("min(min) AS min"),
            expr("max(max) AS max"),
            expr(
                f"if(sum(n) >= {min_rows:d}, sort_array(collect_list(struct(bucket, n, total))), null) AS buckets"
            ),
        )
    )
    # Clipping only corrects floating-point error: a mean always lies between the min and max of its inputs.
    return group_stats.withColumn(
        "ends", arrow_udf(compute_intervals, "array<double>")("buckets")
    ).select(
        *group_keys,
        "n",
        "mae",
        expr("if(ends IS NULL, null, greatest(min, least(max, ends[0]))) AS mae_low"),
        expr("if(ends IS NULL, null, greatest(min, least(max, ends[1]))) AS mae_high"),
    )


def _resampled_means(buckets: pa.StructArray, weights: np.ndarray) -> np.ndarray:
    bucket_ids, *bucket_stats = (field.to_numpy() for field in buckets.flatten())
    counts, totals = np.array(bucket_stats) @ weights[bucket_ids]
    return totals[counts > 0] / counts[counts > 0]
