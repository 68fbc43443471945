"""Exact ranks, running totals and order statistics within groups of any size.

A window processes a whole group in one task, so these operators use a per-group window only for a few megabytes of
input. Larger inputs are range-partitioned so that a large group spans many tasks, and each partition is then offset
by the totals of the preceding partitions. The partitions are materialized first, because range boundaries are sampled
and would differ if recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from fareloom.operators.joins import join_group_summary
from fareloom.runtime import fits_one_task, materialize

Order = Sequence[str | Column]


def with_rank(df: DataFrame, groups: Sequence[str], order_by: Order) -> DataFrame:
    """Add `group_size` and a 1-based `rank` within each group, sorted by `order_by`.

    End `order_by` with a unique column: rows that tie on every sort column cannot be split across tasks.
    """
    if fits_one_task(df):
        window = Window.partitionBy(*groups).orderBy(*order_by)
        return df.withColumns(
            {
                "rank": row_number().over(window).cast("long"),
                "group_size": count("*").over(_unbounded_frame(window)),
            }
        )
    sorted_df = _range_partition(df, groups, order_by).sortWithinPartitions(
        *groups, *order_by
    )
    partitioned_df = materialize(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    stats_df = partitioned_df.groupBy(*groups, "_slice").agg(
        F.min("_position").alias("_first"), count("*").alias("_rows")
    )
    window = Window.partitionBy(*groups).orderBy("_slice")
    offsets_df = stats_df.select(
        *groups,
        "_slice",
        (_sum_preceding("_rows", window) - col("_first") + 1).alias("_shift"),
        F.sum("_rows").over(_unbounded_frame(window)).alias("group_size"),
    )
    joined_df = join_group_summary(partitioned_df, offsets_df, [*groups, "_slice"])
    return joined_df.select(
        *df.columns, expr("_position + _shift AS rank"), "group_size"
    )


def with_running_totals(
    df: DataFrame, groups: Sequence[str], order_by: Order, amounts: Sequence[str]
) -> DataFrame:
    """For each amount, add its inclusive running total `<amount>_through` and its group total `<amount>_total`."""
    if fits_one_task(df):
        window = Window.partitionBy(*groups).orderBy(*order_by)
        running_totals = [
            F.sum(name).over(_cumulative_frame(window)).alias(f"{name}_through")
            for name in amounts
        ]
        return df.select("*", *running_totals, *_window_totals(amounts, window))
    partitioned_df = materialize(_range_partition(df, groups, order_by))
    subtotals_df = partitioned_df.groupBy(*groups, "_slice").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    group_window = Window.partitionBy(*groups).orderBy("_slice")
    offset_cols = [
        _sum_preceding(name, group_window).alias(f"_{name}_before") for name in amounts
    ]
    offsets_df = subtotals_df.select(
        *groups, "_slice", *offset_cols, *_window_totals(amounts, group_window)
    )
    local_window = _cumulative_frame(
        Window.partitionBy(*groups, "_slice").orderBy(*order_by)
    )
    running_totals = [
        (col(f"_{name}_before") + F.sum(name).over(local_window)).alias(
            f"{name}_through"
        )
        for name in amounts
    ]
    joined_df = join_group_summary(partitioned_df, offsets_df, [*groups, "_slice"])
    return joined_df.select(
        *df.columns, *running_totals, *[f"{name}_total" for name in amounts]
    )


def compute_value_ranks(
    df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with count `n`, cumulative count `n_through` and `n_total`."""
    counts_df = (
        df.where(isnotnull(value_col))
        .groupBy(*groups, value_col)
        .agg(count("*").alias("n"))
    )
    return with_running_totals(counts_df, groups, [value_col], ["n"])


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate `compute_value_ranks` output to the group's `rank`-th smallest value (1-based)."""
    return F.min(when(col("n_through") >= rank, col(value_col)))


def interpolated_percentile(value_col: str, fraction: float) -> Column:
    """Aggregate `compute_value_ranks` output to the exact percentile, using linear interpolation."""
    rank = floor((col("n_total") - 1) * fraction) + 1
    lower = value_at_rank(value_col, rank)
    upper = coalesce(value_at_rank(value_col, rank + 1), lower)
    return lower + (upper - lower) * ((F.max("n_total") - 1) * fraction % 1)


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Order, limit: int, output: str
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `output`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `limit` rows per task.
    """
    ranked_df = df.withColumn(
        output, row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    return ranked_df.where(col(output) <= limit)


def top_n_rows(df: DataFrame, order_by: Order, limit: int, output: str) -> DataFrame:
    """Return the top `limit` rows overall, numbered in `output`. Each task keeps only its local top `limit`."""
    top_df = df.orderBy(*order_by).limit(limit).sortWithinPartitions(*order_by)
    # A limit produces a single partition, so these IDs are consecutive from 0.
    return top_df.withColumn(output, expr("int(monotonically_increasing_id() + 1)"))


def _range_partition(
    df: DataFrame, groups: Sequence[str], order_by: Order
) -> DataFrame:
    return df.repartitionByRange(*groups, *order_by).withColumn(
        "_slice", spark_partition_id()
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_preceding(name: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _window_totals(amounts: Sequence[str], window: WindowSpec) -> list[Column]:
    return [
        F.sum(name).over(_unbounded_frame(window)).alias(f"{name}_total")
        for name in amounts
    ]
