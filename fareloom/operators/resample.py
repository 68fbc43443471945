"""Sample each column of a table independently, with replacement.

Each sample is a position in the column's sorted values, which preserves the frequency of values and nulls and is
independent of source row order. Positions are resolved to values in one of two equivalent ways: a lookup in the
column's frequency table if it is small enough to send to every task, or otherwise a join to the ranked column.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)

from fareloom.functions.hashing import SEED, random_bits
from fareloom.operators.ordering import with_rank
from fareloom.runtime import cached, materialize

# Columns with at most this many distinct values are sampled from their frequency table, without a shuffle.
MAX_SHIPPED_VALUES = 200_000
ROWS_PER_TASK = 2_000_000


def resample_columns(
    source: DataFrame, n_rows: int | None = None, seed: int | str = SEED
) -> DataFrame:
    """Generate `n_rows` mock rows (default: the source row count) with a 1-based `row_no`.

    Each column keeps its type and marginal distribution, but correlations between columns are lost.
    """
    spark = source.sparkSession
    n_rows = source.count() if n_rows is None else n_rows
    if n_rows == 0:
        return source.limit(0).selectExpr("0L AS row_no", "*")
    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)
    row_numbers_df = spark.range(
        1, n_rows + 1, numPartitions=min(n_partitions, n_rows)
    ).toDF("row_no")
    return with_sampled_columns(
        row_numbers_df, "row_no", source, {name: name for name in source.columns}, seed
    )


def with_sampled_columns(
    df: DataFrame,
    row_id: str,
    source: DataFrame,
    output_names: Mapping[str, str],
    seed: int | str,
) -> DataFrame:
    """Add columns sampled from `source`, where `output_names` maps each source column to its output column."""
    population_size, frequencies = _collect_frequency_tables(
        source.select(*output_names)
    )
    if population_size == 0 and not df.isEmpty():
        raise ValueError("cannot draw values from an empty table")
    positions = {
        name: pmod(random_bits(f"{seed}:{name}", row_id), lit(max(population_size, 1)))
        for name in output_names
    }
    sampled_df = df
    for name, output_name in output_names.items():
        if name not in frequencies:
            ranked_df = _index_by_position(source, name).withColumnRenamed(
                name, output_name
            )
            sampled_df = (
                sampled_df.withColumn("_drawn", positions[name])
                .join(ranked_df, "_drawn")
                .drop("_drawn")
            )
    lookup_cols = {
        output_names[name]: _value_at_position(positions[name], table, source, name)
        for name, table in frequencies.items()
    }
    return sampled_df.withColumns(lookup_cols).select(
        *df.columns, *output_names.values()
    )


def _collect_frequency_tables(source: DataFrame) -> tuple[int, dict[str, pa.Table]]:
    """Return the row count and a frequency table, sorted by value, for each low-cardinality column."""
    names = source.columns
    # `grouping_id` sets one bit per column excluded from the grouping set; the first column is the most significant.
    grouping_ids = {
        name: 2 ** len(names) - 1 - 2 ** (len(names) - 1 - index)
        for index, name in enumerate(names)
    }
    grouped = source.groupingSets([[name] for name in names], *names)
    with cached(
        grouped.agg(F.grouping_id().alias("_set"), count("*").alias("_rows"))
    ) as counts_df:
        column_stats = (
            counts_df.groupBy("_set")
            .agg(count("*").alias("distinct"), F.sum("_rows").alias("rows"))
            .collect()
        )
        low_cardinality_ids = [
            stats["_set"]
            for stats in column_stats
            if stats["distinct"] <= MAX_SHIPPED_VALUES
        ]
        arrow_counts = counts_df.where(col("_set").isin(low_cardinality_ids)).toArrow()
    tables = {
        name: arrow_counts.filter(pc.field("_set") == grouping_id).sort_by(
            name, null_placement="at_start"
        )
        for name, grouping_id in grouping_ids.items()
        if grouping_id in low_cardinality_ids
    }
    return (column_stats[0]["rows"] if column_stats else 0), tables


def _value_at_position(
    position: Column, frequencies: pa.Table, source: DataFrame, name: str
) -> Column:
    values = frequencies[name].combine_chunks()
    cumulative_counts = np.cumsum(frequencies["_rows"].to_numpy())

    def look_up(positions: pa.Array) -> pa.Array:
        return values.take(
            np.searchsorted(cumulative_counts, positions.to_numpy(), side="right")
        )

    return arrow_udf(look_up, source.schema[name].dataType)(position)


def _index_by_position(source: DataFrame, name: str) -> DataFrame:
    values_df = materialize(
        source.select(name, monotonically_increasing_id().alias("_cell"))
    )
    return with_rank(values_df, [], [name, "_cell"]).select(
        expr("rank - 1 AS _drawn"), name
    )
