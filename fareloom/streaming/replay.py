"""Replay existing tables through a streaming job, to backfill it or validate it against a batch job."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fareloom.runtime import (
    estimate_input_bytes,
    list_input_files,
    create_scratch_folder,
    get_shuffle_partitions,
    run_concurrently,
)
from fareloom.sources.readers import read_source
from fareloom.streaming.inputs import MAX_FILES_PER_BATCH, read_stream
from fareloom.streaming.outputs import run_streams

# Each state partition writes files in every micro-batch, so small replays use fewer than the session default.
BYTES_PER_STATE_PARTITION = 2**20


def replay_tables(
    spark: SparkSession,
    tables: Mapping[str, StructType],
    job: Callable[..., DataStreamWriter | list[DataStreamWriter]],
    batches: int = 3,
) -> None:
    """Run `job` to completion with one stream per Parquet path in `tables`, in at least `batches` micro-batches."""
    sources = run_concurrently(
        spark,
        *[
            partial(_read_parquet_stream, spark, path, schema, batches)
            for path, schema in tables.items()
        ],
    )
    streams, sizes = zip(*sources)
    n_partitions = min(
        get_shuffle_partitions(spark),
        1 + math.ceil(sum(sizes) / BYTES_PER_STATE_PARTITION),
    )
    writers = job(*streams)
    run_streams(
        spark,
        writers if isinstance(writers, list) else [writers],
        state_partitions=n_partitions,
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batches: int
) -> tuple[DataFrame, int]:
    """Return a stream over the table and the table's estimated size in bytes.

    Micro-batches consist of whole files, so a table with too few files is first copied into smaller ones.
    """
    df = read_source(spark, path, schema)
    if len(list_input_files(df)) < batches:
        path = (create_scratch_folder(spark, "replay") / "data").path
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = max(
        1, min(len(list_input_files(df)) // batches, MAX_FILES_PER_BATCH)
    )
    # `read_source` has already validated every file.
    return read_stream(
        spark, path, schema, files_per_batch, optional=schema.names
    ), estimate_input_bytes(df)
