"""Streaming Parquet sources, with helpers to deduplicate and group their rows."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import ArrayType, StructType

from fareloom.errors import SchemaError
from fareloom.sources.readers import conform_to_schema, check_file_schema

# Caps the micro-batch size, which limits the work lost on failure.
MAX_FILES_PER_BATCH = 10_000
# Bytes of rows that a task buffers before grouping them by key.
BYTES_BUNDLED = 128 * 2**20


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    optional: Collection[str] = (),
) -> DataFrame:
    """Stream Parquet files from a folder or glob using a declared schema.

    A file with a type mismatch, or missing a column that is not `optional`, fails the stream before its micro-batch
    is written. Each file's footer is validated by the task that reads its first row.
    """
    required_schema = StructType(
        [field for field in schema if field.name not in optional]
    )

    def validate_file_schemas(uris: pa.Array) -> pa.Array:
        for uri in uris.drop_null().to_pylist():
            if error := check_file_schema(uri, required_schema):
                raise SchemaError(error)
        return pa.repeat(True, len(uris))

    df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    if required_schema.fields:
        first_row_path = expr("if(_metadata.row_index = 0, _metadata.file_path, null)")
        df = df.where(
            arrow_udf(validate_file_schemas, "boolean").asNondeterministic()(
                first_row_path
            )
        )
    return conform_to_schema(df, schema, folder)


def deduplicate_stream(
    stream_df: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Drop duplicate rows regardless of how late they arrive, comparing `keys` if given and all columns otherwise.

    Streaming deduplication has no map-side combine, so each task drops exact duplicates locally first. This prevents
    a heavily duplicated row from overloading a single state partition.
    """
    return _deduplicate_within_partitions(stream_df).dropDuplicates(keys)


def bundle_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Group each micro-batch by a non-null integer `key` and collect its distinct rows into the `bundle` array column.

    This is stateless. A task whose input exceeds the buffer size may emit several rows per key.
    """
    value_schema = StructType(
        [field for field in stream_df.schema.toNullable() if field.name != key]
    )

    def group_batches(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        table = (
            table.group_by(table.column_names, use_threads=False)
            .aggregate([])
            .sort_by(key)
        )
        unique_keys, offsets = np.unique(table[key].to_numpy(), return_index=True)
        structs = table.select(value_schema.names).to_struct_array().combine_chunks()
        bundles = pa.ListArray.from_arrays(
            np.append(offsets, len(table)).astype(np.int32), structs
        )
        return pa.table({key: unique_keys, "bundle": bundles}).to_batches(10_000)

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            if (n_bytes := n_bytes + batch.nbytes) >= BYTES_BUNDLED:
                yield from group_batches(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield from group_batches(buffer)

    schema = (
        StructType()
        .add(key, stream_df.schema[key].dataType)
        .add("bundle", ArrayType(value_schema))
    )
    return (
        _deduplicate_within_partitions(stream_df)
        .repartition(key)
        .mapInArrow(group_partition, schema)
    )


def _deduplicate_within_partitions(stream_df: DataFrame) -> DataFrame:
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    # The state store compares bytes, so it treats -0.0 and 0.0 as distinct. Adding zero normalizes -0.0 to 0.0.
    normalized_doubles = {
        name: col(name) + 0.0 for name, dtype in stream_df.dtypes if dtype == "double"
    }
    return stream_df.withColumns(normalized_doubles).mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    )
