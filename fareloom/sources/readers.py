"""Read catalog tables and Parquet folders and validate them against declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fareloom import schemas
from fareloom.errors import SchemaError
from fareloom.folders import resolve_filesystem
from fareloom.functions.numeric import finite_sql, quoted
from fareloom.runtime import list_input_files, create_local_dataframe


def open_source(spark: SparkSession, source: str) -> DataFrame:
    """Read `source` without validation: as a Parquet path if it contains a slash, otherwise as a catalog table."""
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def read_source(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read the declared columns of a source, validated and normalized by `conform_to_schema`.

    Spark infers a folder's schema from a single file, so every Parquet footer is validated on the executors.
    """
    raw_df = open_source(spark, source)
    conformed_df = conform_to_schema(raw_df, schema, source)
    if "/" in source and len(files := list_input_files(raw_df)) > 1:

        def find_first_error(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            errors = (
                check_file_schema(uri, schema)
                for batch in batches
                for uri in batch["uri"].to_pylist()
            )
            yield pa.record_batch(
                {"problem": pa.array([next(filter(None, errors), None)], pa.string())}
            )

        errors_df = create_local_dataframe(spark, zip(files), "uri string").mapInArrow(
            find_first_error, "problem string"
        )
        if error := errors_df.selectExpr("min(problem)").first()[0]:
            raise SchemaError(error)
    return conformed_df


def check_file_schema(uri: str, schema: StructType) -> str | None:
    """Return an error message if a Parquet file does not match `schema`, else None. Partition columns are skipped."""
    filesystem, path = resolve_filesystem(unquote(uri))
    file_fields = [
        field
        for field in pq.read_schema(path, filesystem=filesystem)
        if field.name in schema.names
    ]
    actual_types = {
        field.name: from_arrow_type(field.type, prefer_timestamp_ntz=True)
        for field in file_fields
    }
    return _describe_schema_mismatch(
        actual_types, [field for field in schema if f"/{field.name}=" not in path], path
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `schemas.SCHEMAS_BY_TABLE` from `data_dir`."""
    return read_source(
        spark, table_path(data_dir, name), schemas.SCHEMAS_BY_TABLE[name]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "the input"
) -> DataFrame:
    """Select the declared columns by name, replacing NaN and infinity with null and casting timestamps to NTZ.

    Raises `SchemaError` for a missing column or type mismatch, which the Parquet reader would otherwise fill with
    nulls or fail on mid-job. Undeclared columns are never read.
    """
    if error := _describe_schema_mismatch(
        {field.name: field.dataType for field in df.schema}, schema.fields, source
    ):
        raise SchemaError(error)
    return df.selectExpr(
        *[f"{_normalize_field_sql(field)} AS {quoted(field.name)}" for field in schema]
    )


def _describe_schema_mismatch(
    actual: dict[str, DataType], expected: list[StructField], source: str
) -> str | None:
    mismatches = [
        mismatch
        for field in expected
        if (mismatch := _describe_field_mismatch(field, actual.get(field.name)))
    ]
    return (
        f"{source} does not match its schema: {'; '.join(mismatches)}"
        if mismatches
        else None
    )


def _describe_field_mismatch(
    field: StructField, actual_type: DataType | None
) -> str | None:
    if actual_type is None:
        return f"{field.name} is absent"
    if actual_type == field.dataType or (
        actual_type == TimestampType() and field.dataType == TimestampNTZType()
    ):
        return None
    return f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"


def _normalize_field_sql(field: StructField) -> str:
    if field.dataType == DoubleType():
        return finite_sql(field.name)
    if field.dataType == TimestampNTZType():
        return f"cast({quoted(field.name)} AS timestamp_ntz)"
    return quoted(field.name)
