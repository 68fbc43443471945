"""Tables registered in the session catalog so they can be queried by name from SQL."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from fareloom.errors import SchemaError
from fareloom.folders import Folder
from fareloom.runtime import (
    get_checkpoint_folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from fareloom.sources.tables import APPEND, Batch, KeyedTable, Table, merge_schemas

PARTITION_COLUMN = "log_batch"
# Table properties that record a catalog entry's backing folder and the last batch synced to it.
SOURCE_FOLDER = "fareloom.folder"
LISTED_VERSION = "fareloom.version"


class CatalogLog(Table):
    """A `Table` whose batches are registered in place as partitions of the catalog table `name`.

    Each batch is registered atomically. If a job fails between committing a batch and registering it, the next write
    or a retry syncs the catalog. SQL queries may see an empty table during an overwrite.
    Writes raise `FileExistsError` if `name` belongs to a different table.
    """

    def __init__(self, folder: Folder, name: str, widening: Collection[str] = ()):
        super().__init__(folder, widening)
        self.name = name

    def _check(
        self,
        staging_folder: Folder,
        schema: StructType,
        observation: Observation | None,
    ) -> None:
        metadata = _describe_table(self.spark, self.name)
        if (
            metadata
            and metadata["table_properties"].get(SOURCE_FOLDER) != self.folder.uri
        ):
            raise FileExistsError(
                f"{self.name} exists in the catalog and is not the log in {self.folder.path}"
            )

    def _announce(self, latest_batch: Batch) -> None:
        # The catalog cannot change a column's type later, so declare widenable columns as long up front.
        fields = [
            StructField(f.name, LongType()) if f.name in self.widening else f
            for f in latest_batch.schema
        ]
        ddl_clauses = f"""PARTITIONED BY ({PARTITION_COLUMN} string) LOCATION {_sql_literal((self.folder / "catalog").uri)}
                     TBLPROPERTIES ('{SOURCE_FOLDER}' = {_sql_literal(self.folder.uri)})"""
        _create_or_evolve_table(self.spark, self.name, StructType(fields), ddl_clauses)
        catalog_version = _get_listed_version(self.spark, self.name)
        alter_clauses = []
        if catalog_version < latest_batch.base:
            partitions = _run(self.spark, self.name, "SHOW PARTITIONS $table").collect()
            partition_values = [spec.partition("=")[2] for (spec,) in partitions]
            alter_clauses += [
                "DROP " + ", ".join(map(_partition_spec, partition_values))
            ] * bool(partition_values)
        new_partitions = [
            f"{_partition_spec(f'{batch_number}.{index}')} LOCATION {_sql_literal(folder.uri)}"
            for batch_number in range(
                max(catalog_version + 1, latest_batch.base), latest_batch.number + 1
            )
            for index, folder in enumerate(self._file_folders(batch_number))
        ]
        alter_clauses += ["ADD IF NOT EXISTS " + " ".join(new_partitions)] * bool(
            new_partitions
        )
        for clause in (
            *alter_clauses,
            f"SET TBLPROPERTIES ('{LISTED_VERSION}' = '{latest_batch.number}')",
        ):
            _run(self.spark, self.name, f"ALTER TABLE $table {clause}")
        self.spark.catalog.refreshTable(self.name)

    def _file_folders(self, batch_number: int) -> list[Folder]:
        batch_folder = self._folder_of(batch_number)
        return [
            batch_folder / name for name in batch_folder.names(f"{{{APPEND},*=*}}")
        ] or [batch_folder]


class CatalogKeyedTable(KeyedTable):
    """A keyed table exposed in the catalog as `name`, which may already exist as a plain Parquet table.

    Every write rewrites the full table and then switches its location to the new files, so SQL never sees superseded
    rows or partial writes. Upsert cost scales with table size, which suits batch jobs rather than streaming.
    """

    def __init__(self, folder: Folder, name: str, keys: Sequence[str]):
        super().__init__(folder, keys)
        self.name = name

    def exists(self) -> bool:
        return super().exists() or self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        if _get_listed_version(self.spark, self.name) < self.version():
            self._announce(self._latest())
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame, name: str) -> bool:
        """Upsert a batch idempotently."""
        with scratch_scope(self.spark):
            if self.exists():
                # Materialize because the batch is used twice, and a stateful micro-batch must be evaluated only once.
                df = materialize(df)
                df = (
                    self.read()
                    .join(df, self.keys, "left_anti")
                    .unionByName(df, allowMissingColumns=True)
                )
            self.replace(df)
        return True

    def _check(
        self,
        staging_folder: Folder,
        schema: StructType,
        observation: Observation | None,
    ) -> None:
        super()._check(staging_folder, schema, observation)
        if metadata := _describe_table(self.spark, self.name):
            if (
                metadata.get("provider", "").lower() != "parquet"
                or {"partition_columns", "num_buckets"} & metadata.keys()
            ):
                raise SchemaError(
                    f"{self.name} is not a plain Parquet table and can only be read"
                )
            merge_schemas(self.spark.table(self.name).schema, schema)

    def _announce(self, latest_batch: Batch) -> None:
        location_clause = (
            f"LOCATION {_sql_literal(self._folder_of(latest_batch.number).uri)}"
        )
        _create_or_evolve_table(
            self.spark, self.name, latest_batch.schema, location_clause
        )
        for clause in (
            location_clause,
            f"TBLPROPERTIES ('{LISTED_VERSION}' = '{latest_batch.number}')",
        ):
            _run(self.spark, self.name, f"ALTER TABLE $table SET {clause}")


def append_to_catalog(df: DataFrame, table: str) -> None:
    """Append by column name to a table of any format, creating it on first use.

    New columns are added to the table, missing columns are filled with nulls, and a type change raises
    `SchemaError`. Atomicity and idempotency depend on the table format; `CatalogLog` guarantees both
    for plain Parquet.
    """
    schema = _create_or_evolve_table(df.sparkSession, table, df.schema.toNullable())
    input_cols = {name.lower() for name in df.columns}
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name.lower() not in input_cols
    }
    df.withColumns(null_cols).select(
        *df.sparkSession.table(table).columns
    ).write.insertInto(table)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a database in shared scratch space, yield its name, and drop it with its tables on exit."""
    with get_checkpoint_folder(spark).temporary("database") as folder:
        name = _create_database(folder)
        try:
            yield name
        finally:
            spark.sql(f"DROP DATABASE {name} CASCADE")


def run_in_scratch_database(
    spark: SparkSession, compute: Callable[[str], DataFrame]
) -> DataFrame:
    """Call `compute` with the name of a new database in shared scratch space and return its result.

    An in-memory catalog is discarded when the application exits, so the database is kept and the result is read in
    place. A metastore would persist the database, so the result is materialized and the database is dropped.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        return compute(_create_database(create_scratch_folder(spark, "database")))
    with scratch_database(spark) as name:
        return materialize(compute(name))


def _create_database(folder: Folder) -> str:
    name = f"scratch_{uuid.uuid4().hex}"
    folder.spark.sql(f"CREATE DATABASE {name} LOCATION {_sql_literal(folder.uri)}")
    return name


def _create_or_evolve_table(
    spark: SparkSession, table: str, schema: StructType, ddl_clauses: str = ""
) -> StructType:
    """Create the table or add any missing columns, and return the merged schema."""
    _run(
        spark,
        table,
        f"CREATE TABLE IF NOT EXISTS $table ({schema.toDDL()}) USING parquet {ddl_clauses}",
    )
    current_schema = spark.table(table).schema
    merged_schema = merge_schemas(current_schema, schema)
    if new_fields := merged_schema.fields[len(current_schema) :]:
        _run(
            spark,
            table,
            f"ALTER TABLE $table ADD COLUMNS ({StructType(new_fields).toDDL()})",
        )
    return merged_schema


def _describe_table(spark: SparkSession, table: str) -> dict:
    """Return the table's catalog metadata, or an empty dict if the table does not exist."""
    if not spark.catalog.tableExists(table):
        return {}
    return {"table_properties": {}} | json.loads(
        _run(spark, table, "DESCRIBE EXTENDED $table AS JSON").first()[0]
    )


def _get_listed_version(spark: SparkSession, table: str) -> int:
    return int(
        _describe_table(spark, table).get("table_properties", {}).get(LISTED_VERSION, 0)
    )


def _run(spark: SparkSession, table: str, statement: str) -> DataFrame:
    return spark.sql(
        statement.replace("$table", f"IDENTIFIER({_sql_literal(table)})", 1)
    )


def _partition_spec(value: str) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = {_sql_literal(value)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
