"""Parquet tables with atomic commits, so an interrupted job never leaves a partial write.

A table is a folder of consecutively numbered batches. Spark writes each batch to a staging folder, and a single rename
commits it, so the file system must support atomic folder renames, as Spark's own streaming checkpoints require.
Committed batches are never modified or deleted. Each records the table state at that version, so a write only needs
the latest batch's metadata and its cost does not grow with the history. Concurrency is optimistic: a write fails if
another writer commits first.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import LongType, StructField, StructType

from fareloom.errors import SchemaError
from fareloom.folders import Folder
from fareloom.operators.keys import (
    get_latest_per_key,
    observe_keys,
    pack_keys,
    require_unique_keys,
    get_string_keys,
    unpack_keys,
)
from fareloom.runtime import PARQUET_CODEC, list_input_files

REPLACE, APPEND = "replace", "append"
COMPACTION_RATIO = 0.25
# Leading underscores hide these from Spark's Parquet reader.
BATCH_FILE, NAMES_FOLDER = "_batch.json", "_names"


class Batch(NamedTuple):
    """Metadata for one committed write and the resulting table state.

    At this version, the table consists of batches `base` through `number`. `base_bytes` is the size of the base batch,
    and `added_bytes` is the total size of the rest.
    """

    number: int = 0
    kind: str = APPEND
    name: str = ""
    base: int = 1
    base_bytes: int = 0
    added_bytes: int = 0
    schema: StructType = StructType()

    @classmethod
    def read(cls, folder: Folder) -> Batch:
        fields = json.loads(folder.read_file(BATCH_FILE))
        return cls(**fields | {"schema": StructType.fromJson(fields["schema"])})

    def write(self, folder: Folder) -> None:
        folder.write_file(
            BATCH_FILE,
            json.dumps(self._asdict() | {"schema": self.schema.jsonValue()}).encode(),
        )

    def followed_by(
        self, kind: str, name: str, n_bytes: int, schema: StructType
    ) -> Batch:
        number = self.number + 1
        if kind == REPLACE or number == 1:
            return Batch(number, kind, name, number, n_bytes, 0, schema)
        return Batch(
            number,
            kind,
            name,
            self.base,
            self.base_bytes,
            self.added_bytes + n_bytes,
            schema,
        )


def merge_schemas(
    current: StructType, incoming: StructType, widening: Collection[str] = ()
) -> StructType:
    """Return the current table schema with any new columns from the incoming batch appended.

    A type mismatch raises `SchemaError`, except that a column in `widening` may mix 32-bit and 64-bit integers.
    """
    fields = {field.name.lower(): field for field in current}
    for field in incoming:
        existing_field = fields.setdefault(field.name.lower(), field)
        current_type = existing_field.dataType.simpleString()
        incoming_type = field.dataType.simpleString()
        if existing_field.name in widening and {current_type, incoming_type} == {
            "int",
            "bigint",
        }:
            fields[field.name.lower()] = StructField(existing_field.name, LongType())
        elif current_type != incoming_type:
            raise SchemaError(
                f"{field.name} is {current_type} in the table but {incoming_type} in the batch"
            )
    return StructType(list(fields.values())).toNullable()


class Table:
    """A table that supports full overwrites, and appends by column name with schema evolution."""

    def __init__(self, folder: Folder, widening: Collection[str] = ()):
        self.folder = folder
        self.spark = folder.spark
        self.widening = widening
        self._known_version = 0

    @property
    def appended_files(self) -> str:
        """A glob matching all appended batches, for reading the table as a streaming source."""
        return (self.folder / "batch-*" / APPEND).path

    def version(self) -> int:
        """Return the latest batch number, or 0 if there is none. Exponential search avoids a directory listing."""
        number, step = self._known_version, 1
        while self._folder_of(number + step).exists():
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._folder_of(number + step).exists()
        self._known_version = number
        return number

    def exists(self) -> bool:
        return self.version() > 0

    def batches(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        return [self._batch(number) for number in range(1, self.version() + 1)]

    def appended_names(self, pattern: str) -> list[str]:
        """Return the names of the appended batches that match a glob, in ascending order."""
        return [
            name
            for name in map(unquote, (self.folder / NAMES_FOLDER).names(pattern))
            if self._number_of(name)
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Columns missing from a batch are null for its rows."""
        latest = self._latest()
        return self._scan(range(latest.base, latest.number + 1), latest.schema)

    def read_batch(self, name: str) -> DataFrame:
        """Read the appended batch with the given name."""
        number = self._number_of(name)
        return self._scan(
            range(number, number + 1) if number else range(0), self._latest().schema
        )

    def replace(
        self,
        df: DataFrame,
        folders_by: Mapping[str, Column] | None = None,
        based_on: int | None = None,
    ) -> None:
        """Atomically overwrite the table with `df`.

        `df` may be derived from the table itself. If the table has changed since the version `df` reads, this raises
        `FileExistsError` and commits nothing. Pass that version as `based_on` if `df` does not read the table's files
        directly. `folders_by` partitions the files into `name=value` subfolders without adding columns to the table.
        """
        folders_by = dict(folders_by or {})
        previous = self._batch(
            self._version_read_by(df) if based_on is None else based_on
        )
        self._require_latest(previous)
        df, tally = self._observe(df)
        with self.folder.staging() as staging_dir:
            df.withColumns(folders_by).write.partitionBy(*folders_by).parquet(
                staging_dir.path, compression=PARQUET_CODEC
            )
            self._publish(
                staging_dir, previous, REPLACE, "all", df.schema.toNullable(), tally
            )

    def append(self, df: DataFrame, name: str) -> bool:
        """Append a named batch, creating the table if needed. Return False if the batch is already committed."""
        previous = self._latest()
        if self._number_of(name):
            self._announce(previous)
            return False
        df, tally = self._observe(df)
        schema = merge_schemas(previous.schema, df.schema, self.widening)
        with self.folder.staging() as staging_dir:
            df.write.parquet((staging_dir / APPEND).path, compression=PARQUET_CODEC)
            self._publish(staging_dir, previous, APPEND, name, schema, tally)
        return True

    def append_each(self, df: DataFrame, name: Column) -> Iterator[str]:
        """Append one batch per value of `name`, in ascending order, yielding each name once it is committed.

        All batches are computed in a single pass over `df`. Batches already in the table are left unchanged.
        """
        previous = self._latest()
        schema = merge_schemas(previous.schema, df.schema, self.widening)
        with self.folder.staging() as partitioned_dir:
            writer = df.withColumn("batch_name", name).write.partitionBy("batch_name")
            writer.parquet(partitioned_dir.path, compression=PARQUET_CODEC)
            for subfolder in partitioned_dir.names("batch_name=*"):
                batch_name = unquote(subfolder.partition("=")[2])
                if not self._number_of(batch_name):
                    with partitioned_dir.temporary("batch") as staging_dir:
                        (partitioned_dir / subfolder).publish_as(staging_dir / APPEND)
                        previous = self._publish(
                            staging_dir,
                            previous,
                            APPEND,
                            batch_name,
                            schema,
                            tally=None,
                        )
                yield batch_name

    def _observe(self, df: DataFrame) -> tuple[DataFrame, Observation | None]:
        """Return the DataFrame to write and an optional observation that collects write metrics for `_check`."""
        return df, None

    def _check(
        self, staging_dir: Folder, schema: StructType, tally: Observation | None
    ) -> None:
        """Hook for validating staged files before they are committed."""

    def _announce(self, latest: Batch) -> None:
        """Hook called after every write, including one skipped because it was already committed."""

    def _folder_of(self, number: int) -> Folder:
        return self.folder / f"batch-{number:08d}"

    def _batch(self, number: int) -> Batch:
        return Batch.read(self._folder_of(number)) if number else Batch()

    def _latest(self) -> Batch:
        return self._batch(self.version())

    def _attempts(self, name: str) -> Folder:
        """Return the folder with an empty marker file for each batch number attempted under this name."""
        return self.folder / NAMES_FOLDER / quote(name, safe="")

    def _number_of(self, name: str) -> int | None:
        attempts = map(int, self._attempts(name).names())
        return next(
            (
                number
                for number in attempts
                if number <= self.version() and self._batch(number).name == name
            ),
            None,
        )

    def _version_read_by(self, df: DataFrame) -> int:
        """Return the latest version that `df` reads, or the current version if it reads none of this table's files."""
        batch_pattern = re.compile(
            re.escape(self.folder.uri.partition(":")[2].lstrip("/")) + r"/batch-(\d+)/"
        )
        versions = [
            int(match[1])
            for file in list_input_files(df)
            if (match := batch_pattern.search(unquote(file)))
        ]
        return max(versions) if versions else self.version()

    def _scan(self, batch_numbers: range, schema: StructType) -> DataFrame:
        if not batch_numbers:
            raise FileNotFoundError(
                f"no such rows have been published under {self.folder.path}"
            )
        paths = [
            (self.folder / f"batch-{pattern}").path
            for pattern in _build_batch_globs(batch_numbers)
        ]
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _require_latest(self, batch: Batch) -> None:
        if self.version() != batch.number:
            raise FileExistsError(
                f"another job wrote to {self.folder.path} in the meantime"
            )

    def _publish(
        self,
        staging_dir: Folder,
        previous: Batch,
        kind: str,
        name: str,
        schema: StructType,
        tally: Observation | None,
    ) -> Batch:
        self._check(staging_dir, schema, tally)
        self._require_latest(previous)
        batch = previous.followed_by(kind, name, staging_dir.n_bytes(), schema)
        batch.write(staging_dir)
        if kind == APPEND and not (self._attempts(name) / str(batch.number)).exists():
            self._attempts(name).write_file(str(batch.number), b"")
        staging_dir.publish_as(self._folder_of(batch.number))
        self._announce(batch)
        return batch


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null key, where an appended row replaces the row with the same key.

    The cost of an upsert is therefore proportional to the rows it changes. The table is compacted once at least
    `min_upserts` upserts add up to a quarter of the base size, which keeps reads cheap and bounds write amplification.
    A write with a null or duplicate key raises `KeyViolation` and commits nothing. Input from `with_key_counts`
    is validated during the write; any other input is validated by reading its keys back.
    """

    def __init__(self, folder: Folder, keys: Sequence[str], min_upserts: int = 16):
        super().__init__(folder)
        self.keys = list(keys)
        self.min_upserts = min_upserts

    def read(self) -> DataFrame:
        latest = self._latest()
        batch_numbers = range(latest.base, latest.number + 1)
        base_df = self._scan(batch_numbers[:1], latest.schema)
        if len(batch_numbers) == 1:
            return base_df
        batch_number_col = regexp_extract(
            "_metadata.file_path", rf"/batch-(\d+)/{APPEND}/[^/]*$", 1
        ).cast("int")
        changes_df = self._scan(batch_numbers[1:], latest.schema).withColumn(
            "_batch", batch_number_col
        )
        string_keys = get_string_keys(base_df, self.keys)
        old_df = pack_keys(base_df, string_keys).withColumn("_batch", lit(latest.base))
        new_df = pack_keys(changes_df, string_keys)

        def get_latest_records(df: DataFrame) -> DataFrame:
            return unpack_keys(
                get_latest_per_key(df, self.keys, ["_batch"]), string_keys
            )

        if len(batch_numbers) > 2 and latest.added_bytes >= latest.base_bytes:
            # With this many changes, an anti join against the base would shuffle most keys a second time.
            return get_latest_records(old_df.unionByName(new_df)).select(
                *latest.schema.names
            )
        unchanged_df = unpack_keys(
            old_df.join(new_df, self.keys, "left_anti"), string_keys
        )
        return unchanged_df.unionByName(
            get_latest_records(new_df) if len(batch_numbers) > 2 else changes_df
        ).select(*latest.schema.names)

    def append(self, df: DataFrame, name: str) -> bool:
        """Upsert a named batch."""
        appended = super().append(df, name)
        latest = self._latest()
        if (
            latest.number - latest.base >= self.min_upserts
            and latest.added_bytes >= COMPACTION_RATIO * latest.base_bytes
        ):
            self.replace(self.read())
        return appended

    def _observe(self, df: DataFrame) -> tuple[DataFrame, Observation | None]:
        return observe_keys(df, self.keys)

    def _check(
        self, staging_dir: Folder, schema: StructType, tally: Observation | None
    ) -> None:
        staged_df = self.spark.read.schema(schema).parquet(
            staging_dir.path, recursiveFileLookup=True
        )
        require_unique_keys(staged_df, self.keys, tally)


def _build_batch_globs(batch_numbers: range) -> list[str]:
    """Build globs for a range of batch numbers. Aligned blocks of 10, 100, etc. share one glob and thus one listing."""
    literals, wildcards, number = [], [], batch_numbers.start
    while number < batch_numbers.stop:
        wildcard_digits = max(
            digits
            for digits in range(8)
            if number % 10**digits == 0 and number + 10**digits <= batch_numbers.stop
        )
        (wildcards if wildcard_digits else literals).append(
            f"{number:08d}"[: 8 - wildcard_digits] + "?" * wildcard_digits
        )
        number += 10**wildcard_digits
    return literals + ["{" + ",".join(wildcards) + "}"] * bool(wildcards)
