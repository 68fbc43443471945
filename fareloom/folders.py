"""Directory operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path or URI wrapper providing file operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toString()

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark,
            self._file_system.makeQualified(self._location).getParent().toString(),
        )

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._file_system.getContentSummary(self._location).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory does not exist."""
        entries = self._file_system.globStatus((self / pattern)._location) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_file(self, name: str) -> bytes:
        with closing(self._file_system.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(
            self._file_system.create((self / name)._location, False)
        ) as stream:
            stream.write(bytearray(content))

    def new_temporary(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._location)
        self._file_system.deleteOnExit(temp_dir._location)
        return temp_dir

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self.new_temporary(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._location, True)
            self._file_system.cancelDeleteOnExit(temp_dir._location)

    @contextmanager
    def creating(self) -> Iterator[Folder]:
        """Yield an empty staging directory and, on success, rename it to this path, which must not already exist."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        with self.parent.staging() as staging_dir:
            self._file_system.mkdirs(staging_dir._location)
            yield staging_dir
            staging_dir.publish_as(self)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique staging path hidden from readers. Unpublished files are deleted when the context exits."""
        staging_root = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_root / uuid.uuid4().hex
        finally:
            self._file_system.delete(staging_root._location, True)

    def publish_as(self, target: Folder) -> None:
        """Publish this staging directory by atomically renaming it to `target`."""
        if target.exists():
            raise FileExistsError(f"{target.path} was published by another writer")
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not publish {self.path} as {target.path}")
        if (target / self.name).exists():
            # A concurrent writer created the target first, so the rename nested this directory inside it. Roll back.
            self._file_system.rename((target / self.name)._location, self._location)
            raise FileExistsError(f"{target.path} was published by another writer")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path, since tasks cannot access Spark's Hadoop API."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
