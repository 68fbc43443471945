"""Streaming I/O between Spark tasks and a shared file system, for formats that Spark has no writer for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext

from fareloom.folders import resolve_filesystem

_BUFFER_BYTES = 1 << 20


def partition_file_name(extension: str) -> str:
    """Return the current task's output file name. Names are stable across retries and sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{extension}"


@contextmanager
def creating_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, renamed to `name` on success so task attempts cannot interleave writes."""
    filesystem, folder = resolve_filesystem(folder_uri)
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)
