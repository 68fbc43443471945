"""Read and write schemas as JSON sidecar files next to the data they describe."""

from __future__ import annotations

import json

from pyspark.sql.types import StructType

from fareloom.folders import Folder


def write_schema(folder: Folder, schema: StructType, filename: str) -> None:
    folder.write_file(filename, schema.json().encode())


def read_schema(folder: Folder, filename: str) -> StructType:
    return StructType.fromJson(json.loads(folder.read_file(filename)))
