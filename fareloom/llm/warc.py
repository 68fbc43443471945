"""Spark source and sink for web archives (WARC 1.1, ISO 28500) with one gzip member per record."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.folders import Folder
from fareloom.llm.files import creating_file, open_file, partition_file_name
from fareloom.llm.tasks import limit_arrow_batch_size
from fareloom.runtime import repartition_small_input

EXTENSION = ".warc.gz"
# WARC extension header that stores the page id.
PAGE_ID_HEADER = "WARC-Page-ID"
HEADER_SCHEMA = (
    "file string, offset long, n_bytes long, record_id string, record_type string, page_id long, url string, "
    "date string, refers_to_record string, payload_digest string, payload_bytes long"
)
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_INFO = b"software: fareloom\r\nformat: WARC File Format 1.1\r\n"
_URI_SAFE = "%/:=&?~#+!$,;'@()*[]"
_READ_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class WarcRecord:
    """A record's header `fields` and content `block`. A response's block holds the HTTP headers, then the payload."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def new(
        cls,
        record_type: str,
        file: str,
        offset: int,
        date: str,
        block: bytes,
        fields: dict[str, str | None],
    ) -> WarcRecord:
        """Create a record with an id derived from its location and content, so task retries produce the same id."""
        fields = {
            "WARC-Date": date,
            **{name: value for name, value in fields.items() if value is not None},
        }
        fields |= {
            "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
            "Content-Length": str(len(block)),
        }
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, repr((file, offset, record_type, fields))
        )
        return cls(
            {
                "WARC-Type": record_type,
                "WARC-Record-ID": f"<{record_id.urn}>",
                **fields,
            },
            block,
        )

    @classmethod
    def parse(cls, raw: bytes) -> WarcRecord:
        header, _, body = raw.partition(_BLANK_LINE)
        version, *lines = (
            header.decode().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
        )
        record = cls(
            {
                name: value.strip()
                for name, _, value in (line.partition(":") for line in lines)
            },
            body[:-4],
        )
        if not version.startswith("WARC/") or record.get("Content-Length") != str(
            len(body) - 4
        ):
            raise ValueError("a gzip member does not hold exactly one WARC record")
        return record

    def get(self, name: str) -> str | None:
        """Return a header field's value, matching the name case-insensitively."""
        if name in self.fields:
            return self.fields[name]
        return next(
            (
                value
                for key, value in self.fields.items()
                if key.lower() == name.lower()
            ),
            None,
        )

    @property
    def http_head(self) -> bytes:
        return b"".join(self.block.partition(_BLANK_LINE)[:2])

    @property
    def payload(self) -> bytes:
        return self.block.partition(_BLANK_LINE)[2]

    def member(self) -> bytes:
        header = "".join(f"{name}: {value}\r\n" for name, value in self.fields.items())
        return zlib.compress(
            f"WARC/1.1\r\n{header}\r\n".encode() + self.block + _BLANK_LINE, 3, wbits=31
        )


def write_archives(pages: DataFrame, path: str, fetched_at: dt.datetime) -> int:
    """Write one response record per row of `page_id`, `url` and `html` to a new folder and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if it is null. A null or empty URL becomes `about:blank`, invalid
    URI characters are percent-encoded, and a null id omits the page id header. Rows are not deduplicated. `fetched_at`
    is in UTC. Each partition is written as one archive, and the folder is committed atomically.
    """
    date = format_warc_date(fetched_at)

    def serialize_responses(
        rows: Iterable[dict], file_name: str, archive: pa.NativeFile
    ) -> Iterator[bytes]:
        for row in rows:
            payload = row["payload"] or b""
            block = _HTTP_HEAD % len(payload) + payload
            fields = {
                "WARC-Target-URI": quote(row["url"] or "about:blank", safe=_URI_SAFE),
                PAGE_ID_HEADER: row["page_id"],
                "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
                "Content-Type": "application/http;msgtype=response",
            }
            yield WarcRecord.new(
                "response", file_name, archive.tell(), date, block, fields
            ).member()

    payloads_df = repartition_small_input(
        pages.select(
            col("page_id").cast("string"),
            "url",
            col("html").cast("binary").alias("payload"),
        )
    )
    return write_members(
        limit_arrow_batch_size(payloads_df), path, date, serialize_responses
    )


def write_members(
    df: DataFrame,
    path: str,
    date: str,
    serialize: Callable[[Iterable[dict], str, pa.NativeFile], Iterator[bytes]],
) -> int:
    """Write one archive per non-empty partition: a new warcinfo record, then `serialize(rows, file_name, archive)`."""
    with Folder(df.sparkSession, path).creating() as staging_folder:
        folder_uri = staging_folder.uri

        def write_archive(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[start : start + 256]
                for batch in batches
                for start in range(0, len(batch), 256)
            )
            rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
            if (first_row := next(rows, None)) is None:
                return
            file_name = partition_file_name(EXTENSION)
            n_records = 0
            warcinfo_fields = {
                "WARC-Filename": file_name,
                "Content-Type": "application/warc-fields",
            }
            with creating_file(folder_uri, file_name) as archive:
                archive.write(
                    WarcRecord.new(
                        "warcinfo", file_name, 0, date, _ARCHIVE_INFO, warcinfo_fields
                    ).member()
                )
                for member in serialize(chain([first_row], rows), file_name, archive):
                    archive.write(member)
                    n_records += 1
            yield pa.record_batch({"n_records": [n_records]})

        return (
            df.mapInArrow(write_archive, "n_records long")
            .selectExpr("coalesce(sum(n_records), 0)")
            .first()[0]
        )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = False
) -> DataFrame:
    """Read the response and revisit records in a folder as `HEADER_SCHEMA` rows, optionally with the stored `payload`.

    `file`, `offset` and `n_bytes` locate the gzip member. For a response, `payload_digest` (base32 SHA-1) and
    `payload_bytes` are computed from the payload; a revisit has its declared digest and a null size. Each archive is
    streamed by a single task. A corrupt archive or a payload digest mismatch raises `ValueError`.
    """
    schema = StructType.fromDDL(HEADER_SCHEMA + ", payload binary" * with_payloads)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            for offset, n_bytes, record in scan_archive(file):
                if record.get("WARC-Type") in ("response", "revisit"):
                    rows.append(
                        {
                            "file": file,
                            "offset": offset,
                            "n_bytes": n_bytes,
                            **_extract_record_metadata(record),
                        }
                    )
                    buffered_bytes += n_bytes + len(record.block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(path)
    )
    return files_df.select("path").mapInArrow(read_partition, schema)


def scan_archive(uri: str) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield the offset, compressed size and parsed record of each gzip member in an archive."""
    with open_file(uri) as file:
        offset, buffer = 0, b""
        while buffer := buffer or file.read(_READ_BYTES):
            decompressor, chunks = zlib.decompressobj(wbits=31), []
            try:
                while buffer and not decompressor.eof:
                    chunks.append(decompressor.decompress(buffer))
                    buffer = (
                        decompressor.unused_data
                        if decompressor.eof
                        else file.read(_READ_BYTES)
                    )
            except zlib.error as error:
                raise ValueError(f"{uri} is damaged after byte {offset}") from error
            if not decompressor.eof:
                raise ValueError(f"{uri} ends within the record at byte {offset}")
            end = file.tell() - len(buffer)
            yield offset, end - offset, WarcRecord.parse(b"".join(chunks))
            offset = end


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_warc_date(timestamp_utc: dt.datetime) -> str:
    return f"{timestamp_utc:%Y-%m-%dT%H:%M:%S}Z"


def _extract_record_metadata(record: WarcRecord) -> dict:
    record_type = record.get("WARC-Type")
    page_id = record.get(PAGE_ID_HEADER)
    payload = record.payload
    algorithm, _, declared_digest = (
        record.get("WARC-Payload-Digest") or ""
    ).rpartition(":")
    digest = (
        sha1_base32(payload)
        if record_type == "response"
        else declared_digest.upper() or None
    )
    if (
        algorithm == "sha1"
        and len(declared_digest) == 32
        and declared_digest.upper() != digest
    ):
        raise ValueError(
            f"the payload of {record.get('WARC-Record-ID')} does not have its stated digest"
        )
    return {
        "record_id": record.get("WARC-Record-ID"),
        "record_type": record_type,
        "page_id": None if page_id is None else int(page_id),
        "url": record.get("WARC-Target-URI"),
        "date": record.get("WARC-Date"),
        "refers_to_record": (
            record.get("WARC-Refers-To") if record_type == "revisit" else None
        ),
        "payload_digest": digest,
        "payload_bytes": len(payload) if record_type == "response" else None,
        "payload": payload if record_type == "response" else None,
    }
