"""Deduplicate web archives using WARC revisit records, and resolve revisits back to their original responses.

Only headers are shuffled. They are grouped by payload digest to select each payload's original, then repartitioned by
source archive. Each task copies an archive's retained responses without recompressing them.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct
from pyspark.sql.types import StructType

from fareloom.llm.files import open_file
from fareloom.llm.tasks import BATCH_BYTES, slice_by_size
from fareloom.llm.warc import (
    PAGE_ID_HEADER,
    WarcRecord,
    read_archives,
    format_warc_date,
    write_members,
)
from fareloom.operators.joins import join_lookup
from fareloom.runtime import materialize, scratch_scope

# WARC 1.1 profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def deduplicate_archives(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    written_at: dt.datetime,
    min_payload_bytes: int = 0,
) -> int:
    """Deduplicate the responses and revisits in `source_path` into the new folder `target_path`; return their count.

    Among responses with the same payload of at least `min_payload_bytes`, the one with the largest page id is kept as
    the original. Null ids rank lowest, and ties go to the larger URL, then the later file and offset. The other
    responses, and any existing revisits of that payload, are rewritten as revisits of the original. A revisit whose
    payload is not in `source_path` is copied unchanged.
    """
    with scratch_scope(spark):
        headers_df = materialize(read_archives(spark, source_path))
        eligible_df = headers_df.where(col("record_type") == "response").where(
            col("payload_bytes") >= min_payload_bytes
        )
        originals_df = eligible_df.groupBy("payload_digest").agg(
            F.max(
                struct("page_id", "url", "file", "offset", "record_id", "date")
            ).alias("original")
        )
        original_if_duplicate = expr(
            "if((original.file, original.offset) = (file, offset), null, original) AS original"
        )
        joined_df = join_lookup(headers_df, originals_df, ["payload_digest"])
        partitioned_df = joined_df.select(
            "file", "offset", "n_bytes", "payload_digest", original_if_duplicate
        ).repartition(headers_df.select("file").distinct().count() or 1, "file")
        return write_members(
            partitioned_df.sortWithinPartitions("file", "offset"),
            target_path,
            format_warc_date(written_at),
            _rewrite_records,
        )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit from `read_archives` with its original's `payload_bytes`, and `payload` if it was read.

    Adds `refers_to`, the original's page id. The original is matched by record id, falling back to the response with
    the same digest and the largest page id. These columns are null for unmatched revisits, and `refers_to` is null for
    responses. To avoid shuffling payloads, each revisit is joined to its original's location and reads the payload
    directly from the archive.
    """
    records_df = materialize(records_df)
    location_cols = (
        ["file", "offset", "n_bytes"] if "payload" in records_df.columns else []
    )
    responses_df, revisits_df = (
        records_df.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    original_agg = F.max(struct("page_id", "payload_bytes", *location_cols))
    by_record_id_df = responses_df.groupBy(
        col("record_id").alias("refers_to_record")
    ).agg(original_agg.alias("named"))
    by_digest_df = responses_df.groupBy("payload_digest").agg(
        original_agg.alias("equal")
    )
    id_joined_df = join_lookup(revisits_df, by_record_id_df, ["refers_to_record"])
    joined_df = join_lookup(
        id_joined_df, by_digest_df, ["payload_digest"], key_source=revisits_df
    )
    original = coalesce("named", "equal")
    resolved_df = joined_df.withColumns(
        {"payload_bytes": original["payload_bytes"], "refers_to": original["page_id"]}
    )
    if location_cols:
        resolved_df = _with_payloads(
            resolved_df.withColumn("original", original).drop(
                "payload", "named", "equal"
            )
        )
    return resolved_df.select(*records_df.columns, "refers_to").unionByName(
        responses_df, allowMissingColumns=True
    )


def _with_payloads(revisits_df: DataFrame) -> DataFrame:
    """Add the `payload` of each row's `original`, reading in size-bounded batches."""

    def fetch_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["payload_bytes"].fill_null(0).to_numpy(), BATCH_BYTES
            ):
                payloads = pa.array(
                    _read_payloads(batch["original"][row_slice].to_pylist()),
                    pa.binary(),
                )
                yield batch[row_slice].append_column("payload", payloads)

    sorted_df = revisits_df.sortWithinPartitions("original.file", "original.offset")
    return sorted_df.mapInArrow(
        fetch_payloads, StructType(list(revisits_df.schema)).add("payload", "binary")
    )


def _read_payloads(originals: Iterable[dict | None]) -> Iterator[bytes | None]:
    """Yield each original's payload, reading it only once for consecutive rows with the same original."""
    for uri, file_originals in groupby(
        originals, lambda original: original and original["file"]
    ):
        if uri is None:
            yield from file_originals
            continue
        with open_file(uri) as source:
            for byte_range, duplicates in groupby(
                file_originals, itemgetter("n_bytes", "offset")
            ):
                payload = WarcRecord.parse(
                    zlib.decompress(source.read_at(*byte_range), wbits=31)
                ).payload
                yield from (payload for _ in duplicates)


def _rewrite_records(
    rows: Iterable[dict], name: str, archive: pa.NativeFile
) -> Iterator[bytes]:
    for uri, file_rows in groupby(rows, itemgetter("file")):
        with open_file(uri) as source:
            for row in file_rows:
                member = source.read_at(row["n_bytes"], row["offset"])
                if row["original"]:
                    capture = WarcRecord.parse(zlib.decompress(member, wbits=31))
                    member = _build_revisit_record(
                        capture,
                        row["payload_digest"],
                        row["original"],
                        name,
                        archive.tell(),
                    ).member()
                yield member


def _build_revisit_record(
    capture: WarcRecord, digest: str, original: dict, file_name: str, offset: int
) -> WarcRecord:
    """Build a revisit record that refers to `original`, preserving the capture's URL, date and HTTP headers."""
    fields = {
        "WARC-Target-URI": capture.get("WARC-Target-URI"),
        PAGE_ID_HEADER: capture.get(PAGE_ID_HEADER),
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Truncated": "length",
        "Content-Type": capture.get("Content-Type"),
    }
    return WarcRecord.new(
        "revisit",
        file_name,
        offset,
        capture.get("WARC-Date"),
        capture.http_head,
        fields,
    )
