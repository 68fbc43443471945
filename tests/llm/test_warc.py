from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql.functions import col, lit

from fareloom.llm import queries
from fareloom.llm.revisits import (
    IDENTICAL_PAYLOAD_PROFILE,
    deduplicate_archives,
    resolve_revisits,
)
from fareloom.llm.warc import read_archives, scan_archive, write_archives
from fareloom.runtime import create_local_dataframe
from tests.llm.corpus import to_row_counter
from tests.support import collect_rows

# Synthetic pages, including a payload that looks like a WARC record and a URL that attempts header injection.
PAGE = "<p>héllo 🙂</p>" * 20
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "https://a.example/1", PAGE),
    (9, "https://a.example/ü\r\nWARC-Type: revisit", PAGE),
    (10, None, PAGE),
    (10, None, PAGE),
    (None, "https://a.example/2", PAGE),
    (3, "", None),
    (4, "https://b.example/", ""),
    (5, "https://c.example/", TRICKY),
    (5, "https://c.example/", "".join(f"{n:x} " for n in range(300_000))),
]


def write_deduplicated_warc(spark, base_dir, pages, **options) -> str:
    pages_df = create_local_dataframe(
        spark, pages, "page_id long, url string, html string"
    ).repartition(3)
    pages_df = pages_df.select("*", lit(0).alias("payload"), lit(0).alias("offset"))
    raw_path = str(base_dir / "raw crawl")
    deduped_path = str(base_dir / "deduplicated")
    assert write_archives(pages_df, raw_path, queries.CRAWL_TIME) == len(pages)
    assert deduplicate_archives(
        spark, raw_path, deduped_path, queries.CRAWL_TIME, **options
    ) == len(pages)
    return deduped_path


def test_dedup_stores_each_payload_once_and_all_pages_resolve(any_spark, tmp_path):
    records_df = resolve_revisits(
        read_archives(
            any_spark,
            write_deduplicated_warc(any_spark, tmp_path, PAGES),
            with_payloads=True,
        )
    )
    refers_to = [10, 10, 10, None, 10, 4, None, None, None]
    assert to_row_counter(
        records_df.select(
            "page_id", "payload", "payload_bytes", "record_type", "refers_to"
        )
    ) == to_row_counter(
        (
            page_id,
            payload := (html or "").encode(),
            len(payload),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(PAGES, refers_to)
    )
    assert records_df.select("record_id").distinct().count() == len(PAGES)


def test_revisit_with_missing_original_stays_unresolved(spark, tmp_path):
    records_df = read_archives(
        spark, write_deduplicated_warc(spark, tmp_path, PAGES[:7]), with_payloads=True
    )
    is_revisit = col("record_type") == "revisit"
    revisits_df = resolve_revisits(
        records_df.where(is_revisit | (col("page_id") == 4))
    ).where(is_revisit)
    assert to_row_counter(
        revisits_df.select("refers_to", "payload_bytes", "payload")
    ) == {(None, None, None): 4, (4, 0, b""): 1}


def test_archives_are_standard_gzip_with_valid_headers_and_truncation_is_detected(
    spark, tmp_path
):
    write_deduplicated_warc(spark, tmp_path, PAGES)
    files = sorted((tmp_path / "deduplicated").iterdir())
    assert all(
        gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        for file in files
    )
    records_by_id = {
        record.get("WARC-Record-ID"): record
        for file in files
        for *_, record in scan_archive(f"file:{file}")
    }
    revisits = [
        record
        for record in records_by_id.values()
        if record.get("WARC-Type") == "revisit"
    ]
    assert len(revisits) == 5
    for revisit in revisits:
        original = records_by_id[revisit.get("WARC-Refers-To")]
        assert (
            revisit.payload == b""
            and revisit.get("WARC-Profile") == IDENTICAL_PAYLOAD_PROFILE
        )
        assert revisit.get("warc-payload-digest") == original.get("WARC-Payload-Digest")
        assert revisit.get("WARC-Refers-To-Target-URI") == original.get(
            "WARC-Target-URI"
        )
    (tmp_path / "cut").write_bytes(files[0].read_bytes()[:-3])
    with pytest.raises(ValueError, match="ends within"):
        list(scan_archive(f"file:{tmp_path / 'cut'}"))


def test_dedup_skips_payloads_below_min_size_and_is_idempotent(spark, tmp_path):
    first_path = write_deduplicated_warc(spark, tmp_path, PAGES, min_payload_bytes=1)
    second_path = str(tmp_path / "again")
    deduplicate_archives(
        spark, first_path, second_path, queries.CRAWL_TIME, min_payload_bytes=1
    )
    first_counts, second_counts = (
        to_row_counter(
            resolve_revisits(read_archives(spark, path)).select(
                "page_id", "record_type", "refers_to"
            )
        )
        for path in (first_path, second_path)
    )
    assert (
        first_counts == second_counts
        and first_counts[3, "response", None] == first_counts[4, "response", None] == 1
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        collect_rows(
            resolve_revisits(
                read_archives(spark, write_deduplicated_warc(spark, tmp_path, []))
            )
        )
        == []
    )


def test_archived_pages_query_matches_reference_digests(spark, sample_dir):
    pages = sorted(
        collect_rows(
            queries.read_corpus_table(spark, sample_dir, "pages").select(
                "page_id", "html"
            )
        )
    )
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = []
    for page_id, html in pages:
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        type_and_reference = (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_reference))
    assert to_row_counter(queries.archived_pages(spark, sample_dir)) == to_row_counter(
        expected
    )
