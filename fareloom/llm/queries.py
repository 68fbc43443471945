"""Predefined corpus queries over a data directory with `documents`, `labels`, `benchmark` and `pages` tables.

Each query applies one operator to a full table and reduces large outputs to checksums, so that runs can be compared.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fareloom.llm.decontamination import find_contamination
from fareloom.llm.jaccard import SimilaritySettings, find_near_duplicate_groups
from fareloom.llm.lm_scoring import score_documents
from fareloom.llm.packing import pack_documents
from fareloom.llm.pii import find_pii
from fareloom.llm.quality import (
    QualityModel,
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from fareloom.llm.revisits import deduplicate_archives, resolve_revisits
from fareloom.llm.suffix_dedup import remove_duplicate_substrings
from fareloom.llm.token_files import read_token_files, write_token_files
from fareloom.llm.tokenizing import tokenizer_path
from fareloom.llm.warc import read_archives, write_archives
from fareloom.runtime import materialize, create_scratch_folder, scratch_scope
from fareloom.sources.readers import table_path

N_FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
PATTERN_KINDS = ("email", "ip", "card", "phone")
# Pages have no timestamp. A fixed crawl time keeps the archives reproducible across runs.
CRAWL_TIME = dt.datetime(2024, 6, 3)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `N_FOLDS`, equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS).eqNullSafe(
        fold
    )


def train_quality_model(statistics: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on the labels in `data_dir`, excluding the test fold."""
    labels = read_corpus_table(statistics.sparkSession, data_dir, "labels")
    return fit_quality_model(statistics, labels.where(~in_fold(QUALITY_TEST_FOLD)))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens and add a checksum of each piece's token ids."""
    return pack_documents(
        docs, tokenizer_path("word_bpe_49k.json"), end_id=1
    ).withColumn("ids_crc32", crc32("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, its predicted class and whether its label was held out."""
    statistics = materialize(
        compute_document_statistics(read_corpus_table(spark, data_dir))
    )
    scored = score_quality(statistics, train_quality_model(statistics, data_dir))
    return scored.select(
        "doc_id", in_fold(QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remainder."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination: every (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, deduplicate payloads into revisit records, and read back each page's metadata."""
    deduplicated_path = (create_scratch_folder(spark, "archives") / "deduplicated").path
    with scratch_scope(spark):
        crawl_path = (create_scratch_folder(spark, "archives") / "crawl").path
        write_archives(
            read_corpus_table(spark, data_dir, "pages"), crawl_path, CRAWL_TIME
        )
        deduplicate_archives(spark, crawl_path, deduplicated_path, CRAWL_TIME)
    records = resolve_revisits(read_archives(spark, deduplicated_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for `PATTERN_KINDS`, which need no keyword."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        SimilaritySettings(width=3, threshold=Fraction(9, 10)),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on four fifths of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir), in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as byte-level token ids, and read back each document's offset, token count and checksum."""
    path = (create_scratch_folder(spark, "tokens") / "corpus").path
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
