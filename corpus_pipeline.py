"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and pack documents for training.

Each stage takes the previous stage's output and a data directory containing `labels` and `benchmark`. All stages
except packing preserve the input columns. Null text is treated as empty, ids may be null or duplicated, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fareloom.llm.decontamination import drop_contaminated
from fareloom.llm.jaccard import drop_near_duplicates
from fareloom.llm.pii import redact_pii
from fareloom.llm.quality import compute_document_statistics, drop_low_quality
from fareloom.llm.queries import (
    read_corpus_table,
    train_quality_model,
    build_training_pieces,
)
from fareloom.runtime import materialize_result
from fareloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop low-quality rows. Keep all if there are no labels."""
    return drop_low_quality(
        docs, train_quality_model(compute_document_statistics(docs), sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (5-word shingles, Jaccard 0.8). Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. No rows are dropped."""
    redacted = redact_pii(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into training sequences and return the pieces with their token ids."""
    return build_training_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in shared scratch space and deleted once the next is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return read_corpus_table(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args(argv)
    run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
