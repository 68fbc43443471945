from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from fareloom.runtime import get_checkpoint_folder, materialize
from tests.llm.corpus import (
    apply_random_edits,
    make_docs_df,
    make_edge_case_docs,
    load_reference_tokenizer,
    make_random_text,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and its texts by document ID.

    Documents 0-59 are clean, 100-129 are low quality and 200-202 are exact or near duplicates.
    Document 300 contains a benchmark item and 400 contains a fake email address.
    """
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: make_random_text(rng, rng.randrange(100, 300)) for n in range(60)}
    benchmark_text = make_random_text(rng, 30)
    texts |= {
        n: make_random_text(rng, 150).upper().replace(" ", "!! ")
        for n in range(100, 130)
    }
    texts |= {
        200: texts[1],
        201: apply_random_edits(rng, texts[2], 1),
        202: apply_random_edits(rng, texts[2], 1),
    }
    texts |= {
        300: f"{make_random_text(rng, 90)} {benchmark_text} {make_random_text(rng, 90)}",
        400: f"{make_random_text(rng, 200)} jo@mail.example.com",
    }
    docs_df = make_docs_df(spark, texts.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labeled_ids = [*range(50), *range(100, 120)]
    labels = pa.table(
        {"doc_id": labeled_ids, "quality": [int(n < 100) for n in labeled_ids]}
    )
    pq.write_table(labels, data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir), texts


def test_each_stage_affects_only_targeted_documents(spark, planted):
    data_dir, texts = planted
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(100, 130), range(200, 203), [300], []]
    ):
        result_df = materialize(stage(spark, docs_df, data_dir))
        expected_ids -= set(dropped_ids)
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(row.doc_id for row in result_df.collect()) == sorted(expected_ids)
        docs_df = result_df
    for doc_id, text, n_chars in collect_rows(
        docs_df.select("doc_id", "text", "n_chars")
    ):
        assert text == texts[doc_id].replace(
            "jo@mail.example.com", "[EMAIL]"
        ) and n_chars == len(text)


def test_pipeline_packs_retained_documents_and_leaves_one_checkpoint(
    spark, planted, tmp_path
):
    data_dir, texts = planted
    tokenizer = load_reference_tokenizer("word_bpe_49k.json")
    checkpoints_before = set(get_checkpoint_folder(spark).names())
    corpus_pipeline.main([data_dir, str(tmp_path / "pieces")])
    token_counts = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "pieces")).groupBy("doc_id").sum("length")
        )
    )
    expected_texts = {
        n: texts[n].replace("jo@mail.example.com", "[EMAIL]") for n in [*range(60), 400]
    }
    assert token_counts == {
        doc_id: len(tokenizer.encode(text).ids) + 1
        for doc_id, text in expected_texts.items()
    }
    assert len(set(get_checkpoint_folder(spark).names()) - checkpoints_before) == 1


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_edge_cases_and_empty_input(spark, planted, name, stage):
    data_dir, docs = planted[0], make_edge_case_docs()
    result_df = stage(spark, make_docs_df(spark, docs), data_dir)
    n_documents = (
        result_df.where("start = 0").count() if name == "packing" else result_df.count()
    )
    assert n_documents == len(docs) - (3 if name == "near_duplicates" else 0)
    assert collect_rows(stage(spark, make_docs_df(spark, []), data_dir)) == []
