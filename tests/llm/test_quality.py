from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import quality, queries
from fareloom.llm.text_statistics import STATISTIC_NAMES
from fareloom.runtime import create_local_dataframe
from tests.llm.corpus import (
    to_row_counter,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
)
from tests.support import as_pandas, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 4))
    feature_map = quality.FourierFeatures.draw(
        np.zeros(4), np.ones(4), quality.KernelRidgeSettings(20_000, bandwidth=2.0)
    )
    features = feature_map(pa.array(points.tolist()))[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 6, 40)
    positives = rng.binomial(counts, np.linspace(0, 1, 40))

    def positive_rate(start: int, end: int) -> float:
        return positives[start:end].sum() / counts[start:end].sum()

    expected = [
        max(
            min(positive_rate(start, end) for end in range(i + 1, 41))
            for start in range(i + 1)
        )
        for i in range(40)
    ]
    assert np.interp(
        range(40), *quality.fit_isotonic_curve(np.arange(40.0), positives, counts)
    ) == pytest.approx(expected)


def test_statistics_for_short_null_and_empty_text(spark):
    stats_by_doc = dict(
        collect_rows(
            quality.compute_document_statistics(
                make_docs_df(spark, [(1, "GO go go!! | é1"), (2, None), (3, "")])
            )
        )
    )
    stats = dict(zip(STATISTIC_NAMES, stats_by_doc[1]))
    assert (
        stats["upper_case_share"] == stats["exclamation_share"] == pytest.approx(2 / 15)
    )
    assert (
        stats["stutter_share"] == stats["non_letter_word_share"] == pytest.approx(1 / 5)
    )
    assert stats_by_doc[2] == stats_by_doc[3] == [0.0] * len(STATISTIC_NAMES)


def test_model_solves_normal_equations_and_scores_edge_cases(any_spark):
    rng = random.Random(3)
    docs = [
        (
            n,
            (
                make_random_text(rng, 40).upper().replace(" ", "!! ")
                if n % 3 == 0
                else make_random_text(rng, 40)
            ),
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
    ]
    docs_df = make_docs_df(any_spark, docs + make_edge_case_docs())
    stats_df = quality.compute_document_statistics(docs_df)
    model = quality.fit_quality_model(
        stats_df, create_local_dataframe(any_spark, labels, LABELS_SCHEMA)
    )

    train_table = stats_df.where("doc_id BETWEEN 0 AND 59").orderBy("doc_id").toArrow()
    design_matrix = model.features(train_table["statistics"].combine_chunks())
    gradient = design_matrix.T @ (
        design_matrix @ model.weights - (np.arange(60) % 3 > 0)
    )
    assert (
        gradient + quality.KernelRidgeSettings().penalty * model.weights
        == pytest.approx(0, abs=1e-8)
    )

    scores = collect_rows(quality.score_quality(stats_df, model))
    assert to_row_counter((doc_id,) for doc_id, *_ in scores) == to_row_counter(
        docs_df.select("doc_id")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scores
    )
    assert all(
        predicted == (doc_id % 3 > 0)
        for doc_id, _, predicted in scores
        if doc_id in range(60, 90)
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_row_counter(filtered_df.select("doc_id")) == to_row_counter(
        (doc_id,) for doc_id, _, predicted in scores if predicted
    )


@pytest.mark.parametrize(
    "docs", [make_edge_case_docs(), []], ids=["no labels", "no documents"]
)
def test_accepts_all_documents_without_training_data(spark, docs):
    stats_df = quality.compute_document_statistics(make_docs_df(spark, docs))
    model = quality.fit_quality_model(
        stats_df, create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert [
        row[1:] for row in collect_rows(quality.score_quality(stats_df, model))
    ] == [(0.5, 1)] * len(docs)


def test_quality_scores_query_has_high_held_out_accuracy(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    labeled_scores = as_pandas(
        scores_df.join(queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id")
    )
    assert list(labeled_scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labeled_scores.doc_id
    ]
    assert (labeled_scores.predicted == labeled_scores.quality)[
        labeled_scores.held_out
    ].mean() >= 0.9
