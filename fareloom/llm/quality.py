"""A quality classifier: kernel ridge regression on text statistics, with calibrated probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the fit to a fixed-size
linear system. The normal equations are summed across partitions, so all labelled rows are used and only one matrix
is collected. Isotonic regression on leave-one-out scores then turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col

from fareloom.llm.tasks import (
    select_id_and_text,
    limit_arrow_batch_size,
    sum_over_partitions,
)
from fareloom.llm.text_statistics import STATISTIC_NAMES, text_statistics
from fareloom.operators.joins import join_lookup
from fareloom.runtime import materialize, scratch_scope, repartition_small_input

QUALITY_THRESHOLD = 0.3
# For calibration, ridge scores are clipped to this range and binned by this step; labels are 0 and 1.
SCORE_STEP = 0.001
SCORE_RANGE = (-1.0, 2.0)
# Lower bound on the standard deviation used for scaling, so that a near-constant statistic cannot dominate the others.
MIN_SPREAD = 0.05


@dataclass(frozen=True)
class KernelRidgeSettings:
    """Model hyperparameters. `bandwidth` is the Gaussian kernel bandwidth, in standard deviations of the statistics."""

    n_features: int = 512
    bandwidth: float = 4.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scale: np.ndarray, settings: KernelRidgeSettings
    ) -> FourierFeatures:
        samples = np.random.default_rng(settings.seed).standard_normal(
            (len(centre), settings.n_features // 2)
        )
        return cls(centre, samples / (scale[:, None] * settings.bandwidth))

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Build the design matrix: a row of cosines and sines per document, plus a final intercept column of ones."""
        angles = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        ) @ self.frequencies
        norm = np.sqrt(self.frequencies.shape[1])
        return np.column_stack(
            [np.cos(angles) / norm, np.sin(angles) / norm, np.ones(len(angles))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and the isotonic calibration curve defined by `knots` and `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column | str) -> Column:
        """Return the calibrated probability of label 1 for a `text_statistics` column. Never null."""

        def predict_proba(column: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(column) @ self.weights, self.knots, self.probabilities
                )
            )

        return arrow_udf(predict_proba, "double")(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics` for every row. A null text is treated as empty."""
    return repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", text_statistics("text").alias("statistics")
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    settings: KernelRidgeSettings = KernelRidgeSettings(),
) -> QualityModel:
    """Fit a model that predicts `labels.quality`, using all labelled rows from `compute_document_statistics`.

    Null labels and null ids are ignored, multiple labels for an id are averaged, and a duplicate document counts once
    per occurrence. If there are no labelled rows, the model predicts 0.5 for every text.
    """
    mean_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    with scratch_scope(statistics.sparkSession):
        joined = join_lookup(
            statistics.select("doc_id", "statistics"), mean_labels, ["doc_id"]
        )
        examples = materialize(
            joined.where("label IS NOT NULL").select("statistics", "label")
        )
        columns = [f"statistics[{index}]" for index in range(len(STATISTIC_NAMES))]
        n_examples, centre, scale = examples.selectExpr(
            "count(*)",
            f"array({', '.join(f'coalesce(avg({column}), 0)' for column in columns)})",
            f"array({', '.join(f'greatest(stddev_pop({column}), {MIN_SPREAD}D)' for column in columns)})",
        ).first()
        features = FourierFeatures.draw(np.array(centre), np.array(scale), settings)
        if n_examples == 0:
            return QualityModel(
                features, np.zeros(features.width), np.zeros(1), np.full(1, 0.5)
            )
        weights, gram_inverse = _solve_ridge(examples, features, settings.penalty)
        return QualityModel(
            features, weights, *_calibrate(examples, features, weights, gram_inverse)
        )


def score_quality(
    statistics: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0) for every row of `statistics`."""
    scored = statistics.select("doc_id", model.probability("statistics").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least `threshold` without a shuffle, leaving all columns unchanged."""
    return limit_arrow_batch_size(docs).where(
        model.probability(text_statistics("text")) >= threshold
    )


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the positive rate on ascending scores with the pool adjacent violators algorithm.

    Returns the first and last score of each block with its fitted value, so interpolation only applies between blocks.
    """
    blocks = []
    for score, n_positive, count in zip(scores, positives, counts):
        first = score
        while blocks and blocks[-1][2] * count >= n_positive * blocks[-1][3]:
            first, _, prev_n_positive, prev_count = blocks.pop()
            n_positive, count = n_positive + prev_n_positive, count + prev_count
        blocks.append((first, score, n_positive, count))
    curve = {
        knot: n_positive / count
        for first, last, n_positive, count in blocks
        for knot in (first, last)
    }
    return np.array(list(curve)), np.clip(list(curve.values()), 0.0, 1.0)


def _solve_ridge(
    examples: DataFrame, features: FourierFeatures, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ridge weights and the inverse of the regularized Gram matrix."""
    width = features.width

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            design = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy()]
            )
            sums += design.T @ design
        return sums.ravel()

    sums = sum_over_partitions(
        examples, accumulate_normal_equations, (width + 1) ** 2
    ).reshape(width + 1, width + 1)
    # Avoid `inv`: the threaded LU in some OpenBLAS releases deadlocks in a process that has forked to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:width, :width])
    gram_inverse = (
        eigenvectors / (np.maximum(eigenvalues, 0) + penalty) @ eigenvectors.T
    )
    return gram_inverse @ sums[:width, width], gram_inverse


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on leave-one-out scores, which are computed in closed form."""

    def bin_leave_one_out_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design = features(statistics)
        leverage = np.einsum("ij,ij->i", design @ gram_inverse, design)
        scores = (design @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(
            np.rint(np.clip(scores, *SCORE_RANGE) / SCORE_STEP).astype(np.int64)
        )

    score_bin = arrow_udf(bin_leave_one_out_scores, "long")("statistics", "label")
    bin_totals = (
        examples.select(score_bin.alias("step"), "label")
        .groupBy("step")
        .agg(F.sum("label"), F.count("*"))
    )
    bins, positives, counts = np.array(sorted(bin_totals.collect())).T
    return fit_isotonic_curve(bins * SCORE_STEP, positives, counts)
