"""Evaluate tree models on labelled data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr
from pyspark.sql.types import StructType

from fareloom.functions.hashing import SEED, random_bits
from fareloom.functions.numeric import residual
from fareloom.models.custom import CustomModel
from fareloom.models.ensemble import TreeEnsemble
from fareloom.models.leaves import LeafFinder, to_float_array, bin_columns
from fareloom.models.scoring import build_prediction_column, score
from fareloom.models.shapley import explain, to_long_format
from fareloom.operators.conform import require_columns
from fareloom.operators.features import feature_name, filter_labelled
from fareloom.operators.keys import add_placeholder_keys
from fareloom.operators.metrics import evaluate_candidates
from fareloom.operators.ordering import top_n_rows
from fareloom.operators.resample import with_sampled_columns
from fareloom.operators.splits import numbered_copies
from fareloom.runtime import create_local_dataframe, repartition_small_input
from fareloom.schemas import PREDICTION
from fareloom.sources.registry import ModelRegistry, ModelVersion

# Maximum number of model versions loaded together and evaluated in one scan.
VERSIONS_PER_SCAN = 32


def score_residuals(
    df: DataFrame, model: TreeEnsemble | CustomModel, label: str
) -> DataFrame:
    """Return the labelled rows with the model's prediction and its `residual`."""
    return score(filter_labelled(df, label), model).withColumn(
        "residual", residual(label, PREDICTION)
    )


def backtest_versions(
    df: DataFrame,
    registry: ModelRegistry,
    label: str,
    versions: Sequence[ModelVersion] | None = None,
) -> DataFrame:
    """Return the tree count and error metrics of `versions` (default: all), skipping any that cannot be loaded."""
    groups = registry.loadable_groups(
        registry.versions if versions is None else versions, VERSIONS_PER_SCAN
    )
    return reduce(
        DataFrame.unionByName,
        [
            _backtest(filter_labelled(df, label), registry, group, label)
            for group in groups
        ],
    )


def permutation_importance(
    df: DataFrame, model: TreeEnsemble, label: str, seed: int = SEED
) -> DataFrame:
    """Compute the increase in mean absolute error when each feature in turn is resampled from a random other row.

    The original row and all of its variants are scored in a single pass. Sampling is keyed on the row's values and
    its index among duplicates, so the result does not depend on partitioning or row order.
    """
    finder = LeafFinder(model)
    n_features = len(model.features)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = to_float_array(batch.column(0))
            original_bins, sampled_bins = np.split(
                bin_columns(batch.columns[1:], finder.cuts * 2), 2
            )
            variants = (
                np.where(mask[:, None], sampled_bins, original_bins)
                for mask in np.eye(n_features, dtype=bool)
            )
            base, *resampled = (
                np.abs(labels - finder.predict(bins)).sum()
                for bins in (original_bins, *variants)
            )
            baseline = {"n": [len(batch)] * n_features, "base": [base] * n_features}
            yield pa.record_batch(
                {
                    "feature_no": np.arange(n_features, dtype=np.int32),
                    **baseline,
                    "resampled": resampled,
                }
            )

    input_df = filter_labelled(df, label).select(label, *model.features)
    numbered_df = numbered_copies(input_df)
    keyed_df = repartition_small_input(
        numbered_df.select(
            *input_df.columns, random_bits(seed, *numbered_df.columns).alias("_row")
        )
    )
    sampled_df = with_sampled_columns(
        keyed_df,
        "_row",
        input_df,
        {name: f"{name}_drawn" for name in model.features},
        seed,
    )
    partial_sums_df = sampled_df.drop("_row").mapInArrow(
        sum_errors, "feature_no int, n long, base double, resampled double"
    )
    metrics_df = (
        add_placeholder_keys(partial_sums_df, "feature_no", range(n_features))
        .groupBy(feature_name(model.features))
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr("try_divide(sum(base), sum(n)) AS base_mae"),
            expr("try_divide(sum(resampled), sum(n)) AS resampled_mae"),
        )
    )
    return metrics_df.selectExpr("*", "resampled_mae - base_mae AS mae_increase")


def explain_worst_errors(
    df: DataFrame,
    model: TreeEnsemble,
    label: str,
    tie_breakers: Sequence[str],
    limit: int = 100,
) -> DataFrame:
    """Return per-feature Shapley values for the `limit` distinct rows with the largest errors, ranked by `error_rank`.

    Each task drops a row once it has seen `limit` larger absolute errors. Only the remaining candidates are shuffled
    for deduplication, and only the final top rows are explained.
    """
    finder = LeafFinder(model)
    features = model.features

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_errors = np.empty(0)
        for batch in batches:
            predictions = finder.predict(
                bin_columns([batch[name] for name in features], finder.cuts)
            )
            errors = np.abs(to_float_array(batch[label]) - predictions)
            top_errors = np.union1d(top_errors, errors)[-limit:]
            yield batch.append_column(PREDICTION, pa.array(predictions)).filter(
                errors >= top_errors.min(initial=np.inf)
            )

    require_columns(df, features)
    scored_df = filter_labelled(df, label).mapInArrow(
        filter_candidates, StructType([*df.schema]).add(PREDICTION, "double")
    )
    candidates_df = scored_df.withColumn(
        "residual", residual(label, PREDICTION)
    ).distinct()
    order = [F.abs("residual").desc(), *[asc_nulls_last(name) for name in tie_breakers]]
    worst_df = top_n_rows(candidates_df, order, limit, "error_rank")
    return to_long_format(explain(worst_df, model), model.features, worst_df.columns)


def _backtest(
    df: DataFrame, registry: ModelRegistry, versions: Sequence[ModelVersion], label: str
) -> DataFrame:
    loaded = [
        (entry, model)
        for entry, model in zip(versions, registry.load_versions(versions))
        if model
    ]
    models_by_run = {entry.run_id: model for entry, model in loaded}
    tree_counts = {
        run_id: model.n_trees
        for run_id, model in models_by_run.items()
        if isinstance(model, TreeEnsemble)
    }
    metadata_df = create_local_dataframe(
        df.sparkSession,
        [
            (list(models_by_run).index(run_id), name, version, tree_counts.get(run_id))
            for (name, version, run_id, *_), _ in loaded
        ],
        "candidate int, model_name string, version string, n_trees int",
    )
    metrics_df = evaluate_candidates(
        repartition_small_input(df),
        label,
        [build_prediction_column(model) for model in models_by_run.values()],
    )
    return metadata_df.join(metrics_df, "candidate").drop("candidate")
