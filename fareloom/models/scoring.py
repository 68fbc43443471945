"""Score a DataFrame with a tree model. Only the model's inputs are sent to Python workers, and no rows are shuffled."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from fareloom.models.custom import CustomModel
from fareloom.models.ensemble import TreeEnsemble
from fareloom.models.leaves import MISSING_BIN, LeafFinder, to_float_array, bin_columns
from fareloom.operators.conform import require_columns
from fareloom.operators.keys import add_placeholder_keys
from fareloom.runtime import create_local_dataframe
from fareloom.schemas import PREDICTION


def prediction(
    model: TreeEnsemble, column_overrides: Mapping[str, str] | None = None
) -> Column:
    """Return a non-null prediction column. Features are read by name unless remapped in `column_overrides`."""
    finder = LeafFinder(model)

    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(finder.predict(bin_columns(columns, finder.cuts)))

    return arrow_udf(predict, "double")(
        *[(column_overrides or {}).get(name, name) for name in model.features]
    )


def build_prediction_column(model: TreeEnsemble | CustomModel) -> Column:
    """Return the prediction column for a tree ensemble or custom model, reading feature columns by name."""
    return prediction(model) if isinstance(model, TreeEnsemble) else model.prediction()


def score(
    df: DataFrame, model: TreeEnsemble | CustomModel, output_col: str = PREDICTION
) -> DataFrame:
    """Add predictions to a batch or streaming DataFrame. Raises `SchemaError` if a feature column is missing."""
    require_columns(df, model.features)
    return df.withColumn(output_col, build_prediction_column(model))


def compute_staged_errors(df: DataFrame, model: TreeEnsemble, label: str) -> DataFrame:
    """Compute `n`, `mae` and `rmse` after each boosting iteration (`n_trees`) in a single pass over labelled rows."""
    finder = LeafFinder(model)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(finder.n_trees, np.int64)
        abs_sums = np.zeros(finder.n_trees)
        sq_sums = np.zeros(finder.n_trees)
        for batch in batches:
            labels = to_float_array(batch.column(0))
            for chunk, leaves in finder.leaves_in_pieces(
                bin_columns(batch.columns[1:], finder.cuts)
            ):
                errors = np.abs(
                    labels[chunk, None] - finder.values.take(leaves).cumsum(axis=1)
                )
                n += len(errors)
                abs_sums += errors.sum(axis=0)
                sq_sums += np.einsum("ij,ij->j", errors, errors)
        stages = np.arange(1, finder.n_trees + 1, dtype=np.int32)
        yield pa.record_batch(
            {"n_trees": stages, "n": n, "absolute": abs_sums, "squared": sq_sums}
        )

    input_df = df.select(label, *model.features)
    partial_sums_df = input_df.mapInArrow(
        sum_errors, "n_trees int, n long, absolute double, squared double"
    )
    return (
        add_placeholder_keys(partial_sums_df, "n_trees", range(1, model.n_trees + 1))
        .groupBy("n_trees")
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr("try_divide(sum(absolute), sum(n)) AS mae"),
            expr("sqrt(try_divide(sum(squared), sum(n))) AS rmse"),
        )
    )


def recompute_node_covers(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Count the rows reaching each node (`n_rows`) and how many of them are missing its split feature (`n_missing`).

    `rows_share` is the node's fraction of the input rows and `cover_share` its fraction of the training rows. Tasks
    only count rows per leaf; those counts are then rolled up to every node on the leaf's path.
    """
    finder = LeafFinder(model)
    total_idx = len(model.features)

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((total_idx + 1, len(finder.values)), np.int64)
        for batch in batches:
            bins = bin_columns(batch.columns, finder.cuts)
            for chunk, leaves in finder.leaves_in_pieces(bins):
                subsets = [
                    *(
                        leaves[is_missing]
                        for is_missing in bins[:, chunk] == MISSING_BIN
                    ),
                    leaves,
                ]
                counts += [
                    np.bincount(subset.ravel(), minlength=counts.shape[1])
                    for subset in subsets
                ]
        missing_feature, leaf = counts.nonzero()
        yield pa.record_batch(
            {
                "leaf": leaf,
                "lacking": missing_feature,
                "n": counts[missing_feature, leaf],
            }
        )

    partial_counts_df = df.select(*model.features).mapInArrow(
        count_leaf_rows, "leaf long, lacking long, n long"
    )
    leaf_counts_df = partial_counts_df.groupBy("leaf", "lacking").agg(
        F.sum("n").alias("n")
    )
    feature_indices = {name: index for index, name in enumerate(model.features)}
    path_nodes_df = create_local_dataframe(
        df.sparkSession,
        [
            (
                leaf,
                node.tree_id,
                node.node_id,
                feature_indices.get(node.feature),
                node.cover / path[0].cover,
            )
            for leaf, path in enumerate(model.paths())
            for node in path
        ],
        "leaf long, tree_id int, node_id int, tests long, cover_share double",
    )
    return (
        path_nodes_df.join(leaf_counts_df, "leaf", "left")
        .groupBy("tree_id", "node_id", "cover_share")
        .agg(
            expr(f"sum(if(lacking = {total_idx}, n, 0)) AS n_rows"),
            expr("sum(if(lacking = tests, n, 0)) AS n_missing"),
        )
        .selectExpr(
            "tree_id",
            "node_id",
            "n_rows",
            "n_missing",
            "try_divide(n_rows, max(n_rows) OVER (PARTITION BY tree_id)) AS rows_share",
            "cover_share",
        )
    )
