"""Regression metrics as aggregate expressions, computed in one pass for any batch or streaming grouping."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, isnotnull, posexplode, when

from fareloom.functions.numeric import quoted, residual
from fareloom.operators.keys import add_placeholder_keys

# A custom metric: an aggregate over the actual and predicted columns, which are both null for invalid pairs.
Metric = Callable[[Column, Column], Column]

# With a constant label, R-squared is 1 for a perfect fit and 0 otherwise. It is undefined for fewer than two pairs.
_FORMULAS = {
    "n": "count({error})",
    "mean_residual": "avg({error})",
    "mae": "avg(abs({error}))",
    "mse": "avg({error} * {error})",
    "rmse": "sqrt(avg({error} * {error}))",
    "r2": """CASE WHEN count({error}) < 2 THEN null
                  WHEN min({label}) = max({label}) THEN if(avg(abs({error})) = 0, 1D, 0D)
                  ELSE 1 - try_divide(avg({error} * {error}), var_pop({label})) END""",
}

# The names under which a run's metrics are logged.
LOGGED_NAMES = {
    "r2": "r2",
    "mae": "mean_absolute_error",
    "mse": "mean_squared_error",
    "rmse": "root_mean_squared_error",
}


def error_metric(name: str, actual: str, predicted: str) -> Column:
    """Build the aggregate expression for `n`, `mean_residual`, `mae`, `mse`, `rmse` or `r2`.

    Pairs with a null on either side are skipped, and `n` counts the remaining pairs.
    """
    error_sql = f"double({quoted(actual)} - {quoted(predicted)})"
    label_sql = f"if({quoted(predicted)} IS NULL, null, {quoted(actual)})"
    return expr(_FORMULAS[name].format(error=error_sql, label=label_sql))


def error_metrics(actual: str, predicted: str, *names: str) -> list[Column]:
    """Build an `error_metric` expression for each name, aliased to that name."""
    return [error_metric(name, actual, predicted).alias(name) for name in names]


def build_metric_report(
    df: DataFrame,
    groups: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
    further: Mapping[str, Metric] | None = None,
) -> DataFrame:
    """Return one row per group and metric, with `metric`, `metric_value` and `n` (the count of finite pairs)."""
    is_valid = isnotnull(residual(actual, predicted))
    cleaned_df = df.withColumns(
        {name: when(is_valid, col(name)) for name in (actual, predicted)}
    )
    further = further or {}
    custom_metrics = [
        metric(col(actual), col(predicted)).cast("double").alias(name)
        for name, metric in further.items()
    ]
    wide_df = cleaned_df.groupBy(*groups).agg(
        *error_metrics(actual, predicted, "n", *LOGGED_NAMES), *custom_metrics
    )
    metric_names = [quoted(name) for name in (*LOGGED_NAMES.values(), *further)]
    long_df = wide_df.withColumnsRenamed(LOGGED_NAMES).unpivot(
        [*groups, "n"], metric_names, "metric", "metric_value"
    )
    return long_df.select(*groups, "metric", "metric_value", "n")


def evaluate_candidates(
    df: DataFrame, label: str, predictions: Sequence[Column]
) -> DataFrame:
    """Compute `n`, `r2`, `mae`, `mse` and `rmse` for several predictions of one label in a single scan.

    Returns one row per prediction, with its 0-based index in `candidate`. Null predictions are skipped per candidate.
    """
    candidate_cols = {
        f"_candidate_{index}": predicted for index, predicted in enumerate(predictions)
    }
    exploded = posexplode(array(*candidate_cols).cast("array<double>")).alias(
        "candidate", "predicted"
    )
    pairs_df = df.withColumns(candidate_cols).select(label, exploded)
    grouped = add_placeholder_keys(
        pairs_df, "candidate", range(len(predictions))
    ).groupBy("candidate")
    return grouped.agg(
        *error_metrics(label, "predicted", "n", "r2", "mae", "mse", "rmse")
    )
