"""Look up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fareloom.plans import (
    evaluation,
    explanation,
    features,
    monitoring,
    prediction_log,
    sampling,
    scoring,
    streams,
    training,
)

QUERY_MODULES = (
    features,
    sampling,
    training,
    scoring,
    prediction_log,
    evaluation,
    explanation,
    monitoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
