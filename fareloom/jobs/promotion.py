"""Promote each model's challenger for scoring if it outperforms the champion on the holdout set."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame

from fareloom.jobs.experiments import labelled_split
from fareloom.models.assessment import backtest_versions
from fareloom.operators.splits import is_test
from fareloom.runtime import create_local_dataframe
from fareloom.schemas import LABEL
from fareloom.sources.registry import CHALLENGER, CHAMPION
from fareloom.sources.warehouse import Warehouse

# The challenger's RMSE improvement must exceed floating-point rounding error.
MIN_IMPROVEMENT = 1e-9
DECISION_SCHEMA = """model_name string, old_champion string, challenger string, n long,
                     champion_rmse double, challenger_rmse double, promoted boolean"""


class PromotionDecision(NamedTuple):
    """Champion/challenger comparison for one model.

    A version is None if its alias is not set, and an RMSE is None if it could not be computed.
    """

    model_name: str
    old_champion: str | None
    challenger: str | None
    n: int
    champion_rmse: float | None
    challenger_rmse: float | None

    @property
    def promoted(self) -> bool:
        if self.challenger_rmse is None:
            return False
        return (
            self.champion_rmse is None
            or self.champion_rmse - self.challenger_rmse > MIN_IMPROVEMENT
        )


def promote_challengers(
    df: DataFrame, warehouse: Warehouse, run_time: dt.datetime
) -> DataFrame:
    """Promote challengers that improve on their champion's holdout RMSE, and return the decisions.

    All models are evaluated in one scan. Decisions are logged to the `promotions` table before all aliases are updated
    in a single write, so an interrupted run is safe to retry.
    """
    registry = warehouse.registry.open()
    holdout_df = labelled_split(df).where(is_test())
    alias_versions = {
        (entry.model_name, alias): entry.version
        for entry in registry.versions
        for alias in entry.aliases
    }
    candidates = [
        entry
        for entry in registry.versions
        if {CHAMPION, CHALLENGER} & set(entry.aliases)
    ]
    metrics = backtest_versions(holdout_df, registry, LABEL, candidates).collect()
    rmse_by_version = {(row.model_name, row.version): row.rmse for row in metrics}
    n_rows, decisions = holdout_df.count(), []
    for name in dict.fromkeys(entry.model_name for entry in registry.versions):
        versions = [
            alias_versions.get((name, alias)) for alias in (CHAMPION, CHALLENGER)
        ]
        decisions.append(
            PromotionDecision(
                name,
                *versions,
                n_rows,
                *(rmse_by_version.get((name, version)) for version in versions),
            )
        )

    decision_log = [(*decision, decision.promoted, run_time) for decision in decisions]
    decision_log = create_local_dataframe(
        warehouse.spark, decision_log, f"{DECISION_SCHEMA}, decided_at timestamp_ntz"
    )
    warehouse.table("promotions").append(decision_log.coalesce(1), run_time.isoformat())
    if promoted_versions := {
        decision.model_name: decision.challenger
        for decision in decisions
        if decision.promoted
    }:
        warehouse.registry.set_aliases(CHAMPION, promoted_versions)
    return decision_log.drop("decided_at")
