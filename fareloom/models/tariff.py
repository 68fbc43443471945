"""Custom predictors: a rule-based baseline and a wrapper that applies business rules to a trained model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from fareloom.models.ensemble import TreeEnsemble
from fareloom.models.leaves import LeafFinder, bin_columns

TARIFF_INPUTS = ("trip_distance", "trip_duration", "trip_pickup_hour")


@dataclass(frozen=True)
class MeteredTariff:
    """Base fare plus per-mile and per-minute charges, with a rush-hour multiplier. Missing inputs are treated as 0."""

    flag_fall: float = 2.8
    per_mile: float = 1.9
    per_minute: float = 0.32
    rush_factor: float = 1.2
    rush_hours: tuple[int, int] = (16, 19)

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        columns = (rows[name].to_numpy(dtype=np.float64) for name in TARIFF_INPUTS)
        miles, minutes, hour = (
            np.where(np.isfinite(values), values, 0.0) for values in columns
        )
        fare = self.flag_fall + self.per_mile * miles + self.per_minute * minutes
        rush_start, rush_end = self.rush_hours
        return np.where(
            (rush_start <= hour) & (hour <= rush_end), fare * self.rush_factor, fare
        )


class SurchargedModel:
    """Tree model wrapper that multiplies the predicted fare by `factor` and enforces a `minimum` fare."""

    def __init__(self, model: TreeEnsemble, factor: float, minimum: float):
        self.features = model.features
        self.finder = LeafFinder(model)
        self.factor, self.minimum = factor, minimum

    def predict(self, rows: pd.DataFrame) -> np.ndarray:
        bins = bin_columns(
            [pa.array(rows[name].to_numpy(np.float64)) for name in self.features],
            self.finder.cuts,
        )
        return np.maximum(self.factor * self.finder.predict(bins), self.minimum)
