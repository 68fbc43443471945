"""Score with any Python object that has a `predict` method."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fareloom.folders import Folder
from fareloom.operators.conform import require_columns
from fareloom.schemas import PREDICTION

PREDICTOR_FILE = "predictor.pickle"


class Predictor(Protocol):
    """Interface that a custom predictor must implement."""

    def predict(self, pdf: pd.DataFrame) -> Sequence[float]:
        """Return one prediction per row. Missing numeric values are passed as NaN."""


@dataclass(frozen=True)
class CustomModel:
    """A black-box predictor and its ordered feature column names."""

    predictor: Predictor
    features: Sequence[str]

    def save(self, folder: Folder) -> None:
        """Save the predictor and its feature names to a folder."""
        folder.write_file(
            PREDICTOR_FILE, cloudpickle.dumps((self.predictor, list(self.features)))
        )

    @classmethod
    def load(cls, folder: Folder) -> CustomModel:
        """Load a saved model. This unpickles code, so the folder must be trusted."""
        return cls(*cloudpickle.loads(folder.read_file(PREDICTOR_FILE)))

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        """Run the predictor on one batch and validate that it returns one number per row."""
        predictions = np.asarray(self.predictor.predict(pdf), dtype=np.float64)
        if predictions.shape not in ((len(pdf),), (len(pdf), 1)):
            raise ValueError(
                f"the predictor returned {predictions.size} values for {len(pdf)} rows"
            )
        return predictions.ravel()

    def prediction(self) -> Column:
        """Return the prediction column, with non-finite values replaced by null."""

        def predict(*columns: pa.Array) -> pa.Array:
            predictions = self.predict(
                pa.table(list(columns), names=list(self.features)).to_pandas()
            )
            return pa.array(predictions, mask=~np.isfinite(predictions))

        return arrow_udf(predict, "double")(*self.features)


def score_custom(
    df: DataFrame, model: CustomModel, output_col: str = PREDICTION
) -> DataFrame:
    """Add a prediction column to a batch or streaming DataFrame, scoring one Arrow batch at a time."""
    require_columns(df, model.features)
    return df.withColumn(output_col, model.prediction())
