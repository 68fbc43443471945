"""Estimate Shapley values for a black-box predictor by antithetic permutation sampling.

Features are switched one at a time from a background row's values to the target row's, in a random order and its
reverse, and each change in prediction is that feature's marginal contribution. The table is split into random groups
in which each row draws its own background rows and is used as one equally often. The whole table therefore serves as
the background dataset, so even rare values are sampled.

Contributions vary widely across background rows. Most of the variance comes from the background row's own effect,
measured against a reference row of feature medians and used as a control variate. Adding that effect and subtracting
its mean over the table is unbiased, is exact for an additive predictor, and leaves only interactions to be estimated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from fareloom.functions.hashing import SEED, random_bits
from fareloom.functions.numeric import double_sql, finite_sql
from fareloom.models.custom import CustomModel, score_custom
from fareloom.models.leaves import to_float_array
from fareloom.models.shapley import to_list_array
from fareloom.operators.conform import require_columns
from fareloom.runtime import materialize
from fareloom.schemas import PREDICTION

GROUP_ROWS = 8_192


def explain_custom(
    df: DataFrame, model: CustomModel, row_id: str, n_donors: int = 32, seed: int = SEED
) -> DataFrame:
    """Add the prediction, plus the `base_value` and estimated `shap_values` that sum to it. `row_id` must be unique."""
    require_columns(df, model.features)
    n_features = len(model.features)
    median_exprs = [
        f"percentile_approx(double({finite_sql(name)}), 0.5)" for name in model.features
    ]
    n_rows, *medians = df.selectExpr("count(*)", *median_exprs).first()
    medians = np.array(medians, np.float64)[:, None]

    def explain_group(group: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, group["_group"][0].as_py()])
        group = group.sort_by("_draw").drop_columns(["_draw", "_group"])
        targets = np.array(
            [to_float_array(group[name].combine_chunks()) for name in model.features]
        )
        effects = _antithetic_marginal_contributions(
            model,
            np.broadcast_to(medians, targets.shape),
            targets,
            np.arange(n_features),
        )
        contributions = np.zeros_like(targets)
        for _ in range(n_donors):
            background_idx = rng.permutation(len(group))
            contributions += (
                _antithetic_marginal_contributions(
                    model,
                    targets[:, background_idx],
                    targets,
                    rng.permutation(n_features),
                )
                + effects[:, background_idx]
            )
        group = group.append_column("_effects", to_list_array(effects.T))
        return group.append_column(
            "_credits", to_list_array(contributions.T / n_donors)
        )

    random_key = random_bits(seed, row_id)
    n_groups = n_rows // GROUP_ROWS + 1
    groups = df.withColumns(
        {"_draw": random_key, "_group": pmod(random_key, lit(n_groups))}
    ).groupBy("_group")
    schema = StructType(
        [
            *df.schema,
            *StructType.fromDDL("_effects array<double>, _credits array<double>"),
        ]
    )
    scored_df = materialize(
        score_custom(groups.applyInArrow(explain_group, schema), model)
    )
    base_value, *mean_effects = scored_df.selectExpr(
        f"avg({PREDICTION})", *[f"avg(_effects[{i}])" for i in range(n_features)]
    ).first()
    centred_sql = ", ".join(
        f"_credits[{index}] - {double_sql(mean)}"
        for index, mean in enumerate(mean_effects)
    )
    explained_df = scored_df.selectExpr(
        "*",
        f"{double_sql(base_value)} AS base_value",
        f"array({centred_sql}) AS shap_values",
    )
    return explained_df.drop("_effects", "_credits")


def _antithetic_marginal_contributions(
    model: CustomModel, background: np.ndarray, targets: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return a features-by-rows matrix of marginal contributions, averaged over `order` and its reverse."""
    feature_names = pd.Index(model.features)
    contributions = np.zeros_like(targets)
    base_predictions = model.predict(
        pd.DataFrame(background.copy().T, columns=feature_names)
    )
    for permutation in (order, order[::-1]):
        current = background.copy()
        previous_predictions = base_predictions
        for feature in permutation:
            current[feature] = targets[feature]
            predictions = model.predict(
                pd.DataFrame(current.copy().T, columns=feature_names)
            )
            contributions[feature] += (predictions - previous_predictions) / 2
            previous_predictions = predictions
    return contributions
