from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.errors import PythonException

from fareloom.models.custom import CustomModel, score_custom
from fareloom.models.custom_shapley import explain_custom
from fareloom.models.tariff import TARIFF_INPUTS, MeteredTariff
from fareloom.plans import explanation
from fareloom.runtime import create_local_dataframe
from fareloom.sources.readers import read_table
from tests import brute_force
from tests.support import as_pandas, assert_same_rows


def make_predictor(predict_fn):
    @dataclass
    class Predictor:
        predict: object

    return Predictor(predict_fn)


def test_saved_predictor_receives_named_inputs_in_order(spark, folder):
    CustomModel(
        make_predictor(lambda pdf: pdf.iloc[:, 0] - pdf.iloc[:, 1]), ["b", "a"]
    ).save(folder)
    df = create_local_dataframe(
        spark, [(1, "x", 10.0), (None, "y", 10.0)], "a int, note string, b double"
    )
    assert_same_rows(
        score_custom(df, CustomModel.load(folder)),
        [(1, "x", 10.0, 9.0), (None, "y", 10.0, None)],
    )


def test_prediction_count_mismatch_raises(spark):
    model = CustomModel(make_predictor(lambda pdf: [1.0] * (len(pdf) + 1)), ["id"])
    with pytest.raises(PythonException, match="returned 4 values for 3 rows"):
        score_custom(spark.range(0, 3, 1, 1), model).collect()


def test_shap_values_are_exact_for_additive_predictor(spark):
    df = spark.range(500).selectExpr("id", "pow(1.01, id) AS a", "id % 7 AS b")
    model = CustomModel(
        make_predictor(lambda pdf: pdf.a**2 - 3 * pdf.b), ["a", "id", "b"]
    )
    result_pdf = as_pandas(explain_custom(df, model, "id", n_donors=2))
    terms = np.column_stack([result_pdf.a**2, 0 * result_pdf.id, -3 * result_pdf.b])
    assert np.stack(result_pdf.shap_values) == pytest.approx(
        terms - terms.mean(axis=0), abs=1e-8
    )


def test_shap_values_are_unbiased_for_rare_zip_code_rate(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 167 = 0, 1, 2 + id % 50) AS zip", "1 + id % 9 AS miles"
    )
    model = CustomModel(
        make_predictor(lambda pdf: pdf.miles * np.where(pdf.zip == 1, 3, 1)),
        ["zip", "miles"],
    )
    result_pdf = as_pandas(explain_custom(df, model, "id"))
    is_rare = result_pdf.zip == 1
    miles = result_pdf.miles
    estimate = np.stack(result_pdf.shap_values)[:, 0]
    exact = (
        is_rare * miles.mean()
        - (is_rare * miles).mean()
        + (is_rare - is_rare.mean()) * miles
    )
    for mask in (is_rare, ~is_rare & (miles <= 2), ~is_rare & (miles >= 8)):
        assert estimate[mask].mean() == pytest.approx(exact[mask].mean(), rel=0.05)
    assert_same_rows(
        explain_custom(df.repartition(3), model, "id"), explain_custom(df, model, "id")
    )


def test_tariff_shap_values_approximate_full_background_values(spark, sample_dir):
    pdf = (
        as_pandas(read_table(spark, sample_dir, "stored_features"))
        .set_index("trip_sk")
        .sort_index()
    )
    inputs = pdf[list(TARIFF_INPUTS)]
    instances, background = (
        inputs.iloc[index.ravel()].reset_index(drop=True)
        for index in np.indices((len(pdf), len(pdf)))
    )

    def coalition_value(coalition: frozenset) -> np.ndarray:
        return (
            MeteredTariff()
            .predict(background.assign(**instances[list(coalition)]))
            .reshape(len(pdf), -1)
            .mean(axis=1)
        )

    exact = np.column_stack(brute_force.shapley_values(TARIFF_INPUTS, coalition_value))
    result_pdf = as_pandas(
        explanation.custom_predictor_shapley_approx(spark, sample_dir)
    )
    shap_values = result_pdf.pivot(
        index="trip_sk", columns="feature", values="shap_value"
    )
    assert (
        np.abs(shap_values[list(TARIFF_INPUTS)] - exact).to_numpy().sum()
        <= 0.1 * np.abs(exact).sum()
    )
    assert (shap_values.drop(columns=list(TARIFF_INPUTS)) == 0).to_numpy().all()
    assert list(result_pdf.base_value.unique()) == [
        pytest.approx(coalition_value(frozenset())[0])
    ]
    assert list(result_pdf.base_value[0] + shap_values.sum(axis=1)) == pytest.approx(
        MeteredTariff().predict(pdf)
    )


def test_empty_table_has_no_explanations(spark, empty_dir):
    assert explanation.custom_predictor_shapley_approx(spark, empty_dir).isEmpty()
