from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from fareloom.operators import resample
from fareloom.operators.resample import resample_columns
from fareloom.plans import features, sampling
from fareloom.runtime import create_local_dataframe
from fareloom.schemas import FEATURES
from tests.support import as_pandas, assert_same_rows, collect_rows


def test_train_test_split_treats_duplicate_trips_as_separate_rows(spark, awkward_dir):
    split_df = sampling.train_test_split(spark, awkward_dir)
    assert_same_rows(
        split_df.drop("split_name"), features.trip_features(spark, awkward_dir)
    )
    split_pdf = as_pandas(split_df.selectExpr("*", "split_name = 'test' AS held_out"))
    assert split_pdf.held_out.sum() == math.ceil(len(split_pdf) / 5)
    for column in ("trip_month", "pickup_zip"):
        for _, is_test in split_pdf.groupby(column).held_out:
            assert len(is_test) < 100 or abs(is_test.mean() - 0.2) <= 2.5 / math.sqrt(
                len(is_test)
            )


def test_resampling_preserves_marginals_and_removes_correlations(spark, awkward_dir):
    source = features.trip_features(spark, awkward_dir).select(*FEATURES)
    mock = sampling.column_resample(spark, awkward_dir)
    assert mock.dtypes == [("row_no", "bigint"), *source.dtypes]
    source, mock = as_pandas(source), as_pandas(mock)
    assert sorted(mock.row_no) == list(range(1, len(source) + 1))
    noise = 1 / math.sqrt(len(source))
    for name in FEATURES:
        values = np.sort(source[name].dropna().unique())
        assert set(mock[name].dropna()) <= set(values)
        ecdfs = [
            np.searchsorted(np.sort(df[name]), values, "right") / len(df)
            for df in (source, mock)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() < 3 * noise
    low_source = source <= source.median()
    low_mock = mock[list(FEATURES)] <= source.median()
    for a, b in combinations(FEATURES, 2):
        assert (
            abs(
                (low_mock[a] & low_mock[b]).mean()
                - low_source[a].mean() * low_source[b].mean()
            )
            < 4 * noise
        )


def test_high_cardinality_join_fallback_produces_same_samples(
    spark, large_spark, monkeypatch
):
    columns = [
        "nullif(id % 3, 0) AS few",
        "if(id % 4 = 0, null, id % 50 / 7) AS many",
        "'z' || (id % 20) AS text",
    ]
    expected = collect_rows(
        resample_columns(spark.range(200).selectExpr(*columns), 500)
    )
    monkeypatch.setattr(resample, "MAX_SHIPPED_VALUES", 5)
    assert_same_rows(
        resample_columns(
            large_spark.range(200).repartition(3).selectExpr(*columns), 500
        ),
        expected,
    )


def test_resample_single_row_and_empty_inputs(spark):
    single_row_df, empty_df = (
        create_local_dataframe(spark, rows, "a int, b double")
        for rows in ([(1, None)], [])
    )
    assert_same_rows(resample_columns(single_row_df, 2), [(1, 1, None), (2, 1, None)])
    assert resample_columns(empty_df).isEmpty()
    with pytest.raises(ValueError, match="empty table"):
        resample_columns(empty_df, 2)
