from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from fareloom.errors import SchemaError
from fareloom.operators.joins import join_group_summary, join_lookup
from fareloom.operators.keys import get_latest_per_key
from fareloom.operators.lookup import FeatureLookup, look_up_features
from fareloom.operators.ordering import (
    interpolated_percentile,
    top_n_per_group,
    compute_value_ranks,
    with_rank,
    with_running_totals,
)
from fareloom.runtime import create_local_dataframe
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    make_session,
)

# (group, value, id) rows with a skewed group, a null group and many tied values.
ROWS = [
    (random.Random(i).choice(["hot"] * 6 + ["cold", None]), float(i * 37 % 11), i)
    for i in range(400)
]
SCHEMA = "g string, v double, id int"
GROUPS = [
    sorted(row for row in ROWS if row[0] == group) for group in ("hot", "cold", None)
]


def test_lookups_preserve_all_spine_rows(any_spark):
    spine_df = create_local_dataframe(
        any_spark, [("a", 1), ("a", 1), ("b", 2), (None, 1)], "k string, zone int"
    )
    key_lookup = FeatureLookup(
        create_local_dataframe(
            any_spark, [("a", 1.5, 0), ("c", 2.5, 0)], "k string, x double, z int"
        ),
        ["k"],
        ["x"],
    )
    zone_lookup = FeatureLookup(
        create_local_dataframe(any_spark, [(1, "north")], "zone long, name string"),
        ["zone"],
    )
    expected = [
        ("a", 1.5, "north"),
        ("a", 1.5, "north"),
        ("b", None, None),
        (None, None, "north"),
    ]
    for lookups in ([key_lookup, zone_lookup], [zone_lookup, key_lookup]):
        assert_same_rows(
            look_up_features(spine_df, lookups).select("k", "x", "name"), expected
        )


def test_lookups_reject_conflicting_and_missing_columns(spark):
    spine_df = create_local_dataframe(spark, [], "k string, x int")
    lookup_df = create_local_dataframe(spark, [], "k string, X int, y int")
    with pytest.raises(SchemaError, match="clash.*: x"):
        look_up_features(spine_df, [FeatureLookup(lookup_df, ["k"])])
    with pytest.raises(SchemaError, match="clash.*: y"):
        look_up_features(spine_df, [FeatureLookup(lookup_df, ["k"], ["y"])] * 2)
    with pytest.raises(SchemaError, match="lacks z"):
        look_up_features(spine_df, [FeatureLookup(lookup_df, ["k"], ["z"])])


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    session = make_session(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "16"}
    )
    skewed_df = session.range(0, 300_000, 1, 48).selectExpr(
        f"int(if(id % 3 = 0, {hot_key}, id)) AS k"
    )
    joined_df = join_lookup(
        skewed_df, session.range(300_000).selectExpr("id AS k", "-id AS v"), ["k"]
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), expr("count_if(v <=> -k)"))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts)
        == sum(row[2] for row in partition_counts)
        == 300_000
    )
    assert max(row[1] for row in partition_counts) < 2 * 300_000 / 16
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_small_input_avoids_shuffling_large_lookup_table(spark):
    df = create_local_dataframe(spark, [(5,), (5,), (-1,), (None,)], "k long")
    joined_df = join_lookup(
        df, spark.range(5_000_000).selectExpr("id AS k", "-id AS v"), ["k"]
    )
    assert_same_rows(joined_df, [(5, -5), (5, -5), (-1, None), (None, None)])
    assert "SortMergeJoin" not in get_physical_plan(joined_df)


def test_group_summary_join_is_null_safe(any_spark):
    df = create_local_dataframe(any_spark, ROWS, SCHEMA)
    expected = [(*row, len(group)) for group in GROUPS for row in group]
    assert_same_rows(join_group_summary(df, df.groupBy("g").count(), ["g"]), expected)


def test_ranks_are_computed_per_group(any_spark):
    expected = [
        (*row, rank, len(group))
        for group in GROUPS
        for rank, row in enumerate(group, 1)
    ]
    assert_same_rows(
        with_rank(create_local_dataframe(any_spark, ROWS, SCHEMA), ["g"], ["v", "id"]),
        expected,
    )


def test_running_totals_are_computed_per_group(any_spark):
    expected = [
        (*row, running_total, sum(value for _, value, _ in group))
        for group in GROUPS
        for row, running_total in zip(group, accumulate(value for _, value, _ in group))
    ]
    assert_same_rows(
        with_running_totals(
            create_local_dataframe(any_spark, ROWS, SCHEMA), ["g"], ["v", "id"], ["v"]
        ),
        expected,
    )


def test_interpolated_percentiles_match_numpy(any_spark):
    fractions = [0, 0.05, 0.5, 0.95, 1]
    groups = {
        "one": [3.0],
        "two": [1.0, 2.0],
        "many": [float(i * i % 101) for i in range(150)],
    }
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    df = create_local_dataframe(any_spark, rows, "g string, v double")
    result_df = (
        compute_value_ranks(df, ["g"], "v")
        .groupBy("g")
        .agg(*[interpolated_percentile("v", p) for p in fractions])
    )
    assert_same_rows(
        result_df,
        [(g, *np.quantile(values, fractions)) for g, values in groups.items()],
    )


def test_top_n_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        create_local_dataframe(spark, ROWS, SCHEMA), ["g"], ["v", "id"], 2, "place"
    )
    assert_same_rows(
        top_df,
        [(*row, rank) for group in GROUPS for rank, row in enumerate(group[:2], 1)],
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    df = create_local_dataframe(
        spark,
        [("a", 9, 5.0), ("a", 10, None), ("a", None, 7.0)],
        "k string, version int, x double",
    )
    assert_same_rows(
        get_latest_per_key(df, ["k"], ["version"], {"n": count("*")}),
        [("a", 10, None, 3)],
    )
