"""Test the operators' physical plans when small-table broadcasting and repartitioning do not apply."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from fareloom.llm import queries
from tests.support import LARGE_TABLE_SETTINGS, get_physical_plan, make_session

PLAN_OPERATOR_PATTERN = r"Exchange|\w*Python\b|\w*InArrow|FileScan"


@pytest.fixture(scope="module")
def session(spark):
    return make_session(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.files.openCostInBytes": "1"}
    )


@pytest.mark.parametrize("name", ["quality", "decontamination", "pii"])
def test_filters_and_redaction_use_one_scan_and_one_arrow_udf(
    session, sample_dir, name
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        session, queries.read_corpus_table(session, sample_dir), sample_dir
    )
    assert re.findall(PLAN_OPERATOR_PATTERN, get_physical_plan(result_df)) == [
        "ArrowEvalPython",
        "FileScan",
    ]


@pytest.mark.parametrize("query", [queries.benchmark_leaks, queries.personal_data])
def test_queries_scan_text_once_and_prune_unused_columns(session, sample_dir, query):
    plan = get_physical_plan(query(session, sample_dir))
    assert re.findall(PLAN_OPERATOR_PATTERN, plan) == ["ArrowEvalPython", "FileScan"]
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_packing_shuffles_text_once(session, sample_dir):
    operators = re.findall(
        PLAN_OPERATOR_PATTERN,
        get_physical_plan(queries.packed_sequences(session, sample_dir)),
    )
    assert operators == ["MapInArrow", "Exchange", "ArrowEvalPython", "FileScan"]
