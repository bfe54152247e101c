"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from riskstream.plans import JOBS
from tests.support import physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "income_ratio",
        "risk_scorecard",
        "rule_table_scorecards",
        "parse_messages",
        "declared_one_hot",
        "feature_vectors",
        "densify_vectors",
        "decision_reasons",
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, awkward_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow", physical_plan(JOBS[name](spark, awkward_dir))
    )


def test_as_of_scoring_uses_equi_join(spark, awkward_dir):
    plan = physical_plan(JOBS["score_with_model_as_of"](spark, awkward_dir))
    assert "BroadcastHashJoin" in plan and not re.search("NestedLoop|Cartesian", plan)


def test_filter_on_parsed_field_does_not_reparse_payload(spark, awkward_dir):
    plan = physical_plan(JOBS["repeated_applications"](spark, awkward_dir))
    # One parse with the typed schema, plus a fallback parse as strings for ambiguous payloads.
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize(
    "name, columns",
    [
        ("income_ratio", {"request_id", "person_income", "loan_amnt"}),
        ("message_key_audit", {"batch_id", "msg_key", "msg_value"}),
        ("model_to_load_at_start", {"batch_id", "broker_time"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, name, columns):
    plan = physical_plan(JOBS[name](spark, awkward_dir))
    (scan,) = re.findall(r"FileScan parquet \[(.*?)]", plan)
    assert set(re.findall(r"(\w+)#", scan)) == columns
