"""Test that results are unchanged when lookup tables are too large to broadcast or inline."""

from datetime import timedelta

import pytest

from riskstream.operators import evaluation, lookups, scorecards, vocabularies
from riskstream.plans import JOBS
from riskstream.sources.tables import create_small_dataframe
from tests.awkward_tables import START
from tests.support import (
    assert_same_rows,
    duckdb_rows,
    physical_plan,
    spark_rows,
    get_reference_sql,
)


@pytest.mark.parametrize("n_rows, is_broadcast", [(10, True), (1_000, False)])
def test_broadcasts_lookup_only_within_size_limit(
    spark, spark_conf, monkeypatch, n_rows, is_broadcast
):
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1_000)

    joined = spark.range(50).join(lookups.broadcast_if_small(spark.range(n_rows)), "id")

    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast


def test_skewed_key_spans_partitions_when_lookup_is_too_large_to_broadcast(
    spark, spark_conf, many_partitions, monkeypatch
):
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1_000)
    df = spark.range(0, 4_000, 1, 8).selectExpr("if(id % 4 = 0, id, 7) AS code")
    lookup_df, join = lookups.prepare_lookup(
        spark.range(3_000).selectExpr("id AS _key", "-id AS value")
    )

    joined = spark_rows(
        join(df, lookup_df, df.code).selectExpr("*", "spark_partition_id() AS task")
    )

    assert len(joined) == 4_000
    assert all(
        row["value"] == (-row["code"] if row["code"] < 3_000 else None)
        for row in joined
    )
    assert len({row["task"] for row in joined if row["code"] == 7}) > 2


def test_join_periods_matches_each_row_to_its_validity_interval(spark):
    def to_timestamp(seconds: int | None):
        return None if seconds is None else START + timedelta(seconds=seconds)

    bounds = {"a": (0, 1), "b": (1, 2), "c": (5, 9_000), "d": (9_000, None)}
    periods = create_small_dataframe(
        spark,
        [
            (name, to_timestamp(start), to_timestamp(end))
            for name, (start, end) in bounds.items()
        ],
        "name string, valid_from timestamp, valid_until timestamp",
    )
    expected = {
        -9_999: None,
        -1: None,
        0: "a",
        1: "b",
        2: None,
        5: "c",
        8_999: "c",
        9_000: "d",
    }
    expected |= {10**9: "d", None: None}
    df = create_small_dataframe(
        spark,
        [(seconds, to_timestamp(seconds)) for seconds in expected],
        "n int, t timestamp",
    )

    joined = spark_rows(lookups.join_periods(df, "t", periods))

    assert len(joined) == len(expected)
    assert {row["n"]: row["name"] for row in joined} == expected


@pytest.mark.parametrize(
    "name",
    [
        "rule_table_scorecards",
        "version_accuracy_matrix",
        "prediction_flips",
        "declared_one_hot",
        "features_per_batch",
        "score_with_model_as_of",
    ],
)
def test_job_matches_reference_sql_when_size_limits_are_exceeded(
    spark, spark_conf, monkeypatch, awkward_dir, name
):
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(vocabularies, "MAX_INLINE_VALUES", 1)
    monkeypatch.setattr(scorecards, "RULES_PER_PASS", 5)
    monkeypatch.setattr(evaluation, "VERSIONS_PER_PASS", 2)

    actual = spark_rows(JOBS[name](spark, awkward_dir))

    assert_same_rows(actual, duckdb_rows(awkward_dir, get_reference_sql(name)))
