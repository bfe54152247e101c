"""Tests that generated labels, ids and attributes are correctly distributed and deterministic."""

import itertools
import json
import math
import re
from collections import Counter

import numpy as np
import pytest

from riskstream import loans
from riskstream.plans import publishing, scorecards
from riskstream.plans.shared_sql import REQUESTS_WITH_RATIO, RISK_SCORE
from tests import awkward_tables
from tests.brute_force import group_by_batch
from tests.support import (
    assert_same_rows,
    assert_within_chance,
    duckdb_rows,
    spark_rows,
)

UUID_4 = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


@pytest.fixture
def requests(data_dir):
    """Return requests keyed by id, with loan-to-income ratio, risk score and occurrence count."""
    sql = f"""WITH {REQUESTS_WITH_RATIO}
        SELECT *, {RISK_SCORE} AS risk_score, count(*) AS n_copies FROM requests GROUP BY ALL"""
    return {row["request_id"]: row for row in duckdb_rows(data_dir, sql)}


def to_iso_string(timestamp):
    return timestamp and timestamp.isoformat()


def test_label_noise_only_flips_low_scores_to_default(spark, data_dir, requests):
    rows = spark_rows(scorecards.noisy_default_labels(spark, data_dir), "request_id")

    assert [(row["request_id"], row["risk_score"]) for row in rows] == sorted(
        (request_id, request["risk_score"]) for request_id, request in requests.items()
    )
    assert all(row["label"] == 1 for row in rows if row["risk_score"] > 60)
    low_risk_rows = [row for row in rows if row["risk_score"] <= 60]
    for group in [low_risk_rows, *group_by_batch(low_risk_rows, "risk_score").values()]:
        if len(group) >= 200:
            assert_within_chance(
                np.mean([row["label"] for row in group]), 0.15, len(group)
            )


def test_published_messages_contain_request_and_three_derived_fields(
    spark, data_dir, requests
):
    rows = spark_rows(publishing.publish_labelled_applications(spark, data_dir))
    labelled = spark_rows(scorecards.noisy_default_labels(spark, data_dir))
    labels = {row["request_id"]: row["label"] for row in labelled}

    expected_counts = {
        request_id: request["n_copies"] for request_id, request in requests.items()
    }
    assert Counter(row["request_id"] for row in rows) == expected_counts
    for row in rows:
        request, message = requests[row["request_id"]], json.loads(row["value_text"])
        assert row["key_text"] == (request["application_id"] or None)
        assert row["timestamp_text"] == to_iso_string(request["received_at"])
        assert row[loans.RATIO] == request[loans.RATIO]
        assert row["label"] == labels[row["request_id"]]

        expected = request | {"timestamp": row["timestamp_text"], "label": row["label"]}
        if message[loans.RATE] in ("NaN", "Infinity", "-Infinity"):
            message[loans.RATE] = float(message[loans.RATE])
        assert_same_rows(
            [message], [{name: expected[name] for name in loans.MESSAGE_FIELDS}]
        )


def test_stamp_requests_keeps_existing_ids_and_generates_unique_ones(
    spark, data_dir, requests
):
    rows = spark_rows(publishing.stamp_requests(spark, data_dir), "request_id")

    assert [row["request_id"] for row in rows] == sorted(requests)
    id_counts = Counter(row["application_id"] for row in rows)
    for row in rows:
        request = requests[row["request_id"]]
        assert row["timestamp_text"] == to_iso_string(request["received_at"])
        assert row["id_is_new"] == (not request["application_id"])
        if row["id_is_new"]:
            assert (
                UUID_4.fullmatch(row["application_id"])
                and id_counts[row["application_id"]] == 1
            )
        else:
            assert row["application_id"] == request["application_id"]


def test_generates_one_application_per_event(spark, data_dir):
    rows = spark_rows(publishing.synthetic_applications(spark, data_dir), "event_id")
    first_ts_sql = (
        "SELECT event_id, min(ts) AS ts FROM events GROUP BY event_id ORDER BY event_id"
    )
    events = duckdb_rows(data_dir, first_ts_sql)

    assert [(row["event_id"], row["timestamp_text"]) for row in rows] == [
        (event["event_id"], to_iso_string(event["ts"])) for event in events
    ]
    ids = {row["application_id"] for row in rows}
    assert len(ids) == len(rows) and all(map(UUID_4.fullmatch, ids))


def test_stream_publishes_each_event_once_and_matches_batch_job(
    spark, data_dir, tmp_path
):
    publishing.stream_generate_applications(spark, data_dir, str(tmp_path))
    rows = spark_rows(
        publishing.stream_generate_applications(spark, data_dir, str(tmp_path))
    )
    expected_by_event = group_by_batch(
        spark_rows(publishing.synthetic_applications(spark, data_dir)), "event_id"
    )
    events = duckdb_rows(data_dir, "SELECT event_id, ts FROM events")

    messages = [row | json.loads(row["value_text"]) for row in rows]
    assert Counter((m["event_id"], m["timestamp"]) for m in messages) == Counter(
        (event["event_id"], to_iso_string(event["ts"])) for event in events
    )
    for message in messages:
        (application,) = expected_by_event[message["event_id"]]
        assert (
            message["key_text"]
            == message["application_id"]
            == application["application_id"]
        )
        assert all(
            message[name] == application[name] for name in loans.REQUEST_ATTRIBUTES
        )
        assert message[loans.RATIO] == round(
            message[loans.AMOUNT] / message[loans.INCOME], 2
        )
        must_default = (
            message[loans.PRIOR_DEFAULT] == "Yes" and message[loans.RATIO] > 0.4
        )
        assert message["label"] in ((1,) if must_default else (0, 1))


def test_sampled_attributes_are_uniform_and_independent(spark, sample_dir):
    rows = spark_rows(publishing.synthetic_applications(spark, sample_dir))
    five_std_errors = 5 / math.sqrt(len(rows))

    for name, values in loans.CATEGORY_VALUES.items():
        counts = Counter(row[name] for row in rows)
        assert set(counts) == set(values)
        for count in counts.values():
            assert_within_chance(count / len(rows), 1 / len(values), len(rows))

    samples = {
        name: np.array([row[name] for row in rows]) for name in loans.NUMBER_RANGES
    }
    for name, (low, high) in loans.NUMBER_RANGES.items():
        assert low <= samples[name].min() and samples[name].max() <= high
        stddev = (high - low) / math.sqrt(12)
        assert abs(samples[name].mean() - (low + high) / 2) < five_std_errors * stddev
    for x, y in itertools.combinations(samples.values(), 2):
        assert abs(np.corrcoef(x, y)[0, 1]) < five_std_errors
    assert set(samples[loans.RATE]) == {tenths / 10 for tenths in range(100, 201)}


@pytest.mark.parametrize(
    "job",
    [
        publishing.stamp_requests,
        publishing.synthetic_applications,
        publishing.publish_labelled_applications,
        scorecards.noisy_default_labels,
    ],
)
def test_random_values_are_independent_of_row_order_and_file_layout(
    spark, awkward_dir, tmp_path, job
):
    reversed_tables = {
        name: rows[::-1] for name, rows in awkward_tables.build_tables().items()
    }
    repartitioned_dir = awkward_tables.write(tmp_path, reversed_tables, n_files=7)

    assert_same_rows(
        spark_rows(job(spark, repartitioned_dir)), spark_rows(job(spark, awkward_dir))
    )
