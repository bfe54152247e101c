"""Test that sketch-based jobs stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from riskstream.loans import FEATURES
from riskstream.plans import audits, evaluation, intake, monitoring
from riskstream.plans.intake_sql import PARSE_MESSAGES
from riskstream.plans.scoring_sql import PREDICT_DEFAULTS
from tests.brute_force import group_by_batch
from tests.support import duckdb_rows, spark_rows


def assert_is_quantile(
    estimate: float, sorted_values: list[float], quantile: float
) -> None:
    """Assert the estimate is an observed value with a rank error of at most ``0.001 * n + 1``."""
    min_rank = bisect_left(sorted_values, estimate - 1e-12) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-12)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_quantiles_are_within_error_bounds(spark, data_dir):
    rows = spark_rows(audits.approx_number_quantiles(spark, data_dir))
    finite_values = {
        (batch_id, name): sorted(
            r[name] for r in batch if r[name] is not None and math.isfinite(r[name])
        )
        for batch_id, batch in group_by_batch(
            duckdb_rows(data_dir, "FROM loan_applications")
        ).items()
        for name in FEATURES.numbers
    }

    assert len(rows) == sum(map(bool, finite_values.values()))
    for row in rows:
        batch_id, name, n_values, *estimates = row.values()
        assert n_values == len(finite_values[batch_id, name])
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(
            estimates, (0.01, 0.25, 0.5, 0.75, 0.99), strict=True
        ):
            assert_is_quantile(estimate, finite_values[batch_id, name], quantile)


def test_approval_cutoffs_are_within_error_bounds(spark, data_dir):
    rows = spark_rows(
        evaluation.approx_approval_cutoffs(spark, data_dir), "approval_percent"
    )
    probabilities = sorted(
        row["probability"] for row in duckdb_rows(data_dir, PREDICT_DEFAULTS)
    )

    assert [row["approval_percent"] for row in rows] == list(range(10, 100, 10))
    for row in rows:
        assert row["n_scored"] == len(probabilities)
        if probabilities:
            assert_is_quantile(
                row["cutoff"], probabilities, row["approval_percent"] / 100
            )
        else:
            assert row["cutoff"] is None


def test_distinct_application_counts_are_within_error_bounds(spark, data_dir):
    rows = spark_rows(intake.approx_distinct_applications(spark, data_dir), "batch_id")
    batches = group_by_batch(duckdb_rows(data_dir, PARSE_MESSAGES))
    seen = set()

    assert [row["batch_id"] for row in rows] == list(batches)
    for row, batch in zip(rows, batches.values()):
        ids = [record["application_id"] for record in batch if record["application_id"]]
        seen.update(ids)
        assert row["n_with_id"] == len(ids)
        for column, exact in ("distinct_in_batch", len(set(ids))), (
            "distinct_so_far",
            len(seen),
        ):
            assert abs(row[column] - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_frequent_key_counts_are_within_error_bounds(spark, data_dir):
    rows = spark_rows(monitoring.stream_frequent_keys(spark, data_dir))
    keyed_messages = duckdb_rows(
        data_dir, "SELECT msg_key FROM loan_messages WHERE msg_key IS NOT NULL"
    )
    counts = Counter(
        message["msg_key"].decode(errors="replace") for message in keyed_messages
    )

    heavy_hitters = {
        key for key, count in counts.items() if count > 0.01 * len(keyed_messages)
    }
    assert heavy_hitters <= {row["key_text"] for row in rows}
    for row in rows:
        assert row["n_keyed"] == len(keyed_messages)
        assert counts[row["key_text"]] >= 0.005 * len(keyed_messages)
        assert abs(row["estimated_count"] - counts[row["key_text"]]) <= 0.005 * len(
            keyed_messages
        )
