"""Tests for scorecard boundary values and application id collisions."""

from dataclasses import replace

from riskstream import loans
from riskstream.operators.requests import (
    fill_application_ids,
    with_loan_to_income_ratio,
)
from riskstream.sources.tables import create_small_dataframe
from tests.support import spark_rows


def test_scorecard_uses_strict_comparisons_and_rounded_ratio(spark):
    expected = {
        (30_000, "OWN", 12_000, "VENTURE", 15.0, "No"): (0, 0),
        (30_000, "OWN", 12_120, "VENTURE", 15.0, "No"): (0, 0),
        (30_000, "OWN", 12_150, "VENTURE", 15.0, "No"): (25, 0),
        (30_000, "RENT", 12_000, "VENTURE", 15.0, "Yes"): (60, 0),
        (30_000, "OWN", 12_000, "VENTURE", 15.1, "Yes"): (65, 1),
        (29_999, "OWN", 12_300, "MEDICAL", 15.1, "No"): (65, 1),
        (29_999, "RENT", 12_300, "PERSONAL", 15.1, "Yes"): (125, 1),
        (0, "rent", 1, " MEDICAL", float("nan"), "yes"): (20, 0),
        (None, None, None, None, None, None): (0, 0),
    }
    schema = ", ".join(
        f"{name} {loans.MESSAGE_FIELDS[name]}" for name in loans.REQUEST_ATTRIBUTES
    )
    requests_df = with_loan_to_income_ratio(
        create_small_dataframe(spark, list(expected), schema)
    )

    labelled_df = replace(loans.SCORECARD, noise=0.0).label(
        requests_df, key=loans.INCOME
    )

    assert labelled_df.select("risk_score", "label").collect() == list(
        expected.values()
    )


def test_generated_id_avoids_collision_with_existing_id(spark):
    def fill_ids(ids: dict) -> dict:
        requests_df = create_small_dataframe(
            spark, list(ids.items()), "request_id bigint, application_id string"
        )
        filled_rows = spark_rows(fill_application_ids(requests_df))
        return {row["request_id"]: row["application_id"] for row in filled_rows}

    first = fill_ids({1: None, 2: "", 3: " "})
    second = fill_ids({1: None, 2: "", 3: first[1]})

    assert first[3] == " "
    assert (second[2], second[3]) == (first[2], first[1])
    assert len(set(second.values())) == 3
