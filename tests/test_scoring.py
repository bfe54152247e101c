"""Tests that scoring without feature vectors matches the dot product for any vocabulary size."""

import math
import random

import numpy as np
import pytest

from riskstream.loans import FEATURES, HOME_OWNERSHIP, INTENT, RATE
from riskstream.models import Coefficients, FeatureSpec, FeatureState, Model
from riskstream.operators.evaluation import compute_psi_by_batch
from riskstream.operators.scoring import explain_defaults, score, score_with_status
from riskstream.operators.vocabularies import MAX_INLINE_VALUES
from riskstream.sources.tables import create_small_dataframe
from tests.awkward_tables import make_clean_records
from tests.brute_force import fit
from tests.support import physical_plan, records_table, spark_rows


@pytest.mark.parametrize("n_intents", [1, MAX_INLINE_VALUES + 1])
def test_margins_and_statuses(spark, n_intents):
    rows = [
        row | {INTENT: str(row["record_id"] % n_intents)}
        for row in make_clean_records(300)
    ]
    fitted, rng = fit(rows), random.Random(2)
    weights = [rng.gauss(0, 1) for _ in range(fitted.width)]
    state = FeatureState(fitted.vocabularies, fitted.means, fitted.stddevs)
    overrides_by_status = {
        "missing_category": {INTENT: None, HOME_OWNERSHIP: "BOAT"},
        "unseen_category": {INTENT: "new", RATE: None},
        "bad_number": {RATE: math.inf},
    }
    for row, overrides in zip(rows, overrides_by_status.values()):
        row.update(overrides)

    model = Model(state, Coefficients(weights, intercept=0.5))
    scored_df = score_with_status(records_table(spark, rows), FEATURES, model)

    results = spark_rows(scored_df, "record_id")
    margins = [np.dot(weights, fitted.vector(row)) + 0.5 for row in rows[3:]]
    assert [row["status"] for row in results] == [*overrides_by_status] + [
        "scored"
    ] * len(margins)
    assert [row["margin"] for row in results] == pytest.approx([None] * 3 + margins)
    assert ("Join" in physical_plan(scored_df)) == (n_intents > MAX_INLINE_VALUES)


def test_untrained_model_returns_null_predictions(spark):
    scored_df = score(records_table(spark, make_clean_records(1)), FEATURES, Model())
    assert scored_df.select("model_id", "margin", "prediction").collect() == [
        (None, None, None)
    ]


def test_reasons_are_the_largest_positive_contributions(spark):
    spec = FeatureSpec(("home",), ("income", "rate"))
    state = FeatureState(
        [["rent", "own", "other"]], means=[100.0, 10.0], stddevs=[50.0, 2.0]
    )
    model = Model(state, Coefficients([2.0, -0.5, -1.0, 0.5], intercept=-1.0))
    rows = [(1, "rent", 0.0, 11.0), (2, "own", 100.0, 18.0), (3, "own", 50.0, 10.0)]
    records_df = create_small_dataframe(
        spark, rows, "n int, home string, income double, rate double"
    )

    reasons_df = explain_defaults(records_df, spec, model, n_reasons=2).drop(
        *spec.columns
    )

    # The mean effect of `home` is 0.5. Record 3 (margin -0.5) is not a default, so has no reasons.
    assert sorted(reasons_df.collect()) == [
        (1, 1, "income", 2.0),
        (1, 2, "home", 1.5),
        (2, 1, "rate", 2.0),
    ]


def test_psi_uses_first_scored_batch_as_baseline(spark):
    probs_by_batch = {
        1: [None],
        2: [0.1, 0.2, 0.3, 0.9],
        5: [0.5, 0.7, 1.0, 0.6],
        9: [0.0, 0.4, 0.1, 0.5],
    }
    rows = [
        (batch_id, prob) for batch_id, probs in probs_by_batch.items() for prob in probs
    ]

    psi_df = compute_psi_by_batch(
        create_small_dataframe(spark, rows, "batch_id int, probability double"), 2
    )

    # With additive smoothing of 0.5 per bin, the proportions shift from (0.7, 0.3) to (0.1, 0.9).
    expected_psi = pytest.approx(0.6 * math.log(7) + 0.6 * math.log(3))
    assert sorted(psi_df.collect()) == [(2, 4, 0.0), (5, 4, expected_psi), (9, 4, 0.0)]
