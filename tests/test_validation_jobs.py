"""Compare model promotion and cross-validation to exact reference fits in plain Python."""

import pytest

from riskstream.learning.converged import fit_model
from riskstream.learning.validation import promote_if_better
from riskstream.loans import FEATURES
from riskstream.plans import training
from riskstream.plans.shared_sql import NEWEST_MODEL
from riskstream.sources.model_store import ModelStore
from tests.awkward_tables import make_clean_records
from tests.brute_force import FittedFeatures, build_examples, fit
from tests.support import (
    assert_same_rows,
    duckdb_rows,
    records_table,
    spark_rows,
    visible_files,
)


@pytest.fixture
def usable(data_dir):
    archive = duckdb_rows(data_dir, "FROM loan_applications ORDER BY record_id")
    fitted = fit(archive)
    return [row for row in archive if fitted.vector(row) and row["label"] in (0, 1)]


def test_each_fold_is_evaluated_with_model_trained_on_other_folds(
    spark, data_dir, usable
):
    first_record_ids = {}
    folds = [[] for _ in range(5)]
    for row in usable:
        group_key = row["application_id"] or row["record_id"]
        folds[first_record_ids.setdefault(group_key, row["record_id"]) % 5].append(row)
    expected = []
    for fold, test_rows in enumerate(folds):
        train_rows = [row for rows in folds if rows is not test_rows for row in rows]
        fitted = fit(train_rows)
        test_set = build_examples(test_rows, fitted)
        params = build_examples(train_rows, fitted).minimum() if test_set else None
        counts = {
            "n_train": len(train_rows),
            "n_test": len(test_set),
            "n_skipped": len(test_rows) - len(test_set),
        }
        loss, accuracy = (
            (test_set.loss(params), test_set.accuracy(params))
            if test_set
            else (None, None)
        )
        expected.append(
            {"fold": fold, **counts, "log_loss": loss, "accuracy": accuracy}
        )

    actual = spark_rows(training.cross_validate_classifier(spark, data_dir))

    assert_same_rows(actual, expected, tolerance=1e-3)


def test_model_with_lower_holdout_loss_is_served(spark, data_dir, usable, tmp_path):
    (saved,) = duckdb_rows(data_dir, f"WITH {NEWEST_MODEL} FROM models")
    (ids,) = duckdb_rows(data_dir, "SELECT max(model_id) + 1 AS next FROM saved_models")
    vocabularies = [saved["home_values"], saved["intent_values"], saved["prior_values"]]
    latest_batch_id = max((row["batch_id"] for row in usable), default=None)
    train_rows = [row for row in usable if row["batch_id"] != latest_batch_id]
    fitted_features = [FittedFeatures(vocabularies, saved["means"], saved["stddevs"])]
    param_vectors = [[*saved["weights"], saved["intercept"]]]
    expected = [
        {
            "role": "champion",
            "model_id": saved["model_id"],
            "rows_seen": saved["rows_seen"],
        }
    ]
    if train_rows:
        fitted_features.append(fit(train_rows))
        param_vectors.append(build_examples(train_rows, fitted_features[1]).minimum())
        expected.append(
            {
                "role": "challenger",
                "model_id": ids["next"],
                "rows_seen": len(train_rows),
            }
        )
    holdout = [
        r
        for r in usable
        if r["batch_id"] == latest_batch_id
        and all(f.vector(r) for f in fitted_features)
    ]
    for row, fitted, params in zip(expected, fitted_features, param_vectors):
        loss = build_examples(holdout, fitted).loss(params) if holdout else None
        row |= {"n_compared": len(holdout), "log_loss": loss, "is_serving": False}
    best_model = min(expected, key=lambda row: row["log_loss"] or 0)
    best_model["is_serving"] = True

    actual = spark_rows(
        training.promote_retrained_model(spark, data_dir, str(tmp_path))
    )

    assert_same_rows(actual, expected, tolerance=1e-3)
    assert (
        ModelStore(spark, str(tmp_path)).load_model().model_id == best_model["model_id"]
    )


def test_worse_challenger_is_not_saved(spark, tmp_path):
    latest_batch = [row | {"batch_id": 1} for row in make_clean_records(100)]
    mislabelled = [
        row | {"batch_id": 0, "label": 1 - row["label"]} for row in latest_batch
    ]
    champion = fit_model(records_table(spark, latest_batch), FEATURES)
    store = ModelStore(spark, str(tmp_path))

    result = promote_if_better(
        records_table(spark, mislabelled + latest_batch), FEATURES, champion, 1, store
    )

    assert result.select("role", "is_serving").collect() == [
        ("champion", True),
        ("challenger", False),
    ]
    assert visible_files(tmp_path) == []
