"""Compare training jobs to a reference: exactly for fixed update rules, else by model quality."""

import json
import math

import numpy as np
import pytest

from riskstream.loans import FULL_WIDTH
from riskstream.plans import publishing, stream_training, training
from riskstream.plans.features_sql import DENSIFY_VECTORS
from riskstream.plans.intake_sql import PARSE_MESSAGES
from riskstream.plans.shared_sql import NEWEST_MODEL
from tests.brute_force import (
    Examples,
    FittedFeatures,
    build_examples,
    fit,
    group_by_batch,
    compute_training_history,
)
from tests.support import assert_same_rows, duckdb_rows, spark_rows, visible_files

# How far the accuracy of a one-pass learner may fall below that of a converged fit.
ACCURACY_TOLERANCE = 0.15


@pytest.fixture
def messages(data_dir):
    return duckdb_rows(data_dir, PARSE_MESSAGES)


@pytest.fixture
def archive(data_dir):
    return duckdb_rows(data_dir, "FROM loan_applications")


@pytest.fixture
def learner_rows(data_dir):
    sql = f"SELECT d.*, batch_id FROM ({DENSIFY_VECTORS}) d JOIN learner_rows USING (row_id)"
    return duckdb_rows(data_dir, sql)


def usable(rows: list[dict]) -> Examples:
    return Examples(
        [(row["features"], row["label"]) for row in rows if row["is_usable"]]
    )


def row_to_parameter_vector(row: dict) -> np.ndarray:
    return np.array([*row["weights"], row["intercept"]])


def only(rows: list[dict], columns: str) -> list[dict]:
    return [{name: row[name] for name in columns.split()} for row in rows]


def assert_history_consistent(
    history: list[dict], batches: list[Examples], start
) -> None:
    """Assert that each row's accuracy matches its weights, which change iff there are examples."""
    prev_params = list(start)
    for row, examples in zip(history, batches, strict=True):
        assert row["n_used"] == len(examples)
        assert row["accuracy"] == pytest.approx(
            examples.accuracy(row_to_parameter_vector(row))
        )
        assert (list(row_to_parameter_vector(row)) != prev_params) == bool(examples)
        prev_params = list(row_to_parameter_vector(row))


def assert_near_converged(history: list[dict], all_examples: Examples) -> None:
    if all_examples:
        batch_sizes = [row["n_used"] for row in history]
        mean_accuracy = np.average(
            [row["accuracy"] for row in history], weights=batch_sizes
        )
        assert (
            mean_accuracy
            >= all_examples.accuracy(all_examples.minimum()) - ACCURACY_TOLERANCE
        )


def test_classifier_refits_features_on_every_micro_batch(
    spark, data_dir, messages, tmp_path
):
    result = stream_training.stream_train_classifier(spark, data_dir, str(tmp_path))
    history = spark_rows(result, "batch_id")
    batches = group_by_batch(messages)

    assert only(history, "batch_id model_id n_rows") == only(
        compute_training_history(messages), "batch_id model_id n_rows"
    )
    examples = [build_examples(batch, fit(batch)) for batch in batches.values()]
    fitted_features = list(map(fit, batches.values()))
    # A batch with vectors but no labels reindexes the features without training the model.
    comparable_indices = [
        i for i, fitted in enumerate(fitted_features) if examples[i] or not fitted
    ]
    for i, row in enumerate(history):
        assert not fitted_features[i] or len(row["weights"]) == fitted_features[i].width
        if i in comparable_indices:
            start = row_to_parameter_vector(history[i - 1]) if i else [0.0]
            assert_history_consistent([row], [examples[i]], start)
        else:
            assert (row["n_used"], row["accuracy"]) == (0, 0)
    assert_near_converged(history, build_examples(messages, fit(messages)))
    assert visible_files(tmp_path) == sorted(
        [f"metrics/batch_{batch_id}_metrics.json" for batch_id in batches]
        + [
            f"models/model_{i}_batch_{batch_id}.json"
            for i, batch_id in enumerate(batches, 1)
        ]
    )


def test_frozen_features_are_fitted_on_first_usable_batch(spark, data_dir, messages):
    history = spark_rows(
        stream_training.stream_train_frozen_features(spark, data_dir), "batch_id"
    )
    batches = list(group_by_batch(messages).values())
    frozen_features = next(filter(None, map(fit, batches)), None)

    assert [row["n_used"] + row["n_skipped"] for row in history] == list(
        map(len, batches)
    )
    assert_history_consistent(
        history, [build_examples(b, frozen_features) for b in batches], start=[0.0]
    )
    assert_near_converged(history, build_examples(messages, frozen_features))


def test_training_resumes_from_latest_complete_saved_model(spark, data_dir, messages):
    history = spark_rows(
        stream_training.stream_train_from_saved_model(spark, data_dir), "batch_id"
    )
    (saved,) = duckdb_rows(data_dir, f"WITH {NEWEST_MODEL} FROM models")
    vocabularies = [saved["home_values"], saved["intent_values"], saved["prior_values"]]
    fitted = FittedFeatures(vocabularies, saved["means"], saved["stddevs"])
    examples = [
        build_examples(batch, fitted) for batch in group_by_batch(messages).values()
    ]

    assert_history_consistent(history, examples, start=row_to_parameter_vector(saved))
    assert_near_converged(history, build_examples(messages, fitted))
    for prev_row, row in zip([saved, *history], history):
        assert row["model_id"] == prev_row["model_id"] + 1
        assert row["rows_seen"] == prev_row["rows_seen"] + row["n_used"]


def test_restart_after_stop_and_crash_matches_uninterrupted_run(
    spark, data_dir, messages, tmp_path
):
    history = spark_rows(
        stream_training.stream_train_restart(spark, data_dir, str(tmp_path))
    )

    columns = "batch_id model_id rows_seen accuracy weights intercept"
    assert_same_rows(history, only(compute_training_history(messages), columns))
    assert len(visible_files(tmp_path)) == 2 * len(history)


def test_messages_are_scored_before_training_on_their_labels(spark, data_dir, messages):
    rows = spark_rows(stream_training.stream_score_then_train(spark, data_dir))
    decisions = {row["msg_offset"]: row for row in rows}

    assert len(rows) == len(messages)
    frozen_features, outcomes = None, []
    for n_prior_batches, (batch_id, batch) in enumerate(
        group_by_batch(messages).items()
    ):
        for message in batch:
            decision = decisions[message["msg_offset"]]
            is_scorable = bool(frozen_features and frozen_features.vector(message))
            assert decision["batch_id"] == batch_id
            assert decision["model_id"] == (
                n_prior_batches if frozen_features else None
            )
            assert (decision["prediction"] is not None) == is_scorable
            if is_scorable and message["label"] in (0, 1):
                is_correct = decision["prediction"] == message["label"]
                outcomes.append({"n_used": 1, "accuracy": is_correct})
        frozen_features = frozen_features or fit(batch)
    assert_near_converged(outcomes, build_examples(messages, frozen_features))


def test_live_training_processes_backlog_once(spark, data_dir, messages, tmp_path):
    history = spark_rows(
        stream_training.live_topic_training(spark, data_dir, str(tmp_path))
    )
    rerun_history = spark_rows(
        stream_training.live_topic_training(spark, data_dir, str(tmp_path))
    )

    backlog = build_examples(messages, fit(messages))
    assert_history_consistent(history, [backlog] if messages else [], start=[0.0])
    assert_near_converged(history, backlog)
    assert rerun_history == history


def test_trains_on_published_requests_in_daily_batches(spark, data_dir):
    history = spark_rows(stream_training.publish_and_train(spark, data_dir), "model_id")
    requests = duckdb_rows(data_dir, "FROM loan_requests")
    request_dates = {
        r["request_id"]: r["received_at"] and r["received_at"].date() for r in requests
    }
    records = [
        _with_float_rate(json.loads(row["value_text"]))
        | {"day": request_dates[row["request_id"]]}
        for row in spark_rows(publishing.publish_labelled_applications(spark, data_dir))
    ]

    assert [tuple(row.values())[:-1] for row in history] == [
        (model_id, day, len(batch), len(build_examples(batch, fit(batch))))
        for model_id, (day, batch) in enumerate(
            group_by_batch(records, "day").items(), start=1
        )
    ]
    assert_near_converged(history, build_examples(records, fit(records)))


def _with_float_rate(record: dict) -> dict:
    rate = record["loan_int_rate"]
    return record | {"loan_int_rate": None if rate is None else float(rate)}


def test_backfill_matches_reference_gradient_descent(spark, data_dir, archive):
    history = spark_rows(training.backfill_train_batches(spark, data_dir))

    columns = "batch_id model_id n_rows n_used n_correct accuracy"
    assert_same_rows(history, only(compute_training_history(archive), columns))


def test_retraining_converges_and_scores_unlabelled_records(spark, data_dir, archive):
    scored = spark_rows(training.retrain_full_history(spark, data_dir))
    fitted = fit(archive)
    labels = {
        record["record_id"]: record["label"]
        for record in archive
        if fitted.vector(record)
    }

    assert sorted(row["record_id"] for row in scored) == sorted(labels)
    losses = []
    for row in scored:
        label = labels[row["record_id"]]
        probability = row["probability"]
        assert row["was_trained_on"] == (label in (0, 1))
        assert row["prediction"] == (probability > 0.5)
        if row["was_trained_on"]:
            losses.append(-math.log(probability if label else 1 - probability))
    if examples := build_examples(archive, fitted):
        assert np.mean(losses) == pytest.approx(
            examples.loss(examples.minimum()), abs=1e-3
        )


def test_one_pass_model_reports_training_accuracy(spark, data_dir, learner_rows):
    history = spark_rows(
        training.one_pass_incremental_model(spark, data_dir), "batch_id"
    )
    batches = list(map(usable, group_by_batch(learner_rows).values()))

    assert [row["rows_seen"] for row in history] == list(
        np.cumsum(list(map(len, batches)))
    )
    assert_history_consistent(history, batches, start=np.zeros(FULL_WIDTH + 1))
    assert_near_converged(history, usable(learner_rows))


def test_weights_after_each_batch(spark, data_dir, learner_rows):
    params, expected = np.zeros(FULL_WIDTH + 1), []
    for batch_id, batch in group_by_batch(learner_rows).items():
        params = usable(batch).after_five_steps(params)
        slots = range(-1, FULL_WIDTH)
        expected += [
            {"batch_id": batch_id, "slot": s, "weight": float(params[s])} for s in slots
        ]

    assert_same_rows(
        spark_rows(training.incremental_gradient_weights(spark, data_dir)), expected
    )


def test_metrics_before_and_after_training(spark, data_dir, learner_rows):
    params, expected = np.zeros(FULL_WIDTH + 1), []
    for batch_id, batch in group_by_batch(learner_rows).items():
        if examples := usable(batch):
            prev_params = params
            params = examples.after_five_steps(params)
            expected.append(
                {
                    "batch_id": batch_id,
                    "n_used": len(examples),
                    "accuracy_before": examples.accuracy(prev_params),
                    "accuracy_after": examples.accuracy(params),
                    "log_loss_before": examples.loss(prev_params),
                    "log_loss_after": examples.loss(params),
                }
            )

    assert_same_rows(
        spark_rows(training.test_then_train_accuracy(spark, data_dir)), expected
    )


def test_regularization_strengths_are_compared_on_unseen_batches(
    spark, data_dir, learner_rows
):
    batches = list(filter(None, map(usable, group_by_batch(learner_rows).values())))
    expected = []
    for alpha in (0.00001, 0.0001, 0.001, 0.01, 0.1):
        params, total_loss = np.zeros(FULL_WIDTH + 1), 0.0
        for examples in batches:
            total_loss += examples.loss(params) * len(examples)
            params = examples.after_five_steps(params, alpha)
        log_loss = total_loss / sum(map(len, batches)) if batches else None
        norm = math.hypot(*params[:-1])
        expected.append(
            dict(alpha=alpha, log_loss=log_loss, weight_norm=norm, is_best=False)
        )
    min(expected, key=lambda row: row["log_loss"] or 0)["is_best"] = True

    assert_same_rows(spark_rows(training.penalty_sweep(spark, data_dir)), expected)


def test_converged_fit_is_a_stationary_point(spark, data_dir, learner_rows):
    (row,) = spark_rows(training.converged_logistic_fit(spark, data_dir))

    if examples := usable(learner_rows):
        assert row["n_used"] == len(examples)
        assert np.abs(examples.gradient(row_to_parameter_vector(row))).max() < 1e-5
        assert row["objective"] == pytest.approx(
            examples.objective(examples.minimum()), rel=1e-9
        )
    else:
        assert row == {
            "n_used": 0,
            "objective": None,
            "weights": None,
            "intercept": None,
        }
