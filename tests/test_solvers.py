"""Tests for the solvers on partitioned, high-dimensional and sorted data, and with outliers."""

import numpy as np
import pytest

from riskstream.learning.converged import TIGHT_TOLERANCE, fit_logistic_regression
from riskstream.learning.examples import examples_from_records
from riskstream.learning.gradient import (
    MAX_SEPARATE_SUMS,
    GradientSteps,
    objective_gradients,
)
from riskstream.learning.sgd import OnePassSgd
from riskstream.loans import AMOUNT, FEATURES, INTENT
from riskstream.models import Coefficients, FeatureState
from riskstream.sources.tables import create_small_dataframe
from tests.awkward_tables import make_clean_records
from tests.brute_force import Examples, FittedFeatures, build_examples, fit
from tests.support import records_table, spark_rows


def spark_examples(spark, rows: list[dict], fitted: FittedFeatures):
    state = FeatureState(fitted.vocabularies, fitted.means, fitted.stddevs)
    return examples_from_records(records_table(spark, rows), FEATURES, state)


def to_parameter_vector(model: Coefficients) -> np.ndarray:
    return np.array([*model.weights, model.intercept])


@pytest.mark.parametrize("n_intents", [3, MAX_SEPARATE_SUMS + 10])
def test_gradient_descent_matches_reference_for_any_feature_count(
    spark, many_partitions, n_intents
):
    rows = [
        row | {INTENT: str(i % n_intents)}
        for i, row in enumerate(make_clean_records(200))
    ]
    fitted = fit(
        [*rows, rows[0] | {INTENT: "!not in the batch"}, rows[0] | {INTENT: "last"}]
    )
    examples_df = spark_examples(spark, rows, fitted).repartition(3)
    reference = build_examples(rows, fitted)

    model = GradientSteps().update(examples_df, Coefficients.zeros(fitted.width))
    intercept_row, *weight_rows = spark_rows(
        objective_gradients(examples_df, model, by=[]), "slot"
    )

    assert to_parameter_vector(model) == pytest.approx(
        reference.after_five_steps(np.zeros(fitted.width + 1))
    )
    gradients = [row["gradient"] for row in [*weight_rows, intercept_row]]
    assert gradients == pytest.approx(reference.gradient(to_parameter_vector(model)))


@pytest.mark.parametrize("n_shards", [1, 6])
def test_sgd_on_label_sorted_data_generalizes_to_holdout(spark, n_shards):
    rows = make_clean_records(5_000)
    train_rows = sorted(rows[:4_000], key=lambda row: row["label"])
    holdout_rows = rows[4_000:]
    fitted = fit(train_rows)
    examples_df = spark_examples(spark, train_rows, fitted)

    model = OnePassSgd(n_shards=n_shards).update(
        examples_df, Coefficients.zeros(fitted.width)
    )

    holdout = build_examples(holdout_rows, fitted)
    optimum = build_examples(train_rows, fitted).minimum()
    assert (
        holdout.accuracy(to_parameter_vector(model)) >= holdout.accuracy(optimum) - 0.02
    )


def test_sgd_is_robust_to_single_outlier(spark):
    rows = make_clean_records(1_000)
    fitted = fit(rows)
    examples_df = spark_examples(
        spark, [*rows, rows[0] | {AMOUNT: 2**31 - 1, "label": 0}], fitted
    )

    model = OnePassSgd().update(
        examples_df.coalesce(1), Coefficients.zeros(fitted.width)
    )

    reference = build_examples(rows, fitted)
    assert (
        reference.loss(to_parameter_vector(model))
        <= reference.loss(reference.minimum()) + 0.05
    )


def test_outliers_in_every_mini_batch_do_not_stall_learning(spark):
    rows = make_clean_records(20_000)
    fitted = fit(rows)
    outliers = [row | {AMOUNT: 2**31 - 1} for row in rows[:200]]
    examples_df = spark_examples(spark, rows + outliers, fitted).coalesce(1)

    model = OnePassSgd().update(
        examples_df, Coefficients.zeros(fitted.width), rows_seen=10_000
    )

    reference = build_examples(rows, fitted)
    assert (
        reference.loss(to_parameter_vector(model))
        <= reference.loss(reference.minimum()) + 0.15
    )


def test_single_class_batch_degrades_accuracy_only_in_forgetful_mode(spark):
    rows = make_clean_records(1_000)
    fitted = fit(rows)
    reference = build_examples(rows, fitted)
    *weights, intercept = optimum = reference.minimum().tolist()
    positive_rows = [row | {"label": 1} for row in rows[:300]]
    examples_df = spark_examples(spark, positive_rows, fitted).coalesce(1)

    def update_and_get_accuracy(solver: OnePassSgd) -> float:
        model = solver.update(
            examples_df, Coefficients(weights, intercept), rows_seen=50_000
        )
        return reference.accuracy(to_parameter_vector(model))

    assert update_and_get_accuracy(OnePassSgd()) >= reference.accuracy(optimum) - 0.01
    assert (
        update_and_get_accuracy(OnePassSgd(forgetful=True))
        <= reference.accuracy(optimum) - 0.2
    )


@pytest.mark.parametrize("solver", [GradientSteps(), OnePassSgd()])
def test_empty_batch_leaves_coefficients_unchanged(spark, solver):
    fitted = fit(make_clean_records(50))
    initial = Coefficients([0.5] * fitted.width, intercept=-1.0)
    assert solver.update(spark_examples(spark, [], fitted), initial) == initial


def test_logistic_regression_on_single_class_has_finite_coefficients(spark):
    vectors_df = create_small_dataframe(
        spark, [([1.0], 1), ([2.0], 1)], "features array<double>, label int"
    )
    model = fit_logistic_regression(vectors_df)
    assert model.weights == [0.0] and 20 < model.intercept < np.inf


def test_logistic_regression_converges_with_large_intercept(spark):
    rng = np.random.default_rng(0)
    rows = [
        ([50 + x], int(rng.random() < 1 / (1 + np.exp(-x))))
        for x in rng.normal(size=500)
    ]
    vectors_df = create_small_dataframe(
        spark, rows, "features array<double>, label int"
    )

    model = fit_logistic_regression(vectors_df, tolerance=TIGHT_TOLERANCE)

    assert (
        model.intercept < -30
        and np.abs(Examples(rows).gradient(to_parameter_vector(model))).max() < 1e-5
    )


def test_sgd_does_not_downweight_large_norm_examples(spark):
    # The gradients of the two large-norm examples cancel all the others, so the optimum is zero.
    rows = [(0, 50.0), (1, -50.0), *[(1, 1.0), (0, -1.0)] * 50]
    examples_df = create_small_dataframe(spark, rows, "label int, number_0 double")

    model = OnePassSgd(n_shards=1, min_rows=len(rows)).update(
        examples_df, Coefficients.zeros(1)
    )

    assert to_parameter_vector(model) == pytest.approx([0, 0], abs=1e-9)


@pytest.mark.parametrize("number", [0.5, 1e6])
def test_forgetful_mode_corrects_misclassification_from_one_record(spark, number):
    examples_df = create_small_dataframe(
        spark, [(0, number)], "label int, number_0 double"
    )

    model = OnePassSgd(forgetful=True).update(
        examples_df, Coefficients([9.0], 40.0), rows_seen=10**6
    )

    assert model.weights[0] * number + model.intercept < 0
