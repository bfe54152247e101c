"""Solver diagnostics over a table of batched examples.

The input has ``batch_id``, ``features``, ``label`` and ``is_usable``. Results hold a few values
per batch, which the solvers have already collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from riskstream.learning.converged import TIGHT_TOLERANCE, fit_logistic_regression
from riskstream.learning.examples import evaluate, examples_from_vectors
from riskstream.learning.gradient import GradientSteps
from riskstream.learning.sgd import OnePassSgd
from riskstream.models import DEFAULT_PENALTY, INTERCEPT_SLOT, Coefficients, Evaluation
from riskstream.sources.batches import cached_batch, iterate_batches
from riskstream.sources.tables import create_small_dataframe


def trace_sgd_training(
    df: DataFrame, n_features: int, solver: OnePassSgd = OnePassSgd()
) -> DataFrame:
    """Return the coefficients and training accuracy after one pass over each batch."""
    model = Coefficients.zeros(n_features)
    rows_seen = 0
    trace = []
    for batch_id, examples in _iter_cached_batches(df, n_features):
        model = solver.update(examples, model, rows_seen)
        (result,) = evaluate(examples, [model])
        rows_seen += result.n_used
        trace.append(
            (
                batch_id,
                result.n_used,
                rows_seen,
                model.weights,
                model.intercept,
                result.accuracy,
            )
        )
    schema = """batch_id bigint, n_used bigint, rows_seen bigint,
        weights array<double>, intercept double, accuracy double"""
    return create_small_dataframe(df.sparkSession, trace, schema)


def trace_weights(
    df: DataFrame, n_features: int, solver: GradientSteps = GradientSteps()
) -> DataFrame:
    """Return the weight of every slot after each batch's gradient steps."""
    model, trace = Coefficients.zeros(n_features), []
    for batch_id, examples in _iter_cached_batches(df, n_features):
        (model,) = solver.descend(examples, [model], [solver.penalty])
        slots = enumerate([model.intercept, *model.weights], start=INTERCEPT_SLOT)
        trace += [(batch_id, slot, weight) for slot, weight in slots]
    return create_small_dataframe(
        df.sparkSession, trace, "batch_id bigint, slot int, weight double"
    )


def compare_before_and_after(
    df: DataFrame, n_features: int, solver: GradientSteps = GradientSteps()
) -> DataFrame:
    """Return accuracy and loss on each non-empty batch, before and after training on it."""
    model, trace = Coefficients.zeros(n_features), []
    for batch_id, examples in _iter_cached_batches(df, n_features):
        (updated,) = solver.descend(examples, [model], [solver.penalty])
        old, new = evaluate(examples, [model, updated])
        model = updated
        if new.n_used:
            trace.append(
                (
                    batch_id,
                    new.n_used,
                    old.accuracy,
                    new.accuracy,
                    old.log_loss,
                    new.log_loss,
                )
            )
    schema = """batch_id bigint, n_used bigint, accuracy_before double, accuracy_after double,
        log_loss_before double, log_loss_after double"""
    return create_small_dataframe(df.sparkSession, trace, schema)


def sweep_penalties(
    df: DataFrame,
    n_features: int,
    penalties: Sequence[float],
    solver: GradientSteps = GradientSteps(),
) -> DataFrame:
    """Return each penalty's mean test-then-train loss. All penalties share the same data passes."""
    models = [Coefficients.zeros(n_features) for _ in penalties]
    totals = [Evaluation() for _ in penalties]
    for _, examples in _iter_cached_batches(df, n_features):
        totals = [
            total + result for total, result in zip(totals, evaluate(examples, models))
        ]
        models = solver.descend(examples, models, penalties)
    _, best_penalty = min(
        (total.total_loss, penalty) for total, penalty in zip(totals, penalties)
    )
    results = [
        (penalty, total.log_loss, math.hypot(*model.weights), penalty == best_penalty)
        for penalty, total, model in zip(penalties, totals, models)
    ]
    schema = "alpha double, log_loss double, weight_norm double, is_best boolean"
    return create_small_dataframe(df.sparkSession, results, schema)


def find_objective_minimum(
    df: DataFrame, n_features: int, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return one row with the objective's minimum over all batches (null without both labels)."""
    with cached_batch(df.filter("is_usable").select("features", "label")) as (
        vectors,
        n_used,
    ):
        result = (n_used, None, None, None)
        if 0 < vectors.filter("label = 1").count() < n_used:
            model = fit_logistic_regression(vectors, penalty, TIGHT_TOLERANCE)
            (metrics,) = evaluate(examples_from_vectors(vectors, n_features), [model])
            objective = metrics.log_loss + penalty / 2 * math.hypot(*model.weights) ** 2
            result = (n_used, objective, model.weights, model.intercept)
    schema = "n_used bigint, objective double, weights array<double>, intercept double"
    return create_small_dataframe(df.sparkSession, [result], schema)


def _iter_cached_batches(
    df: DataFrame, n_features: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch's id and usable examples, cached while that batch is processed."""
    input_df = df.select("batch_id", "features", "label", "is_usable")
    for batch_id, batch in iterate_batches(examples_from_vectors(input_df, n_features)):
        with cached_batch(batch.filter("is_usable")) as (examples, _):
            yield batch_id, examples
