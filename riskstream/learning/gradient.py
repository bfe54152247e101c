"""Full-batch gradient descent with one aggregation per step, independent of row order."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, inline

from riskstream.functions import logistic
from riskstream.functions.literals import typed_literal
from riskstream.learning.examples import (
    NO_SLOT,
    aggregate_per_candidate,
    flag_columns,
    number_columns,
    with_margins,
)
from riskstream.learning.wide import apply_weight_updates
from riskstream.models import DEFAULT_PENALTY, INTERCEPT_SLOT, Coefficients
from riskstream.sources.batches import cached

# Models with up to this many features use one sum expression each. Larger models group by slot.
MAX_SEPARATE_SUMS = 48


@dataclass(frozen=True)
class GradientSteps:
    """Deterministic solver that runs a fixed number of full-batch gradient steps."""

    penalty: float = DEFAULT_PENALTY
    n_steps: int = 5
    step_size: float = 1.0

    def update(
        self, examples: DataFrame, model: Coefficients, rows_seen: int = 0
    ) -> Coefficients:
        """Warm-start from ``model`` on cached examples. The step size ignores ``rows_seen``."""
        if model.table is None:
            return self.descend(examples, [model], [self.penalty])[0]
        for _ in range(self.n_steps):
            model = self._wide_step(examples, model)
        return model

    def descend(
        self,
        examples: DataFrame,
        initial_models: Sequence[Coefficients],
        penalties: Sequence[float],
    ) -> list[Coefficients]:
        """Update several models, each with its own penalty, in shared passes over cached rows."""
        models = list(initial_models)
        for _ in range(self.n_steps):
            totals = [
                row for row in _residual_sums(examples, models).collect() if row.n_used
            ]
            if not totals:
                break
            for row in totals:
                i = row.candidate
                models[i] = self._step(models[i], row, penalties[i])
        return models

    def _wide_step(self, examples: DataFrame, model: Coefficients) -> Coefficients:
        """Run one step, keeping the categorical gradients and weights in DataFrames."""
        residual = logistic.residual("margin", "label").alias("residual")
        with cached(
            with_margins(examples, [model]).select(*examples.columns, residual)
        ) as residuals:
            totals = residuals.agg(
                *_residual_aggregates(
                    _dense_gradient_terms(examples, len(model.weights))
                )
            ).first()
            if not totals.n_used:
                return model
            updates_df = (
                residuals.select(
                    "residual", explode(array(*flag_columns(residuals))).alias("slot")
                )
                .groupBy("slot")
                .agg(
                    (-self.step_size * F.sum("residual") / totals.n_used).alias(
                        "change"
                    )
                )
            )
            weights_df = apply_weight_updates(
                model.table, 1 - self.step_size * self.penalty, updates_df
            )
        return replace(self._step(model, totals, self.penalty), table=weights_df)

    def _step(self, model: Coefficients, totals: Row, penalty: float) -> Coefficients:
        gradients = {slot: total / totals.n_used for slot, total in totals.sums.items()}
        weights = [
            weight - self.step_size * (gradients.get(slot, 0.0) + penalty * weight)
            for slot, weight in enumerate(model.weights)
        ]
        return Coefficients(
            weights, model.intercept - self.step_size * gradients[INTERCEPT_SLOT]
        )


def objective_gradients(
    examples: DataFrame,
    model: Coefficients,
    by: Sequence[str],
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compute ``n_used`` and the regularised objective's gradient per ``by`` group and slot."""
    indexed_weights = enumerate([0.0, *model.weights], start=INTERCEPT_SLOT)
    penalty_terms = typed_literal(
        [
            {"slot": slot, "shrinkage": penalty * weight}
            for slot, weight in indexed_weights
        ],
        "array<struct<slot: int, shrinkage: double>>",
    )
    per_slot_df = _residual_sums(examples, [model], by).select(
        "*", inline(penalty_terms)
    )
    return per_slot_df.selectExpr(
        *by,
        "slot",
        "n_used",
        "coalesce(sums[slot], 0D) / n_used + shrinkage AS gradient",
    )


def _residual_sums(
    examples: DataFrame, candidates: Sequence[Coefficients], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_used`` and per-slot ``sums`` of residual * value for each candidate and group.

    The intercept is a slot with constant value 1. Slots inactive in every example may be omitted.
    """
    n_features = len(candidates[0].weights)
    residuals = with_margins(examples, candidates).withColumn(
        "residual", logistic.residual("margin", "label")
    )
    if n_features > MAX_SEPARATE_SUMS:
        return _sum_by_slot(residuals, ["candidate", *by], n_features)

    flag_cols_sql = ", ".join(flag_columns(examples))
    n_one_hot = n_features - len(number_columns(examples))
    terms = [
        (slot, f"if({slot} IN ({flag_cols_sql}), residual, 0D)")
        for slot in range(n_one_hot)
    ]
    aggregates = _residual_aggregates(
        terms + _dense_gradient_terms(examples, n_features)
    )
    return aggregate_per_candidate(residuals, len(candidates), by, *aggregates)


def _residual_aggregates(terms: Sequence[tuple[int, str]]) -> tuple[Column, Column]:
    sums_sql = ", ".join(f"{slot}, sum({term})" for slot, term in terms)
    return expr("count(*) AS n_used"), expr(f"map({sums_sql}) AS sums")


def _sum_by_slot(
    residuals: DataFrame, group_cols: Sequence[str], n_features: int
) -> DataFrame:
    """Compute :func:`_residual_sums` sparsely, using only each example's active slots."""
    terms = [
        (f"nullif({name}, {NO_SLOT})", "residual") for name in flag_columns(residuals)
    ]
    terms += _dense_gradient_terms(residuals, n_features)
    entries_sql = ", ".join(
        f"struct({slot} AS slot, {term} AS term)" for slot, term in terms
    )
    return (
        residuals.selectExpr(*group_cols, f"inline(array({entries_sql}))")
        .filter("slot IS NOT NULL")
        .groupBy(*group_cols, "slot")
        .agg(expr("count(*) AS n_terms"), expr("sum(term) AS total"))
        .groupBy(*group_cols)
        .agg(
            expr(f"sum(n_terms) FILTER (WHERE slot = {INTERCEPT_SLOT}) AS n_used"),
            expr("map_from_entries(collect_list(struct(slot, total))) AS sums"),
        )
    )


def _dense_gradient_terms(
    examples: DataFrame, n_features: int
) -> list[tuple[int, str]]:
    """Return (slot, SQL for residual * value) pairs for the intercept and numeric features."""
    numeric_cols = number_columns(examples)
    products = (f"residual * {name}" for name in numeric_cols)
    return [
        (INTERCEPT_SLOT, "residual"),
        *enumerate(products, start=n_features - len(numeric_cols)),
    ]
