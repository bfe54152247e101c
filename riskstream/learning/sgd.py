"""Single-pass stochastic gradient descent, parallelized across partitions.

The examples are repartitioned evenly. Each task updates the model on its shard, and the results are
averaged by row count (Zinkevich et al., "Parallelized Stochastic Gradient Descent", 2010).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, rand

from riskstream.learning.examples import (
    NO_SLOT,
    flag_columns,
    number_columns,
    with_flag_weights,
)
from riskstream.learning.wide import apply_weight_updates
from riskstream.models import DEFAULT_PENALTY, Coefficients
from riskstream.sources.files import materialize

ArrowBatches = Iterator[pa.RecordBatch]

# Proximal strength: initial value, increment per row seen, and a cap so older models still adapt.
_FIRST_PULL = 0.25
_PULL_PER_ROW = 1 / 16
_MAX_PULL = 2048
_NEWTON_ITERATIONS = 8
_GRADIENT_ITERATIONS = 8


@dataclass(frozen=True)
class OnePassSgd:
    """A solver that reads every example once, in shuffled mini-batches.

    A batch of any size is split into ``n_shards`` partitions, by default one per cluster core.

    Updates are implicit: each minimises the mini-batch's regularised loss plus a proximal term
    centred on the current model. Examples are weighted equally in that loss, and none can make a
    step overshoot, whatever its feature norm. The proximal strength grows with the rows seen and
    acts as a decaying learning rate, so a small or imbalanced batch cannot undo earlier training.
    With ``forgetful``, the schedule resets on every batch, so the model adapts to distribution
    shift immediately. The first step has no earlier training to preserve, so its proximal strength
    is reduced until the loss beats random guessing.
    """

    penalty: float = DEFAULT_PENALTY
    n_shards: int | None = None
    min_rows: int = 32
    max_rows: int = 1024
    growth: float = 1 / 4
    forgetful: bool = False
    seed: int = 0

    def update(
        self, examples: DataFrame, start: Coefficients, rows_seen: int = 0
    ) -> Coefficients:
        """Resume training from ``start``, which was trained on ``rows_seen`` examples."""
        n_shards = (
            self.n_shards or examples.sparkSession.sparkContext.defaultParallelism
        )
        n_prior = 0 if self.forgetful else rows_seen / n_shards
        flag_cols = flag_columns(examples)
        numeric_cols = number_columns(examples)
        totals = (
            with_flag_weights(examples, start)
            .repartition(n_shards)
            .sortWithinPartitions(rand(self.seed))
            .mapInArrow(
                self._make_task(start, n_prior, flag_cols, numeric_cols),
                "slot int, total double",
            )
            .groupBy("slot")
            .agg(expr("sum(total) AS total"))
        )
        is_wide = start.table is not None
        if is_wide:
            totals = materialize(totals)
        sums = dict((totals.filter("slot < 0") if is_wide else totals).collect())
        if not sums:
            return start
        n_rows = sums[-1]
        *numeric_weights, intercept, decay = (
            sums[slot] / n_rows for slot in range(-len(numeric_cols) - 3, -1)
        )
        if is_wide:
            deltas = totals.select("slot", (col("total") / n_rows).alias("change"))
            return Coefficients(
                numeric_weights,
                intercept,
                apply_weight_updates(start.table, decay, deltas),
            )
        flag_weights = [
            decay * weight + sums.get(slot, 0.0) / n_rows
            for slot, weight in enumerate(start.weights[: -len(numeric_cols)])
        ]
        return Coefficients(flag_weights + numeric_weights, intercept)

    def _make_task(
        self,
        start: Coefficients,
        n_prior: float,
        flag_cols: list[str],
        numeric_cols: list[str],
    ) -> Callable[[ArrowBatches], ArrowBatches]:
        """Build the ``mapInArrow`` function that trains on one partition.

        The closure captures only plain values, so executors don't need this package installed. A
        partition tracks only the one-hot flags it contains; regularisation shrinks all others by a
        shared decay factor. Non-negative output slots hold the delta to each flag's decayed weight.
        Negative slots hold the numeric weights, the intercept, the decay and 1. Every value is
        multiplied by the partition's row count.
        """
        run_sgd_pass = self._make_sweep()
        local_weights = np.array(start.weights) if start.table is None else None
        initial_dense = np.array(
            [*start.weights[-len(numeric_cols) :], start.intercept]
        )

        def to_matrix(
            batch: pa.RecordBatch, names: list[str], dtype: type
        ) -> np.ndarray:
            columns = [batch[name].to_numpy() for name in names]
            return np.array(columns, dtype).reshape(len(names), batch.num_rows).T

        def train_partition(batches: ArrowBatches) -> ArrowBatches:
            dense, decay, n_seen = initial_dense, 1.0, 0
            deltas: dict[int, float] = {}
            for batch in batches:
                n_rows = batch.num_rows
                flag_slots = to_matrix(batch, flag_cols, int)
                slots, first_indices, indices = np.unique(
                    flag_slots.ravel(), True, True
                )
                if local_weights is None:
                    joined_weights = to_matrix(
                        batch, [f"weight_of_{name}" for name in flag_cols], float
                    )
                    initial = joined_weights.ravel()[first_indices]
                else:
                    initial = local_weights[slots]
                current = decay * initial + [
                    deltas.get(slot, 0.0) for slot in slots.tolist()
                ]

                # Clamp z-scores that overflowed to the nearest finite double.
                z_scores = np.nan_to_num(to_matrix(batch, numeric_cols, float))
                dense_indices = np.tile(len(slots) + np.arange(len(dense)), (n_rows, 1))
                model, batch_decay = run_sgd_pass(
                    model=np.concatenate([current, dense]),
                    indices=np.hstack(
                        [indices.reshape(flag_slots.shape), dense_indices]
                    ),
                    values=np.hstack(
                        [flag_slots != NO_SLOT, z_scores, np.ones((n_rows, 1))]
                    ),
                    labels=batch["label"].to_numpy(),
                    row_offset=n_prior + n_seen,
                )
                dense = model[len(slots) :]
                decay = decay * batch_decay
                n_seen = n_seen + n_rows
                deltas = {slot: delta * batch_decay for slot, delta in deltas.items()}
                deltas |= zip(slots.tolist(), model[: len(slots)] - decay * initial)
            if n_seen:
                deltas.pop(NO_SLOT, None)
                deltas |= enumerate([*dense, decay, 1.0], start=-len(dense) - 2)
                columns = [
                    np.array(list(deltas), np.int32),
                    n_seen * np.array([*deltas.values()]),
                ]
                yield pa.record_batch(columns, names=["slot", "total"])

        return train_partition

    def _make_sweep(self) -> Callable[..., tuple[np.ndarray, float]]:
        """Build an in-memory SGD pass returning the model (intercept last) and the flag decay."""
        penalty, growth = self.penalty, self.growth
        min_rows, max_rows = self.min_rows, self.max_rows
        minimise = _make_minimiser()

        def proximal_step(model, indices, values, labels, prox):
            # The L2 penalty and proximal term combine into one term centred on a decayed model.
            strengths = np.append(
                np.full(len(model) - 1, prox + len(labels) * penalty), prox
            )
            return (
                *minimise(model * prox / strengths, strengths, indices, values, labels),
                prox / strengths[0],
            )

        def run_sgd_pass(model, indices, values, labels, row_offset):
            start, decay = 0, 1.0
            while start < len(labels):
                n_seen = row_offset + start
                size = min(max(int(n_seen * growth), min_rows), max_rows)
                mini_batch = [
                    array[start : start + size] for array in (indices, values, labels)
                ]
                prox = min(_FIRST_PULL + n_seen * _PULL_PER_ROW, _MAX_PULL)
                while True:
                    with np.errstate(over="ignore", invalid="ignore"):
                        updated, mean_loss, step_decay = proximal_step(
                            model, *mini_batch, prox
                        )
                    if n_seen or mean_loss < np.log(2) or prox < 1e-9:
                        break
                    prox /= 4
                model, start, decay = updated, start + size, decay * step_decay
            return model, decay

        return run_sgd_pass


def _make_minimiser() -> Callable[..., tuple[np.ndarray, float]]:
    """Build a truncated Newton solver with backtracking line search.

    It is defined as closures so that it is pickled with the task. It minimises the summed log loss
    plus ``strengths / 2`` times the squared distance from ``centre``, and returns the resulting
    weights and their mean loss.
    """

    def solve_newton_step(gradient, strengths, indices, values, curvatures):
        """Solve for the step by preconditioned conjugate gradients, without forming the Hessian."""

        def sum_by_slot(terms: np.ndarray) -> np.ndarray:
            return np.bincount(indices.ravel(), terms.ravel(), len(gradient))

        weighted = values * curvatures[:, None]
        diagonal = sum_by_slot(weighted * values) + strengths
        step = np.zeros(len(gradient))
        residual = -gradient
        direction = -gradient / diagonal
        initial_rho = rho = residual @ direction
        for _ in range(_GRADIENT_ITERATIONS):
            if not rho > 1e-6 * initial_rho:
                break
            projection = (direction[indices] * values).sum(axis=1)
            hessian_product = (
                sum_by_slot(weighted * projection[:, None]) + strengths * direction
            )
            alpha = rho / (direction @ hessian_product)
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            prev_rho = rho
            rho = residual @ (residual / diagonal)
            direction = residual / diagonal + rho / prev_rho * direction
        return step

    def minimise(centre, strengths, indices, values, labels):
        signs = 2 * labels - 1
        # Scale each slot by its maximum absolute value so that squaring cannot overflow.
        scales = np.ones(len(centre))
        np.maximum.at(scales, indices, np.abs(values))
        scaled = values / scales[indices]

        def evaluate_objective(weights: np.ndarray) -> tuple[np.ndarray, float]:
            margins = signs * np.nan_to_num((weights[indices] * values).sum(axis=1))
            return (
                margins,
                np.logaddexp(0, -margins).sum()
                + strengths @ (weights - centre) ** 2 / 2,
            )

        weights = centre
        margins, objective = evaluate_objective(weights)
        for _ in range(_NEWTON_ITERATIONS):
            errors = (1 - np.tanh(margins / 2)) / 2
            terms = scaled * (-signs * errors)[:, None]
            gradient = np.bincount(indices.ravel(), terms.ravel(), len(weights))
            gradient += strengths * (weights - centre) / scales
            # Curvature vanishes for badly misclassified rows, so use a surrogate that steps just
            # past the decision boundary.
            curvatures = np.where(
                margins < 0, 1 / (4 + np.abs(margins)), errors * (1 - errors)
            )
            step = solve_newton_step(
                gradient,
                strengths / scales / scales + 1e-200,
                indices,
                scaled,
                curvatures,
            )
            if not -(gradient @ step) > 1e-3:
                break
            for candidate in (
                weights + step / scales / 2**halvings for halvings in range(20)
            ):
                if (trial := evaluate_objective(candidate))[1] < objective:
                    weights, (margins, objective) = candidate, trial
                    break
        return weights, np.logaddexp(0, -margins).mean()

    return minimise
