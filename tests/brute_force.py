"""Python reference implementations of the Spark feature preparation and logistic regression."""

import math
import statistics
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

from riskstream.loans import FEATURES

PENALTY = 1e-4


@dataclass
class FittedFeatures:
    vocabularies: list[list[str]]
    means: list[float]
    stddevs: list[float]

    @property
    def width(self) -> int:
        return sum(len(values) - 1 for values in self.vocabularies) + len(self.means)

    def vector(self, record: dict) -> list[float] | None:
        features = []
        for name, values in zip(FEATURES.categories, self.vocabularies):
            if record[name] not in values or not has_finite_numbers(record):
                return None
            features += [float(record[name] == value) for value in values[:-1]]
        for name, mean, stddev in zip(FEATURES.numbers, self.means, self.stddevs):
            features.append((record[name] - mean) / stddev if stddev else 0.0)
        return features


class Examples:
    """Labelled feature vectors. ``params`` holds the model weights followed by the intercept."""

    def __init__(self, pairs: list[tuple[list[float], int]]):
        self.inputs = np.array([[*vector, 1.0] for vector, _ in pairs])
        self.labels = np.array([label for _, label in pairs])

    def __len__(self) -> int:
        return len(self.labels)

    def accuracy(self, params) -> float:
        return (
            float(np.mean((self.inputs @ params > 0) == self.labels)) if self else 0.0
        )

    def loss(self, params) -> float:
        return float(
            np.mean(np.logaddexp(0, (1 - 2 * self.labels) * (self.inputs @ params)))
        )

    def objective(self, params) -> float:
        return self.loss(params) + PENALTY / 2 * float(np.dot(params[:-1], params[:-1]))

    def gradient(self, params, penalty: float = PENALTY) -> np.ndarray:
        residuals = self._probabilities(params) - self.labels
        return residuals @ self.inputs / len(self) + penalty * np.append(
            params[:-1], 0.0
        )

    def after_five_steps(self, params, penalty: float = PENALTY) -> np.ndarray:
        for _ in range(5 if self else 0):
            params = params - self.gradient(params, penalty)
        return params

    def minimum(self) -> np.ndarray:
        """Find the optimal parameters using Newton's method with backtracking line search."""
        params = np.zeros(self.inputs.shape[1])
        for _ in range(100):
            probs = self._probabilities(params)
            hessian = (self.inputs.T * (probs * (1 - probs))) @ self.inputs / len(self)
            step = np.linalg.solve(
                hessian + PENALTY * np.eye(len(params)), self.gradient(params)
            )
            while self.objective(params - step) > self.objective(params):
                step /= 2
            params = params - step
        return params

    def _probabilities(self, params) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.inputs @ params)))


def has_finite_numbers(record: dict) -> bool:
    return all(
        record[n] is not None and math.isfinite(record[n]) for n in FEATURES.numbers
    )


def fit(records: list[dict]) -> FittedFeatures | None:
    valid_records, vocabularies = list(filter(has_finite_numbers, records)), []
    for name in FEATURES.categories:
        valid_records = [record for record in valid_records if record[name] is not None]
        counts = Counter(record[name] for record in valid_records)
        vocabularies.append(sorted(sorted(counts), key=counts.get, reverse=True))
    if not valid_records:
        return None
    columns = [
        [float(record[name]) for record in valid_records] for name in FEATURES.numbers
    ]
    stddevs = [
        statistics.stdev(column) if len(valid_records) > 1 else 0.0
        for column in columns
    ]
    return FittedFeatures(vocabularies, list(map(statistics.fmean, columns)), stddevs)


def build_examples(records: list[dict], fitted: FittedFeatures | None) -> Examples:
    pairs = ((fitted and fitted.vector(record), record["label"]) for record in records)
    return Examples(
        [(vector, label) for vector, label in pairs if vector and label in (0, 1)]
    )


def group_by_batch(rows: list[dict], key: str = "batch_id") -> dict:
    """Group rows by ``key``, in ascending key order with nulls last."""
    batches = defaultdict(list)
    for row in rows:
        batches[row[key]].append(row)
    return dict(sorted(batches.items(), key=lambda batch: (batch[0] is None, batch[0])))


def compute_training_history(records: list[dict]) -> list[dict]:
    """Fit features once, then return each batch's metrics and model after five gradient steps."""
    fitted = None
    params = np.zeros(1)
    rows_seen = 0
    history = []
    for batch_id, batch in group_by_batch(records).items():
        if fitted is None and (fitted := fit(batch)):
            params = np.zeros(fitted.width + 1)
        examples = build_examples(batch, fitted)
        params = examples.after_five_steps(params)
        rows_seen += len(examples)
        history.append(
            {
                "batch_id": batch_id,
                "model_id": len(history) + 1,
                "n_rows": len(batch),
                "n_used": len(examples),
                "n_correct": round(examples.accuracy(params) * len(examples)),
                "rows_seen": rows_seen,
                "accuracy": examples.accuracy(params),
                "weights": params[:-1].tolist(),
                "intercept": float(params[-1]),
            }
        )
    return history
