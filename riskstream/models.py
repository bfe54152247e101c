"""Immutable model components: feature spec, fitted feature state and coefficients.

A feature vector contains the one-hot encoding of each categorical feature (last value dropped),
followed by the z-score of each numeric feature. A model has one weight per slot of that vector.

A *wide* model has too many categorical values to hold in lists. It stores all per-value data in
tables instead, and its lists cover only the numeric features.
"""

from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskstream.functions.numbers import is_finite

Vocabularies = list[list[str]]
CategoryEffects = dict[str, float]

# Default L2 regularization strength for solvers.
DEFAULT_PENALTY = 1e-4

# Sentinel slot for the intercept when weights are indexed by slot.
INTERCEPT_SLOT = -1


@dataclass(frozen=True)
class FeatureSpec:
    """Names of the categorical (string) and numeric feature columns, each in slot order."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    def __post_init__(self):
        if not (
            self.categories
            and self.numbers
            and all(map(str.isidentifier, self.columns))
        ):
            raise ValueError(
                f"need categories and numbers with plain column names, got {self}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature columns: categorical first, then numeric."""
        return (*self.categories, *self.numbers)

    def has_categories(self) -> Column:
        """Return a predicate that all categorical features are non-null."""
        return expr(" AND ".join(f"{name} IS NOT NULL" for name in self.categories))

    def is_complete(self) -> Column:
        """Return a predicate that all categorical features are non-null and numeric ones finite."""
        return self.has_categories() & is_finite(*self.numbers)


@dataclass(frozen=True)
class FeatureState:
    """Fitted categorical vocabularies, and numeric means and standard deviations.

    A wide fit replaces ``vocabularies`` with a ranked vocabulary ``table`` that holds each value's
    ``slot``.
    """

    vocabularies: Vocabularies
    means: list[float]
    stddevs: list[float]
    table: DataFrame | None = field(default=None, compare=False)

    @property
    def width(self) -> int:
        """The feature vector size, excluding slots stored in ``table``."""
        return sum(len(values) - 1 for values in self.vocabularies) + len(self.means)


@dataclass(frozen=True)
class Coefficients:
    """One weight per slot, and the intercept. Wide models store one-hot weights in ``table``."""

    weights: list[float] = field(default_factory=list)
    intercept: float = 0.0
    table: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def zeros(cls, width: int) -> Self:
        """Return the all-zero coefficients used to initialize training."""
        return cls([0.0] * width)


@dataclass(frozen=True)
class Evaluation:
    """Evaluation metrics for a set of examples. Results for disjoint sets can be added."""

    n_used: int = 0
    n_correct: int = 0
    total_loss: float = 0.0

    @property
    def accuracy(self) -> float:
        """The fraction of correct predictions, or 0 if there are no examples."""
        return self.n_correct / self.n_used if self.n_used else 0.0

    @property
    def log_loss(self) -> float | None:
        """The mean logistic loss, or None if there are no examples."""
        return self.total_loss / self.n_used if self.n_used else None

    def __add__(self, other: Self) -> Self:
        return type(self)(
            self.n_used + other.n_used,
            self.n_correct + other.n_correct,
            self.total_loss + other.total_loss,
        )


@dataclass(frozen=True)
class Model:
    """All state needed to score with a model or resume training it; untrained by default.

    ``stream_id`` identifies the stream that ``batch_id`` belongs to. ``resting_effects`` holds, per
    categorical feature, the learned effects of inactive values (those not in the current
    vocabulary).
    """

    features: FeatureState | None = None
    coefficients: Coefficients = field(default_factory=Coefficients)
    model_id: int = 0
    batch_id: int | None = None
    rows_seen: int = 0
    stream_id: str | None = None
    resting_effects: list[CategoryEffects] = field(default_factory=list)
    resting_table: DataFrame | None = field(default=None, compare=False)

    @property
    def is_wide(self) -> bool:
        """Whether the categorical values and their weights are stored in tables."""
        return self.coefficients.table is not None

    def category_effects(self) -> list[CategoryEffects]:
        """Return each value's contribution to the margin, per categorical feature.

        The last value is the reference level: it has no slot and contributes 0.
        """
        weights = iter(self.coefficients.weights)
        return [
            {value: next(weights) for value in values[:-1]} | {values[-1]: 0.0}
            for values in self.features.vocabularies
        ]

    def known_effects(self) -> list[CategoryEffects]:
        """Return the inactive effects followed by the current ones, per categorical feature."""
        current = self.category_effects()
        inactive = self.resting_effects or [{} for _ in current]
        return [
            old_effects | new_effects
            for old_effects, new_effects in zip(inactive, current)
        ]

    def number_weights(self) -> list[float]:
        """Return each numeric feature's contribution to the margin per standard deviation."""
        return self.coefficients.weights[-len(self.features.means) :]

    def with_features(self, features: FeatureState) -> Self:
        """Return the model with a new feature state, remapping weights by categorical value.

        Weights are effects relative to a feature's reference level (its last value). When the
        reference level changes, the new one's effect is added to the intercept and subtracted from
        the other effects, so margins are unchanged. New values start with zero effect, and effects
        of missing values are retained until they reappear. Numeric features keep their weight per
        standard deviation.
        """
        if self.features is None:
            return replace(
                self, features=features, coefficients=Coefficients.zeros(features.width)
            )

        weights = []
        intercept = self.coefficients.intercept
        inactive = []
        for values, known in zip(features.vocabularies, self.known_effects()):
            *effects, baseline = (known.pop(value, 0.0) for value in values)
            intercept += baseline
            weights += [effect - baseline for effect in effects]
            inactive.append(
                {value: effect - baseline for value, effect in known.items()}
            )
        coefficients = Coefficients(weights + self.number_weights(), intercept)
        return replace(
            self, features=features, coefficients=coefficients, resting_effects=inactive
        )

    def to_document(self) -> dict:
        """Return the model as a flat, JSON-serializable dict, excluding its tables."""
        feature_fields = vars(self.features) if self.features else {}
        fields = vars(self) | feature_fields | vars(self.coefficients)
        excluded = ("features", "coefficients", "table", "resting_table")
        return {name: value for name, value in fields.items() if name not in excluded}

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Build a model from a saved document or a row of a model versions table."""
        vocabularies = document.get("vocabularies")
        scaling = document.get("means"), document.get("stddevs")
        return cls(
            features=(
                None if vocabularies is None else FeatureState(vocabularies, *scaling)
            ),
            coefficients=Coefficients(document["weights"], document["intercept"]),
            model_id=document["model_id"],
            batch_id=document["batch_id"],
            rows_seen=document["rows_seen"],
            stream_id=document.get("stream_id"),
            resting_effects=document.get("resting_effects", []),
        )
