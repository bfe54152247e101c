"""Additive scorecards that sum rule points into a risk score and derive a label from it."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from riskstream.functions import draws


@dataclass(frozen=True)
class Rule:
    """Awards points if a field is above (``gt``) or below (``lt``) a threshold, or ``in`` a list."""

    name: str
    field: str
    comparison: str
    operand: float | Sequence[str] | None
    points: int

    def fires(self) -> Column:
        """Return a non-null boolean column indicating whether the rule matches.

        The result is false if either side is null or NaN, or if the comparison is unsupported.
        """
        if self.operand is None or self.comparison not in ("gt", "lt", "in"):
            return lit(False)
        if self.comparison == "in":
            return col(self.field).isin(list(self.operand)).eqNullSafe(True)
        if math.isnan(self.operand):
            return lit(False)
        # Spark treats NaN as greater than any number, so convert it to null before comparing.
        value = expr(f"nanvl(double({self.field}), NULL)")
        condition = (
            value > self.operand if self.comparison == "gt" else value < self.operand
        )
        return condition.eqNullSafe(True)


@dataclass(frozen=True)
class Scorecard:
    """A set of rules whose points sum to a risk score; scores above ``cutoff`` are high risk.

    ``noise`` is the probability that a record that isn't high risk is labelled as a default.
    """

    rules: tuple[Rule, ...]
    cutoff: int
    noise: float = 0.0

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``risk_score`` and ``is_high_risk``."""
        points = (rule.fires().cast("int") * rule.points for rule in self.rules)
        scored = records.withColumn("risk_score", sum(points, lit(0)))
        return scored.withColumn("is_high_risk", col("risk_score") > self.cutoff)

    def label(self, records: DataFrame, key: str) -> DataFrame:
        """Score the records and add ``label``. Noise is seeded by ``key`` for reproducibility."""
        is_default = col("is_high_risk") | draws.random_bool(
            key, "label noise", self.noise
        )
        return self.score(records).withColumn("label", is_default.cast("int"))
