"""Probability, prediction and loss expressions computed from a logistic regression margin."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def probability(margin: str) -> Column:
    """Return the predicted probability of label 1."""
    return expr(f"1 / (1 + exp(-({margin})))")


def prediction(margin: str) -> Column:
    """Return 1 for a positive margin and 0 otherwise, or null if the margin is null."""
    return expr(f"int({margin} > 0)")


def residual(margin: str, label: str) -> Column:
    """Return probability minus label, the derivative of the loss with respect to the margin."""
    return expr(f"1 / (1 + exp(-({margin}))) - {label}")


def log_loss(margin: str, label: str) -> Column:
    """Compute log loss (natural log) in a stable form that cannot overflow and needs no clipping."""
    neg_signed_margin = f"if({label} = 1, -({margin}), {margin})"
    return expr(f"greatest({neg_signed_margin}, 0D) + log1p(exp(-abs({margin})))")
