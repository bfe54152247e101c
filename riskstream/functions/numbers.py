"""Numeric predicates, ratios and aggregates that handle dirty input safely."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, percentile_approx

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000

# A power of two, so scaling is exact. Small enough that sums of squared scaled doubles stay finite.
_OVERFLOW_SCALE_FACTOR = 2.0**-600


def is_finite(*cols: str) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    conditions = (
        f"{name} IS NOT NULL AND abs(double({name})) < double('inf')" for name in cols
    )
    return expr(" AND ".join(conditions))


def finite_or_null(number: str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return expr(f"if(abs(double({number})) < double('inf'), double({number}), NULL)")


def is_binary(label: str) -> Column:
    """Check that the label is 0 or 1. Never returns null."""
    return expr(f"{label} IS NOT NULL AND {label} IN (0, 1)")


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide and round to two decimals like Python's ``round``; null if the denominator is zero.

    Spark's ``round`` and ``bround`` use a double's shortest decimal representation, whereas this
    uses its exact binary value. They differ only when multiplying by 100 gives a fraction of 0.5.
    In that case, splitting the quotient into high and low parts recovers the product's rounding
    error, whose sign breaks the tie. Exact ties round half to even.
    """
    quotient = f"try_divide(double({numerator}), double({denominator}))"
    scaled = f"({quotient} * 100)"
    high = f"double(float({quotient}))"
    error = f"({high} * 100 - {scaled}) + ({quotient} - {high}) * 100"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return expr(f"rint(if({is_tie}, {scaled} + signum({error}) / 4, {scaled})) / 100")


def z_score(number: str, mean: str, stddev: str) -> Column:
    """Return ``(number - mean) / stddev``, or 0 if ``stddev`` is 0 or null."""
    # Halving is exact and prevents overflow when subtracting very large values.
    return expr(f"if({stddev} != 0, ({number} / 2 - {mean} / 2) / {stddev} * 2, 0D)")


def mean_of_finite(number: str) -> Column:
    """Aggregate finite values to their mean, even if their sum overflows."""
    return expr(_overflow_safe_agg_sql("avg", number))


def safe_stddev(number: str) -> Column:
    """Compute an overflow-safe sample standard deviation; null for fewer than two values.

    Merging partial variances can leave a rounding error near 1e-16 on a constant column, and
    dividing by it would turn noise into a feature. Constant columns therefore return exactly 0.
    """
    is_constant = f"count({number}) > 1 AND min({number}) = max({number})"
    return expr(
        f"if({is_constant}, 0D, {_overflow_safe_agg_sql('stddev_samp', number)})"
    )


def approx_quantiles(number: str, probabilities: Iterable[float]) -> Column:
    """Estimate quantiles with a mergeable sketch, without interpolation; null if no values."""
    return percentile_approx(number, list(probabilities), QUANTILE_ACCURACY)


def _overflow_safe_agg_sql(agg_func: str, number: str) -> str:
    unscaled = f"{agg_func}({number})"
    scaled = f"{agg_func}({number} * {_OVERFLOW_SCALE_FACTOR}D)"
    return f"if(abs({unscaled}) < double('inf'), {unscaled}, {scaled} / {_OVERFLOW_SCALE_FACTOR}D)"
