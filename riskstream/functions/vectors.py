"""Feature vectors as plain ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def one_hot(index: str, n_values: str) -> Column:
    """One-hot encode a zero-based index as ``n_values - 1`` elements; the last maps to all zeros."""
    return expr(f"""
        concat(array_repeat(0D, {index}),
               array_repeat(1D, int({index} < {n_values} - 1)),
               array_repeat(0D, {n_values} - 2 - {index}))""")


def densify(size: str, indices: str, values: str, usual_size: int) -> Column:
    """Convert a sparse vector to a dense array. Null indices mean it is already dense.

    The expression is unrolled for vectors of ``usual_size`` so that Spark can use codegen. Other
    sizes fall back to a lambda, which Spark interprets.
    """

    def value_at(slot: int | str) -> str:
        return (
            f"coalesce(get({values}, int(array_position({indices}, {slot})) - 1), 0D)"
        )

    return expr(f"""
        CASE WHEN {indices} IS NULL THEN {values}
             WHEN {size} = {usual_size} THEN array({", ".join(map(value_at, range(usual_size)))})
             ELSE transform(array_repeat(0, {size}), (zero, slot) -> {value_at("slot")})
        END""")


def is_finite_vector(vector: str, n_features: int) -> Column:
    """Check that the vector has exactly ``n_features`` elements and none is NaN or infinite."""
    return expr(
        f"""
        size({vector}) = {n_features}
        AND array_min({vector}) > double('-inf') AND array_max({vector}) < double('inf')"""
    )
