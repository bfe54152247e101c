"""Window computations that stay parallel when group sizes are heavily skewed.

A standard window sends an entire group to one task. Here the rows are range-partitioned into
roughly equal partitions, regardless of group size. Each partition gets one carry-over row per group
that summarizes the preceding partitions, and the window then runs within the partition. Only these
summaries, at most one per partition, are shuffled to a single task for each group.

The ordering must be unique within a group; aggregate tied rows first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from riskstream.functions.numbers import QUANTILE_ACCURACY, approx_quantiles
from riskstream.operators.aggregates import coalesce_for_sketches
from riskstream.operators.lookups import broadcast_if_small
from riskstream.sources.files import materialize

Ordering = Sequence[Column | str]

# Number of salt buckets that each group's candidates are spread over before the final top-k.
TOP_K_FAN_IN = 256

# Upper bound on the rounding error when a quantile sketch stores a 64-bit integer as a double.
_DOUBLE_ROUNDING = 1024


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Ordering,
    columns: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``running_<column>``, including the current row, and the group's ``total_<column>``.

    ``agg_func`` may be any aggregate that ignores nulls and can merge its own partial results.
    """
    partitioned = _range_partition(df, groups, order)
    summary_window = Window.partitionBy(*groups).orderBy("_range")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_preceding = row_number().over(summary_window) > 1
    carry_over = (
        partitioned.groupBy("_range", *groups)
        .agg(*(agg_func(name).alias(name) for name in columns))
        .select(
            "_range",
            *groups,
            *(
                when(has_preceding, agg_func(name).over(preceding_window)).alias(name)
                for name in columns
            ),
            *(
                agg_func(name).over(full_window).alias(f"total_{name}")
                for name in columns
            ),
        )
    )
    running_window = _range_partition_window(groups, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_columns = {
        f"running_{name}": agg_func(name).over(running_window) for name in columns
    }
    new_columns |= {
        f"total_{name}": first(f"total_{name}").over(running_window) for name in columns
    }
    return _with_carry_over_columns(partitioned, carry_over, new_columns)


def with_previous(
    df: DataFrame, groups: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``, lagged by one row in ascending order; null for a group's first."""
    partitioned = _range_partition(df, groups, [order])
    summary_window = Window.partitionBy(*groups).orderBy("_range")
    carry_over = (
        partitioned.groupBy("_range", *groups)
        .agg(*(max_by(name, order).alias(name) for name in columns))
        .withColumns({name: lag(name).over(summary_window) for name in columns})
    )
    partition_window = _range_partition_window(groups, [order])
    new_columns = {
        f"previous_{name}": lag(name).over(partition_window) for name in columns
    }
    return _with_carry_over_columns(partitioned, carry_over, new_columns)


def exact_medians(df: DataFrame, groups: Sequence[str], column: str) -> DataFrame:
    """Compute the exact lower ``median`` of an integer column for each group with non-null values.

    Spark's ``median`` would send all of a group's values to one task. Instead, a quantile sketch
    first finds narrow bounds that must contain the median. Clamping values to these bounds
    preserves the median and leaves about a thousandth of the distinct values to shuffle and count.
    The input is scanned twice, and group keys must not be null.
    """
    tolerance = 3 / QUANTILE_ACCURACY
    non_null = df.filter(isnotnull(column))
    bounds = approx_quantiles(column, [0.5 - tolerance, 0.5 + tolerance])
    group_bounds = (
        coalesce_for_sketches(non_null).groupBy(*groups).agg(bounds.alias("_ends"))
    )
    # A bound that overflows becomes null, which ``least`` and ``greatest`` ignore.
    lower_bound = expr(f"try_subtract(_ends[0], {_DOUBLE_ROUNDING})")
    upper_bound = expr(f"try_add(_ends[1], {_DOUBLE_ROUNDING})")
    counts = (
        non_null.join(broadcast_if_small(group_bounds), list(groups))
        .groupBy(
            *groups, least(greatest(column, lower_bound), upper_bound).alias("value")
        )
        .count()
    )
    return (
        with_running_totals(counts, groups, ["value"], ["count"])
        .filter("2 * running_count >= total_count")
        .groupBy(*groups)
        .agg(F.min("value").alias("median"))
    )


def top_per_group(
    df: DataFrame, groups: Sequence[str], order: Ordering, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1 in the column named by ``rank``.

    Spark keeps only ``k`` rows per group in each input task before the shuffle. With many input
    tasks, even those could overload a group's single task, so a salted top-k reduces them first.
    """
    salted_window = Window.partitionBy(*groups, "_salt").orderBy(*order)
    final_window = Window.partitionBy(*groups).orderBy(*order)
    return (
        df.withColumn("_salt", spark_partition_id() % TOP_K_FAN_IN)
        .withColumn(rank, row_number().over(salted_window))
        .filter(col(rank) <= k)
        .withColumn(rank, row_number().over(final_window))
        .filter(col(rank) <= k)
        .drop("_salt")
    )


def _range_partition(
    df: DataFrame, groups: Sequence[str], order: Ordering
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give every consumer the same partitioning.
    partitioned = df.repartitionByRange(*groups, *order)
    return materialize(partitioned.withColumn("_range", spark_partition_id()))


def _range_partition_window(groups: Sequence[str], order: Ordering) -> WindowSpec:
    return Window.partitionBy("_range", *groups).orderBy("_is_own", *order)


def _with_carry_over_columns(
    partitioned: DataFrame, carry_over: DataFrame, new_columns: dict[str, Column]
) -> DataFrame:
    return (
        partitioned.withColumn("_is_own", lit(True))
        .unionByName(
            carry_over.withColumn("_is_own", lit(False)), allowMissingColumns=True
        )
        .withColumns(new_columns)
        .filter("_is_own")
        .drop("_range", "_is_own")
    )
