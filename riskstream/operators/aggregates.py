"""Helpers for single-pass aggregation and for sketching inputs with very many partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

MAX_PARTIAL_SKETCHES = 20_000


def aggregate_and_unpivot(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    aggregates: Mapping[str, Sequence[Column]],
) -> DataFrame:
    """Return one row per group and key of ``aggregates``, with the key stored in ``key_col``.

    Every key must list aggregates with the same names and types. They are computed in one pass
    and then exploded into rows, which avoids multiplying the input by unpivoting it first.
    """
    results = [
        struct(lit(key).alias(key_col), *exprs) for key, exprs in aggregates.items()
    ]
    wide_df = df.groupBy(*group_cols).agg(array(*results).alias("_results"))
    return wide_df.select(*group_cols, inline("_results"))


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Each partition sends one partial sketch per group to the single task that merges that group.
    Sketches are small, but a million of them could overload that task.
    """
    return df.coalesce(MAX_PARTIAL_SKETCHES)
