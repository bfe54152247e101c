"""Staging tables for multi-step operators.

Each step is written to the shared folder, which truncates its lineage and survives executor loss.
Its shuffle files are cleaned up immediately, so an operator only needs enough disk space for its
largest step.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import IntegralType

from riskstream.operators.lookups import MAX_BROADCAST_BYTES
from riskstream.sources.files import materialize, temporary_folder

StageFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Approximate per-row overhead of a broadcast hash table, excluding the row's values.
_HASH_ENTRY_BYTES = 48


@contextmanager
def staging(
    spark: SparkSession, purpose: str, compression: str = "snappy"
) -> Iterator[StageFn]:
    """Yield a function that writes a DataFrame to temporary Parquet files and reads it back.

    Staged tables are only valid until the context exits.
    """
    with temporary_folder(spark, purpose) as folder:
        step_counter = count()

        def store(df: DataFrame) -> DataFrame:
            path = folder.path(f"step-{next(step_counter)}")
            with _shuffle_cleanup_enabled(spark):
                # Most values in these tables are distinct, so dictionary encoding only costs time.
                writer = df.write.option("parquet.enable.dictionary", "false")
                writer.parquet(path, compression=compression)
            return spark.read.schema(df.schema).parquet(path)

        yield store


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint a result that must outlive the staging tables it was derived from."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        # A DataFrame captures the cleanup setting at creation, so create a new one.
        return materialize(df.select("*"))


def broadcast_staged_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged integer-only table if its row count shows it is small.

    Larger tables are shuffled, and adaptive query execution splits any skewed partitions.
    """
    if not all(isinstance(field.dataType, IntegralType) for field in staged_df.schema):
        raise TypeError(
            "only the size of a table of integers follows from its row count"
        )
    row_bytes = 8 * len(staged_df.columns) + _HASH_ENTRY_BYTES
    return (
        broadcast(staged_df)
        if staged_df.count() * row_bytes <= MAX_BROADCAST_BYTES
        else staged_df
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
