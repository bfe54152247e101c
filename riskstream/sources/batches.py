"""Utilities for splitting a table into batches and caching each batch for multiple passes."""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskstream.sources.files import Folder, temporary_folder

# Scanning cached rows is fast enough that scheduling overhead would dominate smaller tasks.
ROWS_PER_TASK = 100_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def group_files_by_value(rows: DataFrame, key: str) -> dict[int, list[str]]:
    """Map each value of the ``key`` column to its input files, in ascending key order.

    Returns an empty dict unless there are multiple files and each contains a single non-null key
    value, since other layouts offer no benefit.
    """
    if len(rows.inputFiles()) < 2:
        return {}
    try:
        file_keys = rows.select("_metadata.file_path", key)
    except AnalysisException:
        return {}
    single_value = expr(
        f"if(min({key}) = max({key}) AND count({key}) = count(*), min({key}), NULL)"
    )
    files_by_value = defaultdict(list)
    for path, value in file_keys.groupBy("file_path").agg(single_value).collect():
        files_by_value[value].append(path)
    return {} if None in files_by_value else dict(sorted(files_by_value.items()))


def write_partitions(
    rows: DataFrame, key: str, folder: Folder
) -> dict[int | None, str]:
    """Write the rows to a new staging directory, partitioned by the integer column ``key``.

    Returns each value's relative partition path, in ascending order with null last. There is no
    shuffle: each task writes its own files, so a large partition stays spread over many files.
    """
    staging_dir = folder.draft_name()
    writer = rows.withColumn("part", rows[key]).write.partitionBy("part")
    writer.parquet(f"{folder.make(staging_dir)}/parts")
    partitions = {}
    for name in folder.names(f"{staging_dir}/parts"):
        value = name.removeprefix("part=")
        partitions[None if value == _NULL_PARTITION else int(value)] = (
            f"{staging_dir}/parts/{name}"
        )
    return dict(sorted(partitions.items(), key=lambda item: (item[0] is None, item[0])))


def iterate_batches(
    rows: DataFrame, key: str = "batch_id"
) -> Iterator[tuple[int, DataFrame]]:
    """Yield batches in ascending id order; each remains readable until the iteration ends.

    If the source files are already split by batch, they are filtered directly and each is read
    once. Other sources are staged in a single pass to avoid a full scan per batch.
    """
    if files_by_batch := group_files_by_value(rows, key):
        yield from (
            (batch_id, rows.filter(rows[key] == batch_id))
            for batch_id in files_by_batch
        )
        return
    spark = rows.sparkSession
    with temporary_folder(spark, "batches") as folder:
        for batch_id, partition_dir in write_partitions(rows, key, folder).items():
            yield batch_id, spark.read.schema(rows.schema).parquet(
                folder.path(partition_dir)
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_batch(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache a batch and yield it, coalesced according to ``ROWS_PER_TASK``, with its row count.

    This only affects task size. The solver that is sensitive to partitioning repartitions its input.
    """
    with cached(rows):
        n_rows = rows.count()
        yield rows.coalesce(max(1, math.ceil(n_rows / ROWS_PER_TASK))), n_rows
