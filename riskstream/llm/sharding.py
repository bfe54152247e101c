"""Partition a table into shards, minimising the largest shard without splitting any group.

Groups are sorted by hash, which gives a deterministic pseudo-random order, and each shard is a
contiguous range of groups. A binary search finds the minimum capacity at which greedy packing fits
all groups.

The search doesn't need every group's size. It starts from the totals of blocks of groups, assuming
blocks can be split anywhere, and collects group sizes only for blocks that contain a shard
boundary. Once all boundaries fall between groups, the capacity is both a lower bound and feasible.
For g groups and k shards, about sqrt(g * k) values are collected to the driver.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from riskstream.llm.columns import temp_column_name, record, with_lookup
from riskstream.llm.staging import checkpoint_result, staging
from riskstream.operators.lookups import broadcast_if_small


def assign_shards(
    df: DataFrame, n_shards: int, group_col: str, size_col: str, order_col: str
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive zero-based ``slot`` within it to each row.

    Rows with the same ``group_col`` value, including null, go to the same shard and get consecutive
    slots ordered by ``order_col``, with ties broken arbitrarily. A null or negative ``size_col``
    counts as 0. With fewer groups than shards, some shards are empty. Rows are shuffled once, using
    range partitioning that spreads even one very large group over many tasks.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    group_hash = xxhash64(group_col)
    with staging(df.sparkSession, "sharding") as store:
        group_size = F.sum(greatest(col(size_col).cast("long"), lit(0))).alias("size")
        groups = store(df.groupBy(group_hash.alias("place")).agg(group_size))
        boundaries = _find_shard_boundaries(_GroupSizeIndex(groups, n_shards), n_shards)
    return _with_slots(
        df.withColumn("shard", _bisect_right(group_hash, boundaries)),
        [group_hash, col(order_col)],
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows as Parquet partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _GroupSizeIndex:
    """Cumulative group sizes in hash order, aggregated into blocks that are expanded on demand."""

    def __init__(self, groups: DataFrame, n_shards: int):
        prefix_bits = (groups.count() * n_shards).bit_length() // 2 + 1
        self._groups = groups.withColumn("block", shiftright("place", 64 - prefix_bits))
        blocks = self._groups.groupBy("block").agg(
            F.min("place"), F.sum("size"), count("*")
        )
        # Maps each segment's minimum hash to (size, block id). The id is None for a single group.
        self._pieces = {
            min_hash: (size, block_id if n_groups > 1 else None)
            for block_id, min_hash, size, n_groups in blocks.collect()
        }
        self.touched: set[int] = set()
        self._lay_out()

    def boundaries_around(self, offset: int) -> tuple[int, int]:
        """Return the nearest possible boundaries at or before and at or after an offset.

        An offset inside an unexpanded block counts as a boundary and marks that block as touched.
        """
        offset = min(max(offset, 0), self.total)
        segment = bisect_right(self._offsets, offset) - 1
        if self._offsets[segment] == offset:
            return offset, offset
        if self._pieces[self._places[segment]][1] is not None:
            self.touched.add(self._places[segment])
            return offset, offset
        return self._offsets[segment], self._offsets[segment + 1]

    def open_touched(self) -> None:
        """Expand the blocks that contain a tentative boundary into their individual groups."""
        block_ids = [self._pieces[group_hash][1] for group_hash in self.touched]
        block_groups = self._groups.filter(col("block").isin(block_ids)).select(
            "place", "size"
        )
        self._pieces |= {
            group_hash: (size, None) for group_hash, size in block_groups.collect()
        }
        self._lay_out()

    def place_at(self, boundary: int) -> int:
        """Return the hash of the first group after a boundary, which must be below ``total``."""
        return self._places[bisect_left(self._offsets, boundary)]

    def _lay_out(self) -> None:
        self._places = sorted(self._pieces)
        self._offsets = [
            0,
            *accumulate(self._pieces[min_hash][0] for min_hash in self._places),
        ]
        self.total = self._offsets[-1]


def _find_shard_boundaries(index: _GroupSizeIndex, n_shards: int) -> list[int]:
    """Return the starting group hash of each shard after the first."""

    def is_feasible(capacity: int) -> bool:
        packed_size = 0
        for _ in range(n_shards):
            packed_size = index.boundaries_around(packed_size + capacity)[0]
        return packed_size == index.total

    while True:
        capacity = bisect_left(range(index.total), True, key=is_feasible)
        index.touched.clear()
        boundaries = _balance_boundaries(index, n_shards, capacity)
        if not index.touched:
            return [
                index.place_at(boundary)
                for boundary in boundaries
                if boundary < index.total
            ]
        index.open_touched()


def _balance_boundaries(
    index: _GroupSizeIndex, n_shards: int, capacity: int
) -> list[int]:
    """Return boundaries as close to an even split as the given feasible capacity allows.

    Greedy packing would also respect the capacity, but leave the last shards small or empty.
    """
    lower_bounds = [index.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(index.boundaries_around(lower_bounds[-1] - capacity)[1])
    boundaries = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        start = boundaries[-1]
        target = start + -(-(index.total - start) // (n_remaining + 1))
        before, after = index.boundaries_around(target)
        nearest = (
            before if before > start and target - before <= after - target else after
        )
        upper_bound = index.boundaries_around(start + capacity)[0]
        boundaries.append(min(max(nearest, lower_bounds[n_remaining]), upper_bound))
    return boundaries[1:]


def _bisect_right(value: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted boundaries at or below ``value``."""
    if not boundaries:
        return lit(offset)
    middle = len(boundaries) // 2
    lower = _bisect_right(value, boundaries[:middle], offset)
    upper = _bisect_right(value, boundaries[middle + 1 :], offset + middle + 1)
    return when(value < boundaries[middle], lower).otherwise(upper)


def _with_slots(df: DataFrame, order_cols: list[Column]) -> DataFrame:
    """Add ``slot``: number rows per range partition, offset by the shard's rows in earlier ones."""
    partition_col = temp_column_name()
    row_id_col = temp_column_name()
    id_columns = {
        partition_col: spark_partition_id(),
        row_id_col: monotonically_increasing_id(),
    }
    sorted_df = checkpoint_result(df.orderBy(*order_cols).withColumns(id_columns))
    join_key = record(shard=col("shard"), part=col(partition_col))
    running_count = F.sum("n").over(Window.partitionBy("key.shard").orderBy("key.part"))
    offsets = (
        sorted_df.groupBy(join_key.alias("key"))
        .agg(count("*").alias("n"), F.min(row_id_col).alias("first"))
        .select("key", (running_count - col("n") - col("first")).alias("shift"))
    )
    return with_lookup(
        sorted_df,
        join_key,
        broadcast_if_small(offsets),
        lambda match: {"slot": col(row_id_col) + match.shift},
    ).drop(partition_col, row_id_col)
