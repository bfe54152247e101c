"""Join and apply lookup tables, which are usually small but may be of any size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, chain
from typing import Protocol, TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit

from riskstream.sources.files import materialize

Item = TypeVar("Item")

MAX_BROADCAST_BYTES = 32 * 2**20


class LookupJoin(Protocol):
    """A left join to a lookup table, matching the join ``key`` to the table's ``_key`` column."""

    def __call__(
        self, rows: DataFrame, table: DataFrame, key: Column, also: Column | bool = True
    ) -> DataFrame:
        """Add the table's non-key columns to ``rows``; ``also`` is an extra join condition."""


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint if it fits within ``MAX_BROADCAST_BYTES``.

    Larger tables are shuffled as usual, and adaptive query execution splits skewed partitions.
    """
    materialized = materialize(table)
    return broadcast(materialized) if _is_small(materialized) else materialized


def prepare_lookup(table: DataFrame) -> tuple[DataFrame, LookupJoin]:
    """Materialize a lookup table and choose a size-based join strategy for it or its subsets.

    Intended for skewed join keys, such as categories. If the table is too large to broadcast,
    hot keys are detected and salted.
    """
    materialized = materialize(table)
    return materialized, _join_broadcast if _is_small(materialized) else _join_salted


def join_periods(rows: DataFrame, time_col: str, periods: DataFrame) -> DataFrame:
    """Left-join each row to the validity period that contains its timestamp.

    Periods run from ``valid_from`` (inclusive) to ``valid_until`` (exclusive, null for the last
    period) and must not overlap. The time range is split into as many buckets as there are periods,
    and each period is exploded into the buckets it overlaps. This at most doubles the period rows
    and turns the range join into an equi-join.
    """
    min_start_us, max_start_us, n_periods = periods.selectExpr(
        "coalesce(unix_micros(min(valid_from)), 0)",
        "coalesce(unix_micros(max(valid_from)), 0)",
        "greatest(count(*), 1)",
    ).first()
    bucket_width_us = (max_start_us - min_start_us) // n_periods + 1

    def to_bucket(timestamp_col: str) -> str:
        # ``least`` ignores nulls, so a null ``valid_until`` maps to the last bucket.
        return f"least((unix_micros({timestamp_col}) - ({min_start_us})) DIV {bucket_width_us}, {n_periods - 1})"

    buckets_sql = f"explode(sequence({to_bucket('valid_from')}, {to_bucket('valid_until')})) AS _key"
    bucketed_periods, join = prepare_lookup(periods.selectExpr("*", buckets_sql))
    in_period = expr(
        f"{time_col} >= valid_from AND (valid_until IS NULL OR {time_col} < valid_until)"
    )
    return join(rows, bucketed_periods, expr(to_bucket(time_col)), in_period).drop(
        "valid_from", "valid_until"
    )


def iterate_rows(table: DataFrame, max_collect_rows: int) -> Iterator[Row]:
    """Iterate over a control table, collecting it if small or fetching one partition at a time."""
    head = table.take(max_collect_rows + 1)
    return iter(head) if len(head) <= max_collect_rows else table.toLocalIterator()


def apply_in_pages(
    items: Iterable[Item],
    page_size: int,
    apply: Callable[[Sequence[Item]], DataFrame],
    merge: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply rules or models as query plan literals, at most ``page_size`` of them per plan.

    If all items fit in one page, its lazy result is returned directly. Otherwise each page's
    result is materialized before the next page is compiled, and ``merge`` is applied to the union.
    """
    pages = batched(items, page_size)
    first_page = next(pages, ())
    second_page = next(pages, ())
    if not second_page:
        return apply(first_page)
    page_results = (
        materialize(apply(page)) for page in chain([first_page, second_page], pages)
    )
    return merge(reduce(DataFrame.unionByName, page_results))


def _is_small(materialized: DataFrame) -> bool:
    (n_bytes,) = materialized.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return n_bytes <= MAX_BROADCAST_BYTES


def _join_broadcast(
    rows: DataFrame, table: DataFrame, key: Column, also: Column | bool = True
) -> DataFrame:
    return rows.join(broadcast(table), (key == col("_key")) & also, "left").drop("_key")


def _join_salted(
    rows: DataFrame, table: DataFrame, key: Column, also: Column | bool = True
) -> DataFrame:
    """Left-join, salting hot keys in proportion to row count and replicating their lookup rows."""
    join_condition = (key == col("_key")) & also
    if rows.isStreaming:
        # Skip salting: a stream's keys can't be counted up front, but micro-batches are bounded.
        return rows.join(table, join_condition, "left").drop("_key")
    key_counts = materialize(rows.groupBy(key.alias("_hot")).count())
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = ceil(
        col("count") * n_partitions / lit(key_counts.agg(F.sum("count")).first()[0])
    )
    hot_keys = broadcast_if_small(
        key_counts.select("_hot", n_salts.alias("_n")).filter("_n > 1")
    )

    def add_salt(df: DataFrame, join_key: Column, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(hot_keys, join_key.eqNullSafe(col("_hot")), "left")
        return with_salt_counts.selectExpr("* EXCEPT (_hot, _n)", salt_sql)

    salted_rows = add_salt(
        rows, key, "pmod(spark_partition_id(), coalesce(_n, 1)) AS _salt"
    )
    replicated_table = add_salt(
        table, col("_key"), "explode(sequence(0, coalesce(_n, 1) - 1)) AS _copy"
    )
    joined = salted_rows.join(
        replicated_table, join_condition & expr("_salt = _copy"), "left"
    )
    return joined.drop("_key", "_salt", "_copy")
