"""Idempotent sinks for streaming aggregates, writing each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from riskstream.sources.files import Folder
from riskstream.sources.keyed_table import KeyedTable
from riskstream.streaming.runs import get_running_stream_id


def snapshot_writer(
    aggregate: DataFrame,
    folder: Folder,
    get_batch_id: Callable[[int], int] = lambda epoch: epoch,
) -> DataStreamWriter:
    """Return a writer that snapshots an aggregate to ``batch_id=<id>`` after each micro-batch."""

    def write_snapshot(batch_df: DataFrame, epoch: int) -> None:
        partition_dir = f"batch_id={get_batch_id(epoch)}"
        if folder.exists(partition_dir):
            _commit_state(batch_df)
        else:
            folder.write_table_once(partition_dir, batch_df)

    return aggregate.writeStream.outputMode("complete").foreachBatch(write_snapshot)


class AggregateTable:
    """A streaming aggregate materialized as a table; only updated groups are written."""

    def __init__(self, aggregate: DataFrame, keys: Sequence[str], path: str):
        self._aggregate = aggregate
        self._keys = keys
        schema = _with_merge_number(aggregate, 0).schema
        self._table = KeyedTable(
            aggregate.sparkSession, path, schema, self._keep_latest
        )

    def writer(self) -> DataStreamWriter:
        """Return a writer that upserts updated groups into the table."""
        return self._aggregate.writeStream.outputMode("update").foreachBatch(
            self._merge
        )

    def read(self) -> DataFrame:
        """Read the aggregate as of the last completed micro-batch."""
        return self._table.read().drop("_merge")

    def _merge(self, updates: DataFrame, epoch: int) -> None:
        stream_id = get_running_stream_id(updates)
        if self._table.has_epoch(epoch, stream_id):
            _commit_state(updates)
        else:
            self._table.merge(
                _with_merge_number(updates, self._table.n_merged()), epoch, stream_id
            )

    def _keep_latest(self, df: DataFrame) -> DataFrame:
        value_columns = (name for name in df.columns if name not in self._keys)
        latest_values = (max_by(name, "_merge").alias(name) for name in value_columns)
        return df.groupBy(*self._keys).agg(*latest_values)


def _with_merge_number(df: DataFrame, merge_number: int) -> DataFrame:
    return df.withColumn("_merge", lit(merge_number).cast("bigint"))


def _commit_state(batch_df: DataFrame) -> None:
    """Write a retried micro-batch to the noop sink, since state only commits once it is read."""
    batch_df.write.format("noop").mode("append").save()
