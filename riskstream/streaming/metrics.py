"""Streaming ingestion of a file write log into a single table of deployment metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from riskstream.operators.deployments import metrics_writes
from riskstream.sources.batches import cached
from riskstream.sources.files import Folder
from riskstream.sources.keyed_table import KeyedTable
from riskstream.streaming.runs import get_running_stream_id

_SCHEMA = (
    "run_id bigint, batch_id bigint, write_id bigint, model_id bigint, accuracy double"
)


def metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of the latest valid metrics document per run and batch."""

    def keep_latest(documents: DataFrame) -> DataFrame:
        return documents.groupBy("run_id", "batch_id").agg(
            expr("max(write_id) AS write_id"),
            expr("max_by(model_id, write_id) AS model_id"),
            expr("max_by(accuracy, write_id) AS accuracy"),
        )

    return KeyedTable(spark, path, _SCHEMA, keep_latest)


def metrics_writer(
    log: DataFrame, table: KeyedTable, quarantine: Folder
) -> DataStreamWriter:
    """Return a writer that upserts valid documents into a :func:`metrics_table`.

    Malformed documents are written to ``quarantine``.
    """

    def upsert_batch(batch_df: DataFrame, epoch: int) -> None:
        stream_id = get_running_stream_id(batch_df)
        with cached(batch_df):
            malformed_df = batch_df.filter("NOT is_readable").select(*log.columns)
            quarantine.write_table_once(
                f"stream_id={stream_id}/epoch={epoch}", malformed_df
            )
            valid_df = batch_df.filter("is_readable").select(
                "run_id", "batch_id", "write_id", "model_id", "accuracy"
            )
            table.merge(valid_df, epoch, stream_id)

    return metrics_writes(log).writeStream.foreachBatch(upsert_batch)
