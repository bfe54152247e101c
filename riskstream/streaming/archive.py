"""Archive of parsed messages, from which models can be rebuilt later."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from riskstream.loans import MESSAGE_FIELDS, RECORD_COLUMNS
from riskstream.operators.messages import decode_messages, message_position

_COLUMN_TYPES = {
    **{RECORD_COLUMNS[name]: data_type for name, data_type in MESSAGE_FIELDS.items()},
    "event_timestamp": "timestamp",
    "batch_id": "bigint",
}


def archive_writer(messages: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that archives decoded messages exactly once, partitioned by ``batch_id``.

    Messages from a live topic have no batch id, so they are assigned their micro-batch's start
    time in milliseconds, which Spark checkpoints and reuses on retry. The file sink's metadata
    log hides files left by failed attempts.
    """
    if "batch_id" not in messages.columns:
        messages = messages.withColumn("batch_id", unix_millis(current_timestamp()))
    records = decode_messages(messages).select(
        *message_position(messages), *_COLUMN_TYPES
    )
    return (
        records.writeStream.format("parquet")
        .partitionBy("batch_id")
        .option("path", path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the records archived by committed micro-batches."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _COLUMN_TYPES.items()
    )
    return spark.read.schema(
        f"msg_partition bigint, msg_offset bigint, {schema}"
    ).parquet(path)
