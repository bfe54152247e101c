"""Stream scoring into a decision log or a table of the latest decision per application."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from riskstream.loans import FEATURES
from riskstream.models import Model
from riskstream.operators.messages import decode_messages, message_position
from riskstream.operators.scoring import score
from riskstream.sources.files import Folder
from riskstream.sources.keyed_table import KeyedTable
from riskstream.streaming.runs import get_running_stream_id

_LOG_SCHEMA = """msg_partition bigint, msg_offset bigint, application_id string, model_id bigint,
    probability double, prediction int, stream_id string, batch_id bigint"""
_CURRENT_SCHEMA = """application_id string, n_messages bigint, msg_offset bigint,
    msg_partition bigint, margin double, prediction int"""


class DecisionLog:
    """A Parquet table with one decision per message and stream, partitioned by micro-batch.

    A stream with a new checkpoint logs everything it reads under its own ``stream_id``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def add(self, records: DataFrame, model: Model, batch_id: int) -> None:
        """Score a batch and append its decisions. A retried batch keeps its original decisions."""
        decisions = score(records, FEATURES, model).select(
            "msg_partition",
            "msg_offset",
            "application_id",
            "model_id",
            "probability",
            "prediction",
        )
        partition_dir = (
            f"stream_id={get_running_stream_id(records)}/batch_id={batch_id}"
        )
        self._folder.write_table_once(partition_dir, decisions)

    def read(self) -> DataFrame:
        """Read all logged decisions; they are null for records the model could not score."""
        return self._folder.read_table(_LOG_SCHEMA)


def log_writer(
    messages: DataFrame, current_model: Callable[[], Model], log: DecisionLog
) -> DataStreamWriter:
    """Return a writer that logs a decision for every message.

    ``current_model`` is called before each micro-batch, so passing a store's ``load_model`` lets
    the stream pick up new versions from a concurrent trainer.
    """

    def score_batch(records: DataFrame, epoch: int) -> None:
        log.add(records, current_model(), epoch)

    return _decode(messages).writeStream.foreachBatch(score_batch)


def create_latest_decisions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of the message count and highest-offset decision per application id."""

    def merge_decisions(decisions: DataFrame) -> DataFrame:
        merged = decisions.groupBy("application_id").agg(
            expr("sum(n_messages) AS n_messages"),
            expr(
                "max(struct(msg_offset, msg_partition, margin, prediction)) AS latest"
            ),
        )
        return merged.select("application_id", "n_messages", "latest.*")

    return KeyedTable(spark, path, _CURRENT_SCHEMA, merge_decisions)


def upsert_writer(
    messages: DataFrame, model: Model, table: KeyedTable
) -> DataStreamWriter:
    """Return a writer that upserts decisions for messages with an application id.

    ``table`` should come from :func:`create_latest_decisions_table`.
    """
    records_with_id = _decode(messages).filter("application_id != ''")
    decisions = score(records_with_id, FEATURES, model).selectExpr(
        "application_id",
        "1L AS n_messages",
        "msg_partition",
        "msg_offset",
        "margin",
        "prediction",
    )
    return decisions.writeStream.foreachBatch(
        lambda batch_df, epoch: table.merge(
            batch_df, epoch, get_running_stream_id(batch_df)
        )
    )


def _decode(messages: DataFrame) -> DataFrame:
    fields = ["application_id", *FEATURES.columns]
    return decode_messages(messages, fields).select(
        *message_position(messages), *fields
    )
