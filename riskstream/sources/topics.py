"""Topics of keyed messages, backed by Kafka or by a directory of files.

A message is a row with the binary columns ``msg_key`` and ``msg_value``. Subscribers also get its
``broker_time``, and the ``msg_partition`` and ``msg_offset`` that identify it. Subscriptions
always start from the earliest message.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskstream.sources.files import Folder, read_parquet_stream
from riskstream.sources.tables import MAX_MICRO_BATCH_BYTES

_MESSAGE_SCHEMA = (
    "msg_offset bigint, broker_time timestamp, msg_key binary, msg_value binary"
)
# The streaming file sink's metadata log. Readers of the directory see only the files it lists.
_STREAM_LOG = "_spark_metadata"


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the Spark Kafka connector on the classpath."""

    servers: str
    name: str
    max_offsets_per_trigger: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. Offsets are scoped to each ``msg_partition``."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Without this, a single-partition topic would be read and parsed by a single task.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        if self.max_offsets_per_trigger is not None:
            options["maxOffsetsPerTrigger"] = self.max_offsets_per_trigger
        return spark.readStream.load(format="kafka", **options).selectExpr(
            "partition AS msg_partition",
            "offset AS msg_offset",
            "timestamp AS broker_time",
            "key AS msg_key",
            "value AS msg_value",
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch of messages to the topic."""
        self._outgoing(messages).write.save(format="kafka", **self._sink_options())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an at-least-once stream writer; a restart may resend the last batch."""
        return (
            self._outgoing(messages)
            .writeStream.format("kafka")
            .options(**self._sink_options())
        )

    def _sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}

    @staticmethod
    def _outgoing(messages: DataFrame) -> DataFrame:
        return messages.selectExpr("msg_key AS key", "msg_value AS value")


@dataclass(frozen=True)
class FolderTopic:
    """An append-only Parquet directory, written either by batch jobs or by a single stream.

    Extra columns are stored alongside the key and value. Publisher-supplied offsets belong to
    partition 0. Otherwise each file is a partition, identified by a hash of its name, and a
    message's offset is its row index in that file.
    """

    path: str
    max_bytes_per_trigger: int = MAX_MICRO_BATCH_BYTES

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. A subscriber may start before anything is published."""
        path = Folder(spark, self.path).make()
        max_bytes = self.max_bytes_per_trigger
        return read_parquet_stream(
            spark, path, _MESSAGE_SCHEMA, maxBytesPerTrigger=max_bytes
        ).selectExpr(
            "if(msg_offset IS NULL, xxhash64(_metadata.file_name), 0) AS msg_partition",
            "coalesce(msg_offset, _metadata.row_index) AS msg_offset",
            "coalesce(broker_time, _metadata.file_modification_time) AS broker_time",
            "msg_key",
            "msg_value",
        )

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages to the topic."""
        if Folder(messages.sparkSession, self.path).exists(_STREAM_LOG):
            raise ValueError(
                f"{self.path} is filled by a stream; no reader would see other files"
            )
        messages.write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that stores messages exactly once, even across restarts."""
        folder = Folder(messages.sparkSession, self.path)
        if not folder.exists(_STREAM_LOG) and folder.names():
            raise ValueError(
                f"{self.path} is filled by batch jobs; a stream would hide their files"
            )
        return messages.writeStream.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession, schema: StructType | str) -> DataFrame:
        """Read all messages published so far, given the schema they were written with."""
        return spark.read.schema(schema).parquet(self.path)


Topic = KafkaTopic | FolderTopic
