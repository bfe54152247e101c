"""Producer jobs that enrich requests and publish records to the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size
from pyspark.sql.streaming import DataStreamWriter

from riskstream.loans import RATIO, RECORD_COLUMNS, REQUEST_ATTRIBUTES
from riskstream.operators import requests
from riskstream.operators.json_objects import field_names
from riskstream.operators.messages import decode_messages, encode_messages
from riskstream.sources.files import Folder, make_unique_path
from riskstream.sources.tables import APPLICATIONS, EVENTS, REQUESTS
from riskstream.sources.topics import FolderTopic
from riskstream.streaming.replay import replay_with_restart
from riskstream.streaming.runs import run_available_now

_KEY_TEXT = "string(msg_key) AS key_text"
_VALUE_TEXT = "string(msg_value) AS value_text"


def income_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's loan-to-income ratio as it appears in published records.

    The ratio is rounded to two decimal places. It is null if an input is missing or income is 0.
    """
    return requests.with_loan_to_income_ratio(REQUESTS.read(spark, data_dir)).select(
        "request_id", RATIO
    )


def stamp_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests, add a formatted timestamp and generate missing application ids.

    Generated ids are deterministic UUIDs that do not collide with any other id in the table.
    """
    raw_requests = REQUESTS.read(spark, data_dir).select(
        "request_id", "received_at", "application_id"
    )
    enriched = requests.with_timestamp_text(
        requests.fill_application_ids(raw_requests.distinct())
    )
    return enriched.select(
        "request_id", "timestamp_text", "application_id", "id_is_new"
    )


def synthetic_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic application per distinct event, for test data at any scale.

    Each application uses its event's earliest timestamp. Its random values are reproducible
    across runs.
    """
    events = EVENTS.read(spark, data_dir).groupBy("event_id").agg(F.min("ts"))
    generated = requests.generate_random_requests(
        events.toDF("request_id", "received_at")
    )
    return requests.with_timestamp_text(generated).selectExpr(
        "request_id AS event_id",
        "timestamp_text",
        "application_id",
        *REQUEST_ATTRIBUTES,
    )


def stream_generate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one labelled synthetic application per streamed event to a topic.

    Returns the published messages. Subsequent calls with the same ``output_dir`` process only
    newly added event files.
    """
    output_folder = Folder(spark, output_dir or make_unique_path(spark, "generated"))
    topic = FolderTopic(output_folder.path("topic"))
    events = EVENTS.read_stream(spark, data_dir).toDF("request_id", "received_at")
    records = requests.to_records(requests.generate_random_requests(events))
    messages = encode_messages(records, col("request_id").alias("event_id"))
    run_available_now(
        topic.stream_writer(messages), output_folder.subfolder("checkpoint")
    )
    return topic.read(spark, messages.schema).selectExpr(
        "event_id", _KEY_TEXT, _VALUE_TEXT
    )


def publish_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every request, publish it as a keyed JSON message, and return the published messages.

    The three derived fields are also stored as columns alongside each message.
    """
    derived_columns = "timestamp_text", RATIO, "label"
    records = requests.to_records(REQUESTS.read(spark, data_dir))
    messages = encode_messages(records, "request_id", *derived_columns)
    topic = FolderTopic(make_unique_path(spark, "topic"))
    topic.publish(messages)
    published = topic.read(spark, messages.schema)
    return published.selectExpr("request_id", _KEY_TEXT, _VALUE_TEXT, *derived_columns)


def stream_republish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic across a query restart, and decode the published messages.

    Each record is delivered exactly once and unchanged, so the result can be compared with the
    archive.
    """
    topic = FolderTopic(make_unique_path(spark, "topic"))

    def make_writer(records: DataFrame) -> DataStreamWriter:
        return topic.stream_writer(encode_messages(records, "record_id"))

    replay_with_restart(spark, APPLICATIONS, data_dir, make_writer)
    published = topic.read(spark, "record_id bigint, msg_key binary, msg_value binary")
    return decode_messages(published).select(
        "record_id",
        expr(_KEY_TEXT),
        size(field_names("msg_value")).alias("n_fields"),
        *RECORD_COLUMNS.values(),
    )
