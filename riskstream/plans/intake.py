"""Message ingestion jobs: parsing, quarantine, archiving and data quality audits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskstream.loans import RECORD_COLUMNS, TRIGGER_SECONDS
from riskstream.operators import message_audits
from riskstream.operators.messages import decode_messages, validate_messages
from riskstream.sources.files import make_unique_path, write_and_read
from riskstream.sources.tables import MESSAGES, PAYLOADS
from riskstream.streaming.archive import archive_writer, read_archive
from riskstream.streaming.replay import replay_with_restart


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into the ten record fields and its event timestamp.

    A type mismatch nulls only the affected field. If the payload is not a single valid JSON
    object, the row is kept with all ten fields null.
    """
    records = decode_messages(MESSAGES.read(spark, data_dir))
    return records.select(
        "msg_offset", "batch_id", *RECORD_COLUMNS.values(), "event_timestamp"
    )


def quarantine_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that are invalid for training, and return their rejection reasons.

    The ``verdict=accepted`` and ``verdict=refused`` partitions are written in one pass, so they
    are committed together and every message is in exactly one of them.
    """
    path = output_dir or make_unique_path(spark, "triage")
    validated = validate_messages(MESSAGES.read(spark, data_dir))
    stored = write_and_read(validated, path, partition_by=["verdict"])
    return stored.filter("verdict = 'refused'").select(
        "msg_offset", "batch_id", "reason"
    )


def stream_dump_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the message stream to one directory per batch and summarize each batch.

    The query is restarted during the run. Each offset is stored exactly once, including malformed,
    late and resent messages. The summary is computed from the stored records.
    """
    path = make_unique_path(spark, "archive")
    replay_with_restart(spark, PAYLOADS, data_dir, partial(archive_writer, path=path))
    all_fields_null = " AND ".join(
        f"{column} IS NULL" for column in RECORD_COLUMNS.values()
    )
    return (
        read_archive(spark, path)
        .groupBy("batch_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
            expr(f"count_if({all_fields_null}) AS n_blank"),
            expr("coalesce(sum(loan_amnt), 0) AS total_amount"),
            expr("min(event_timestamp) AS first_event"),
            expr("max(event_timestamp) AS last_event"),
        )
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences and successfully parsed values of each JSON field per batch.

    If ``n_kept`` is below ``n_present``, producers sent nulls, wrong types or an undeclared field.
    """
    return message_audits.profile_message_fields(MESSAGES.read(spark, data_dir))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between message key and payload application id per batch."""
    return message_audits.audit_keys(MESSAGES.read(spark, data_dir))


def repeated_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate applications, which carry extra weight in training.

    ``n_versions`` counts an application's distinct payloads, and ``labels_conflict`` is true if
    it arrived with both label 0 and label 1.
    """
    return message_audits.find_duplicate_messages(MESSAGES.read(spark, data_dir))


def approx_distinct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-batch and cumulative counts of distinct applications.

    The estimates have a standard error below 1%. Null and empty ids are excluded.
    """
    return message_audits.estimate_distinct_ids(MESSAGES.read(spark, data_dir))


def event_lag_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-to-broker lag per batch; a lag above one trigger interval counts as late."""
    return message_audits.measure_lag(MESSAGES.read(spark, data_dir), TRIGGER_SECONDS)
