"""Serialize loan records to and from keyed JSON messages, in batch or streaming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_json, when

from riskstream.functions.numbers import is_binary, is_finite
from riskstream.functions.times import parse_timestamp
from riskstream.loans import FEATURES, MESSAGE_FIELDS, RECORD_COLUMNS
from riskstream.operators.json_objects import parse_objects


def message_key() -> Column:
    """Return the message key: the UTF-8 application id, or null if the id is null or empty."""
    return expr("binary(nullif(application_id, ''))")


def message_position(messages: DataFrame) -> list[Column]:
    """Return the ``msg_partition`` (0 if absent) and ``msg_offset`` that identify a message."""
    partition = col("msg_partition") if "msg_partition" in messages.columns else lit(0)
    return [partition.cast("bigint").alias("msg_partition"), col("msg_offset")]


def encode_messages(records: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Serialize each record to a message with explicit nulls, keeping ``passthrough_cols``."""
    fields = ", ".join(
        f"{column} AS `{name}`" for name, column in RECORD_COLUMNS.items()
    )
    value = to_json(expr(f"struct({fields})"), {"ignoreNullFields": "false"})
    return records.select(
        *passthrough_cols,
        message_key().alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def decode_messages(
    messages: DataFrame, fields: Iterable[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Add the decoded record columns to each message; malformed messages are kept with nulls.

    Pass only the ``fields`` a job needs so the parser skips the rest. Including ``timestamp`` also
    adds ``event_timestamp``. See :func:`parse_objects` for ``is_object`` and ``has_wrong_type``.
    """
    field_types = {name: MESSAGE_FIELDS[name] for name in fields}
    records = parse_objects(messages, "msg_value", field_types)
    if "timestamp" not in field_types:
        return records
    records = records.withColumnRenamed("timestamp", "timestamp_text")
    return records.withColumn("event_timestamp", parse_timestamp("timestamp_text"))


def rejection_reason() -> Column:
    """Return the first reason a decoded message is invalid for training, or null if it is valid."""
    return (
        when(expr("msg_value IS NULL OR octet_length(msg_value) = 0"), "empty")
        .when(expr("NOT is_object"), "malformed")
        .when(col("has_wrong_type"), "wrong_type")
        .when(~FEATURES.has_categories(), "missing_category")
        .when(~is_finite(*FEATURES.numbers), "bad_number")
        .when(~is_binary("label"), "bad_label")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages and add a ``verdict`` of ``accepted`` or ``refused``.

    Rejected messages keep their raw key and value alongside the ``reason``, so they can be
    fixed and replayed. Accepted messages keep only the decoded record.
    """
    return (
        decode_messages(messages)
        .withColumn("reason", rejection_reason())
        .withColumns(
            {
                "verdict": expr("if(reason IS NULL, 'accepted', 'refused')"),
                "msg_key": expr("if(reason IS NULL, NULL, msg_key)"),
                "msg_value": expr("if(reason IS NULL, NULL, msg_value)"),
            }
        )
        .drop("is_object", "has_wrong_type")
    )
