"""Data quality audits of a topic's messages: fields, keys, duplicates and lag."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    when,
)

from riskstream.loans import MESSAGE_FIELDS, RECORD_COLUMNS
from riskstream.operators.aggregates import coalesce_for_sketches
from riskstream.operators.json_objects import field_names
from riskstream.operators.messages import decode_messages, message_key
from riskstream.operators.ordering import exact_medians, with_running_totals
from riskstream.sources.files import materialize

# 2**14 registers give a standard error below 1%.
SKETCH_PRECISION = 14


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Count how often each top-level field is present, and decoded as non-null, per batch."""
    non_null_fields_sql = ", ".join(
        f"if({column} IS NULL, NULL, '{name}')"
        for name, column in RECORD_COLUMNS.items()
    )
    # Skip key parsing if all fields are non-null and the comma count rules out extra keys.
    has_all_fields = " AND ".join(
        f"{column} IS NOT NULL" for column in RECORD_COLUMNS.values()
    )
    n_commas = "octet_length(msg_value) - octet_length(replace(string(msg_value), ','))"
    matches_schema = expr(
        f"{has_all_fields} AND {n_commas} = {len(MESSAGE_FIELDS) - 1}"
    )
    present_fields = when(matches_schema, lit(list(MESSAGE_FIELDS))).otherwise(
        field_names("msg_value")
    )
    # Most messages have the same fields, so aggregate by field set before exploding.
    field_set_counts = (
        decode_messages(messages)
        .filter("is_object")
        .select(
            "batch_id",
            present_fields.alias("present"),
            expr(f"array({non_null_fields_sql}) AS kept"),
        )
        .groupBy("batch_id", "present", "kept")
        .agg(expr("count(*) AS n_messages"))
    )
    return (
        field_set_counts.withColumn("field_name", explode("present"))
        .groupBy("batch_id", "field_name")
        .agg(
            col("field_name").isin(*MESSAGE_FIELDS).alias("is_declared"),
            expr("sum(n_messages) AS n_present"),
            expr("sum(if(array_contains(kept, field_name), n_messages, 0)) AS n_kept"),
        )
    )


def audit_keys(messages: DataFrame) -> DataFrame:
    """Compare each message key with its payload's application id and count outcomes per batch."""
    return (
        decode_messages(messages, ["application_id"])
        .withColumn("expected", message_key())
        .groupBy("batch_id")
        .agg(
            expr("count_if(msg_key = expected) AS n_matching"),
            expr("count_if(msg_key IS NULL AND expected IS NULL) AS n_keyless"),
            expr("count_if(msg_key IS NULL AND expected IS NOT NULL) AS n_missing"),
            expr("count_if(msg_key IS NOT NULL AND expected IS NULL) AS n_unexpected"),
            expr("count_if(msg_key != expected) AS n_different"),
        )
    )


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Find application ids with multiple messages and report whether the duplicates differ.

    Payloads are compared by SHA-256 hash to avoid shuffling them. Each id's messages are first
    aggregated to one row per version and one per batch. Both steps use partial aggregation before
    the shuffle, so even an id that makes up a third of the topic doesn't overload one task.
    """
    versions_and_batches = (
        decode_messages(messages, ["application_id", "label"])
        .filter("application_id != ''")
        .withColumn("digest", expr("unhex(sha2(msg_value, 256))"))
        .groupingSets(
            [["application_id", "digest"], ["application_id", "batch_id"]],
            "application_id",
            "digest",
            "batch_id",
        )
        .agg(
            expr("count(*) AS n_messages"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
            expr("bool_or(label <=> 0) AS has_0"),
            expr("bool_or(label <=> 1) AS has_1"),
        )
    )
    return (
        versions_and_batches.groupBy("application_id")
        .agg(
            expr("sum(n_messages) FILTER (WHERE digest IS NOT NULL) AS n_messages"),
            expr("count(digest) AS n_versions"),
            expr("count(batch_id) AS n_batches"),
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) AS last_offset"),
            expr("bool_or(has_0) AND bool_or(has_1) AS labels_conflict"),
        )
        .filter("n_messages > 1")
    )


def estimate_distinct_ids(messages: DataFrame) -> DataFrame:
    """Estimate the number of distinct application ids per batch and cumulatively by batch id.

    One pass builds a HyperLogLog sketch per batch; the cumulative count merges sketches, not rows.
    """
    sketches = (
        coalesce_for_sketches(decode_messages(messages, ["application_id"]))
        .selectExpr("batch_id", "nullif(application_id, '') AS id")
        .groupBy("batch_id")
        .agg(
            count("id").alias("n_with_id"),
            hll_sketch_agg("id", SKETCH_PRECISION).alias("ids"),
        )
    )
    return with_running_totals(
        sketches, [], ["batch_id"], ["ids"], hll_union_agg
    ).selectExpr(
        "batch_id",
        "n_with_id",
        "hll_sketch_estimate(ids) AS distinct_in_batch",
        "hll_sketch_estimate(running_ids) AS distinct_so_far",
    )


def measure_lag(messages: DataFrame, late_after_seconds: int) -> DataFrame:
    """Summarize the lag from event time to broker arrival time per batch."""
    # The exact median needs a second pass, so materialize the lags to avoid parsing twice.
    lags = materialize(
        decode_messages(messages, ["timestamp"]).selectExpr(
            "batch_id", "unix_micros(broker_time) - unix_micros(event_timestamp) AS lag"
        )
    )
    lag_stats = lags.groupBy("batch_id").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(lag IS NULL) AS n_untimed"),
        expr("count_if(lag < 0) AS n_ahead"),
        expr(f"count_if(lag > {late_after_seconds * 1_000_000}) AS n_late"),
        expr("max(lag) AS highest"),
    )
    return lag_stats.join(
        exact_medians(lags, ["batch_id"], "lag"), "batch_id", "left"
    ).selectExpr(
        "* EXCEPT (median, highest)", "median AS median_lag_us", "highest AS max_lag_us"
    )
