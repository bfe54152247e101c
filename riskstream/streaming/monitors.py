"""Running aggregates over the message stream.

No watermarks are used, because records must be counted however late they arrive. State grows
with the number of windows and category values, never with the number of messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, window

from riskstream.loans import FEATURES, INTENT
from riskstream.operators.features import compute_numeric_moments
from riskstream.operators.messages import decode_messages
from riskstream.operators.vocabularies import unpivot_categories

# With this many counters a key's count is overestimated by less than 0.1% of all messages.
MAX_TRACKED_KEYS = 3_000


def traffic_per_interval(messages: DataFrame, window_seconds: int) -> DataFrame:
    """Aggregate message count, bytes and offset range per tumbling window of broker time."""
    return (
        messages.groupBy(window("broker_time", f"{window_seconds} seconds"))
        .agg(
            expr("count(*) AS n_messages"),
            expr("sum(coalesce(octet_length(msg_value), 0)) AS n_bytes"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
        )
        .selectExpr("window.start AS interval_start", "* EXCEPT (window)")
    )


def hourly_defaults(messages: DataFrame) -> DataFrame:
    """Compute record counts and the default rate per event-time hour and loan intent."""
    return (
        decode_messages(messages, ["timestamp", INTENT, "label"])
        .groupBy(window("event_timestamp", "1 hour"), INTENT)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(label IN (0, 1)) AS n_labelled"),
            expr("count_if(label = 1) AS n_defaults"),
        )
        .selectExpr(
            "window.start AS hour_start",
            "* EXCEPT (window)",
            "try_divide(n_defaults, n_labelled) AS default_rate",
        )
    )


def running_vocabularies(messages: DataFrame) -> DataFrame:
    """Compute the row count and first batch id per ``field_name`` and ``category``."""
    records = decode_messages(messages, FEATURES.categories)
    return (
        unpivot_categories(records, FEATURES.categories, keep=["batch_id"])
        .groupBy("field_name", "category")
        .agg(expr("count(*) AS n_rows"), expr("min(batch_id) AS first_batch_id"))
    )


def running_moments(messages: DataFrame) -> DataFrame:
    """Compute each numeric feature's running count, mean and stddev over complete records."""
    moments = compute_numeric_moments(
        decode_messages(messages, FEATURES.columns), FEATURES
    )
    return moments.select("*", posexplode(lit(list(FEATURES.numbers)))).selectExpr(
        "col AS field_name",
        "n_complete AS n_rows",
        "means[pos] AS mean_value",
        "if(n_complete > 0, stddevs[pos], NULL) AS stddev_value",
    )


def key_sketch(messages: DataFrame) -> DataFrame:
    """Return one fixed-size row: ``n_keyed`` and the ``top_keys`` of a frequent-items sketch."""
    return messages.filter("msg_key IS NOT NULL").agg(
        expr("count(*) AS n_keyed"),
        expr(
            f"approx_top_k(hex(msg_key), {MAX_TRACKED_KEYS}, {MAX_TRACKED_KEYS}) AS top_keys"
        ),
    )


def frequent_keys(sketch: DataFrame, min_share: float) -> DataFrame:
    """Return the keys in a :func:`key_sketch` whose estimated share exceeds ``min_share``.

    Estimated counts are upper bounds, so there are no false negatives.
    """
    return (
        sketch.selectExpr("n_keyed", "inline(top_keys) AS (key_hex, estimated_count)")
        .filter(col("estimated_count") > col("n_keyed") * min_share)
        .selectExpr(
            "make_valid_utf8(string(unhex(key_hex))) AS key_text",
            "estimated_count",
            "n_keyed",
        )
    )
