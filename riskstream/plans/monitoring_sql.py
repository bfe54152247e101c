"""DuckDB reference queries for the final output of the monitoring jobs with exact results."""

from riskstream.loans import FEATURES
from riskstream.plans.shared_sql import (
    ALL_FINITE,
    HAS_CATEGORIES,
    PARSED_MESSAGES,
    unpivot_categories_sql,
)

STREAM_TRIGGER_COUNTS = """
SELECT time_bucket(INTERVAL 30 SECOND, make_timestamp(epoch_us(broker_time))) AS interval_start,
       count(*) AS n_messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM loan_messages GROUP BY interval_start"""

STREAM_HOURLY_DEFAULTS = f"""
WITH {PARSED_MESSAGES}
SELECT date_trunc('hour', event_timestamp) AS hour_start, loan_intent, count(*) AS n_rows,
       count(*) FILTER (label IN (0, 1)) AS n_labelled, count(*) FILTER (label = 1) AS n_defaults,
       n_defaults / nullif(n_labelled, 0) AS default_rate
FROM parsed WHERE event_timestamp IS NOT NULL GROUP BY hour_start, loan_intent"""

STREAM_VOCABULARIES = f"""
WITH {PARSED_MESSAGES}
SELECT field_name, category, count(*) AS n_rows, min(batch_id) AS first_batch_id,
       (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1)::INTEGER
           AS category_index
FROM {unpivot_categories_sql("parsed")} GROUP BY field_name, category"""

STREAM_RUNNING_MOMENTS = f"""
WITH {PARSED_MESSAGES},
so_far AS (
    SELECT batches.batch_id, {", ".join(FEATURES.numbers)}
    FROM (SELECT DISTINCT batch_id FROM parsed) batches
    LEFT JOIN parsed ON parsed.batch_id <= batches.batch_id AND {HAS_CATEGORIES} AND {ALL_FINITE})
""" + " UNION ALL ".join(
    f"""
SELECT batch_id, '{name}' AS field_name, count({name}) AS n_rows, avg({name}) AS mean_value,
       if(n_rows = 1, 0, stddev_samp({name})) AS stddev_value
FROM so_far GROUP BY batch_id""" for name in FEATURES.numbers
)
