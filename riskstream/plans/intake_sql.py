"""DuckDB reference queries for the message ingestion jobs."""

from riskstream.loans import FEATURES, MESSAGE_FIELDS, RECORD_COLUMNS
from riskstream.plans.shared_sql import ALL_FINITE, HAS_CATEGORIES, PARSED_MESSAGES

_RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS.values())
_IS_BLANK = " AND ".join(f"{column} IS NULL" for column in RECORD_COLUMNS.values())
_HAS_TYPE_MISMATCH = " OR ".join(
    f"(json_type(doc, '{name}') != 'NULL' AND {name} IS NULL)"
    for name in (*FEATURES.numbers, "label")
)
_IS_PARSED_CASES = " ".join(
    f"WHEN '{name}' THEN {column} IS NOT NULL"
    for name, column in RECORD_COLUMNS.items()
)

PARSE_MESSAGES = f"""
WITH {PARSED_MESSAGES}
SELECT msg_offset, batch_id, {_RECORD_COLUMNS_SQL}, event_timestamp FROM parsed"""

QUARANTINE_MESSAGES = f"""
WITH {PARSED_MESSAGES}
SELECT msg_offset, batch_id,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN {_HAS_TYPE_MISMATCH} THEN 'wrong_type'
            WHEN NOT ({HAS_CATEGORIES}) THEN 'missing_category'
            WHEN NOT ({ALL_FINITE}) THEN 'bad_number'
            WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label' END AS reason
FROM parsed WHERE reason IS NOT NULL"""

STREAM_DUMP_BATCHES = f"""
WITH {PARSED_MESSAGES}
SELECT batch_id, count(*) AS n_rows,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER ({_IS_BLANK}) AS n_blank,
       coalesce(sum(loan_amnt), 0)::BIGINT AS total_amount,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM parsed GROUP BY batch_id"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {PARSED_MESSAGES}
SELECT batch_id, field_name, field_name IN {tuple(MESSAGE_FIELDS)} AS is_declared,
       count(*) AS n_present, count(*) FILTER (CASE field_name {_IS_PARSED_CASES} END) AS n_kept
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM parsed)
GROUP BY batch_id, field_name"""

MESSAGE_KEY_AUDIT = f"""
WITH {PARSED_MESSAGES}
SELECT batch_id,
       count(*) FILTER (msg_key = expected) AS n_matching,
       count(*) FILTER (msg_key IS NULL AND expected IS NULL) AS n_keyless,
       count(*) FILTER (msg_key IS NULL AND expected IS NOT NULL) AS n_missing,
       count(*) FILTER (msg_key IS NOT NULL AND expected IS NULL) AS n_unexpected,
       count(*) FILTER (msg_key != expected) AS n_different
FROM (SELECT *, encode(nullif(application_id, '')) AS expected FROM parsed)
GROUP BY batch_id"""

REPEATED_APPLICATIONS = f"""
WITH {PARSED_MESSAGES}
SELECT application_id, count(*) AS n_messages, count(DISTINCT msg_value) AS n_versions,
       count(DISTINCT batch_id) AS n_batches,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT label) FILTER (label IN (0, 1)) = 2 AS labels_conflict
FROM parsed WHERE application_id != '' GROUP BY application_id HAVING count(*) > 1"""

EVENT_LAG_BY_BATCH = f"""
WITH {PARSED_MESSAGES}
SELECT batch_id, count(*) AS n_rows, count(*) - count(delay) AS n_untimed,
       count(*) FILTER (delay < 0) AS n_ahead, count(*) FILTER (delay > 30000000) AS n_late,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_lag_us,
       max(delay) AS max_lag_us
FROM (SELECT batch_id, epoch_us(broker_time) - epoch_us(event_timestamp) AS delay FROM parsed)
GROUP BY batch_id"""
