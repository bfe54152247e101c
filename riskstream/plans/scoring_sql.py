"""DuckDB reference queries for the expected output of the scoring jobs."""

from riskstream.loans import FEATURES, HOME_OWNERSHIP, INTENT, PRIOR_DEFAULT
from riskstream.plans.shared_sql import (
    ALL_FINITE,
    COMPLETE_MODELS,
    HAS_CATEGORIES,
    IS_IN_VOCABULARY,
    MARGIN,
    NEWEST_MODEL,
    PARSED_MESSAGES,
    REQUESTS_WITH_RATIO,
    SCORED_ARCHIVE,
    VECTOR,
)

_PROBABILITY = "1 / (1 + exp(-margin)) AS probability"
_PREDICTION = "(margin > 0)::INTEGER AS prediction"

PREDICT_DEFAULTS = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE}
SELECT record_id, model_id, margin, probability, prediction FROM scored WHERE margin IS NOT NULL"""

_FIELD_OF_SLOT = f"""
    repeat(['{HOME_OWNERSHIP}'], len(home_values) - 1) || repeat(['{INTENT}'], len(intent_values) - 1)
    || repeat(['{PRIOR_DEFAULT}'], len(prior_values) - 1) || {list(FEATURES.numbers)}"""

DECISION_REASONS = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE},
slots AS (
    SELECT *, unnest({_FIELD_OF_SLOT}) AS field_name,
           unnest({VECTOR}) AS value, unnest(weights) AS weight
    FROM scored WHERE margin > 0),
fields AS (
    SELECT record_id, field_name,
           sum(weight * (value - CASE field_name WHEN '{HOME_OWNERSHIP}' THEN 1 / len(home_values)
                                                 WHEN '{INTENT}' THEN 1 / len(intent_values)
                                                 WHEN '{PRIOR_DEFAULT}' THEN 1 / len(prior_values)
                                                 ELSE 0 END)) AS contribution
    FROM slots GROUP BY record_id, field_name)
SELECT record_id, (row_number() OVER strongest)::INTEGER AS reason_rank, field_name, contribution
FROM fields WHERE contribution > 0
WINDOW strongest AS (PARTITION BY record_id ORDER BY contribution DESC, field_name DESC)
QUALIFY reason_rank <= 3"""

SCORE_NEW_REQUESTS = f"""
WITH {NEWEST_MODEL}, {REQUESTS_WITH_RATIO}
SELECT DISTINCT request_id,
       CASE WHEN NOT ({HAS_CATEGORIES}) THEN 'missing_category'
            WHEN NOT {IS_IN_VOCABULARY} THEN 'unseen_category'
            WHEN NOT ({ALL_FINITE}) THEN 'bad_number' ELSE 'scored' END AS status,
       {MARGIN} AS margin, {_PREDICTION}
FROM requests, models"""

SCORE_WITH_MODEL_AS_OF = f"""
WITH {COMPLETE_MODELS}, {PARSED_MESSAGES},
matched AS (
    SELECT *, (SELECT max(m.model_id) FROM models m WHERE saved_at <= broker_time) AS model_id
    FROM parsed)
SELECT msg_offset, model_id, {_PROBABILITY}, {_PREDICTION}
FROM (SELECT *, {MARGIN} AS margin FROM matched LEFT JOIN models USING (model_id))"""

TOP_RISK_APPLICATIONS = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE}
SELECT loan_intent,
       (row_number() OVER (PARTITION BY loan_intent ORDER BY margin DESC, record_id))::INTEGER
           AS risk_rank,
       record_id, margin
FROM scored WHERE margin IS NOT NULL QUALIFY risk_rank <= 100"""

STREAM_SCORE_MESSAGES = f"""
WITH {NEWEST_MODEL}, {PARSED_MESSAGES}
SELECT msg_offset, application_id, model_id, {_PROBABILITY}, {_PREDICTION}
FROM (SELECT *, {MARGIN} AS margin FROM parsed, models)"""

STREAM_UPSERT_DECISIONS = f"""
WITH {NEWEST_MODEL}, {PARSED_MESSAGES}
SELECT application_id, count(*) OVER same_id AS n_messages, msg_offset,
       {MARGIN} AS margin, {_PREDICTION}
FROM parsed, models WHERE application_id != ''
WINDOW same_id AS (PARTITION BY application_id)
QUALIFY msg_offset = max(msg_offset) OVER same_id"""
