"""DuckDB reference queries for the publishing jobs that generate no random values."""

from riskstream.plans.shared_sql import REQUESTS_WITH_RATIO

INCOME_RATIO = (
    f"WITH {REQUESTS_WITH_RATIO} SELECT request_id, loan_percent_income FROM requests"
)

STREAM_REPUBLISH_ARCHIVE = """
SELECT record_id, nullif(application_id, '') AS key_text, 10 AS n_fields,
       * EXCLUDE (record_id, batch_id)
FROM loan_applications"""
