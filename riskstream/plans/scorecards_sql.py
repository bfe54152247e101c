"""DuckDB reference queries for the scorecard jobs."""

from riskstream.loans import FEATURES
from riskstream.plans.shared_sql import REQUESTS_WITH_RATIO, RISK_SCORE

_NUMERIC_FIELD_CASES = " ".join(
    f"WHEN '{name}' THEN {name}::DOUBLE" for name in FEATURES.numbers
)
_CATEGORY_FIELD_CASES = " ".join(
    f"WHEN '{name}' THEN {name}" for name in FEATURES.categories
)

RISK_SCORECARD = f"""
WITH {REQUESTS_WITH_RATIO}
SELECT request_id, {RISK_SCORE} AS risk_score, risk_score > 60 AS is_high_risk FROM requests"""

RULE_TABLE_SCORECARDS = f"""
WITH tests AS (
    SELECT record_id, scorecard_id, points,
           CASE field_name {_NUMERIC_FIELD_CASES} END AS number,
           CASE field_name {_CATEGORY_FIELD_CASES} END AS category,
           CASE WHEN comparison = 'in' THEN list_contains(match_values, category)
                WHEN isnan(number) OR isnan(threshold) THEN false
                WHEN comparison = 'gt' THEN number > threshold
                WHEN comparison = 'lt' THEN number < threshold END AS fires
    FROM loan_applications, scorecard_rules)
SELECT record_id, scorecard_id, count(*) FILTER (fires) AS n_hits,
       sum(if(fires, points, 0))::BIGINT AS score
FROM tests GROUP BY record_id, scorecard_id"""

SCORECARD_RULE_HITS = """
WITH rules(rule_name, points) AS (
    VALUES ('previous_default', 50), ('high_ratio', 25), ('high_rate', 15), ('low_income', 20),
           ('renting', 10), ('risky_intent', 5)),
tests AS (
    SELECT rule_name, points, label, coalesce(CASE rule_name
        WHEN 'previous_default' THEN previous_loan_defaults_on_file = 'Yes'
        WHEN 'high_ratio' THEN loan_percent_income > 0.4 AND NOT isnan(loan_percent_income)
        WHEN 'high_rate' THEN loan_int_rate > 15 AND NOT isnan(loan_int_rate)
        WHEN 'low_income' THEN person_income < 30000
        WHEN 'renting' THEN person_home_ownership = 'RENT'
        WHEN 'risky_intent' THEN loan_intent IN ('PERSONAL', 'MEDICAL') END, false) AS fires
    FROM rules LEFT JOIN loan_applications ON label IN (0, 1))
SELECT rule_name, points,
       count(label) FILTER (fires) AS n_fired, count(label) FILTER (NOT fires) AS n_other,
       avg(label) FILTER (fires) AS default_rate_fired,
       avg(label) FILTER (NOT fires) AS default_rate_other
FROM tests GROUP BY rule_name, points"""

SCORECARD_CUTOFF_SWEEP = f"""
WITH used AS (SELECT {RISK_SCORE} AS score, label FROM loan_applications WHERE label IN (0, 1))
SELECT risk_score,
       count(*) FILTER (score = risk_score) AS n_rows,
       count(*) FILTER (score = risk_score AND label = 1) AS n_defaults,
       count(*) FILTER (score > risk_score) AS n_above,
       count(*) FILTER (score > risk_score AND label = 1) AS n_defaults_above,
       avg(((score > risk_score) = (label = 1))::INTEGER) AS accuracy
FROM used, (SELECT DISTINCT score AS risk_score FROM used)
GROUP BY risk_score"""

LABEL_RULE_AUDIT = f"""
SELECT batch_id,
       count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS n_unlabelled,
       count(*) FILTER (label IN (0, 1) AND score > 60) AS n_high,
       count(*) FILTER (label IN (0, 1) AND score <= 60) AS n_low,
       count(*) FILTER (label = 0 AND score > 60) AS n_violations,
       avg(label) FILTER (label IN (0, 1) AND score <= 60) AS noise_rate
FROM (SELECT *, {RISK_SCORE} AS score FROM loan_applications) GROUP BY batch_id"""
