"""DuckDB reference queries for the archive audits that have exact results."""

from riskstream.loans import FEATURES
from riskstream.plans.shared_sql import (
    ALL_FINITE,
    CATEGORIES,
    HAS_CATEGORIES,
    NEWEST_MODEL,
    feature_state_ctes,
)

_VALIDITY_CONDITIONS = {
    "person_income": "person_income BETWEEN 12000 AND 72000",
    "loan_amnt": "loan_amnt BETWEEN 1000 AND 35000",
    "loan_int_rate": "loan_int_rate BETWEEN 10 AND 20",
    "loan_percent_income": (
        "abs(loan_percent_income - loan_amnt / nullif(person_income, 0)) <= 501e-5"
    ),
    "label": "label IN (0, 1)",
} | {
    name: f"{name} IN (SELECT category FROM category_levels l WHERE l.field_name = '{name}')"
    for name in FEATURES.categories
}

VALUE_RANGE_AUDIT = " UNION ALL ".join(
    f"""
SELECT batch_id, '{name}' AS field_name, count(*) - count({name}) AS n_null,
       count(*) FILTER (is_valid) AS n_valid, count({name}) - n_valid AS n_invalid
FROM (SELECT *, {condition} AS is_valid FROM loan_applications) GROUP BY batch_id"""
    for name, condition in _VALIDITY_CONDITIONS.items()
)

STRICT_BATCH_CHECK = f"""
WITH counts AS (
    SELECT batch_id,
           count(*) FILTER (NOT is_kept) AS n_dropped,
           count(*) FILTER (is_kept AND NOT ({ALL_FINITE})) AS n_bad_numbers,
           count(*) FILTER (is_kept AND (label IS NULL OR label NOT IN (0, 1))) AS n_bad_labels,
           count(DISTINCT person_home_ownership) AS homes,
           count(DISTINCT loan_intent) FILTER (person_home_ownership IS NOT NULL) AS intents,
           count(DISTINCT previous_loan_defaults_on_file) FILTER (is_kept) AS priors
    FROM (SELECT *, {HAS_CATEGORIES} AS is_kept FROM loan_applications) GROUP BY batch_id)
SELECT batch_id, n_dropped, n_bad_numbers, n_bad_labels,
       least(homes, intents, priors)::INTEGER AS fewest_values,
       (1 + greatest(homes, 1) + greatest(intents, 1) + greatest(priors, 1))::INTEGER AS n_slots,
       n_bad_numbers + n_bad_labels = 0 AND fewest_values >= 2 AND n_slots = 13 AS is_accepted
FROM counts"""

SLOT_LAYOUT_CHANGES = f"""
WITH {feature_state_ctes("batch_id")},
layouts AS (
    SELECT scope AS batch_id,
           list_transform(home_values[1:-2], lambda v: 'person_home_ownership=' || v)
           || list_transform(intent_values[1:-2], lambda v: 'loan_intent=' || v)
           || list_transform(prior_values[1:-2], lambda v: 'previous_loan_defaults_on_file=' || v)
           || {list(FEATURES.numbers)} AS layout
    FROM states),
slots AS (
    SELECT *, generate_subscripts(layout, 1) AS place
    FROM (SELECT *, lag(layout) OVER (ORDER BY batch_id) AS earlier FROM layouts))
SELECT batch_id, (place - 1)::INTEGER AS slot, layout[place] AS slot_name,
       earlier[place] AS previous_name,
       earlier IS NOT NULL AND slot_name IS DISTINCT FROM previous_name AS has_changed
FROM slots"""

NUMBER_DRIFT_BY_BATCH = f"WITH {NEWEST_MODEL}" + " UNION ALL ".join(f"""
SELECT batch_id, '{name}' AS field_name, count(x) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS stddev_value,
       (mean_value - max(means[{i}])) / nullif(max(stddevs[{i}]), 0) AS mean_shift,
       stddev_value / nullif(max(stddevs[{i}]), 0) AS spread_ratio
FROM (SELECT *, if(isfinite({name}::DOUBLE), {name}, NULL) AS x FROM loan_applications, models)
GROUP BY batch_id""" for i, name in enumerate(FEATURES.numbers, start=1))

UNSEEN_CATEGORIES = f"""
WITH {NEWEST_MODEL},
found AS (UNPIVOT loan_applications ON {CATEGORIES} INTO NAME field_name VALUE category)
SELECT field_name, category, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       min(batch_id) AS first_batch_id,
       count(*) / (SELECT count(*) FROM loan_applications) AS row_share
FROM found, models
WHERE NOT list_contains(CASE field_name WHEN 'person_home_ownership' THEN home_values
                        WHEN 'loan_intent' THEN intent_values ELSE prior_values END, category)
GROUP BY field_name, category"""
