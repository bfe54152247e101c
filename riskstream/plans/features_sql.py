"""DuckDB reference queries for the feature engineering jobs."""

from riskstream.plans.shared_sql import (
    IS_IN_VOCABULARY,
    VECTOR,
    unpivot_categories_sql,
    feature_state_ctes,
    flags,
)

CATEGORY_VOCABULARIES = f"""
SELECT field_name, category, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1)::INTEGER
           AS category_index
FROM {unpivot_categories_sql("loan_applications")} GROUP BY field_name, category"""

CATEGORY_INDEXES = f"""
WITH vocabulary AS ({CATEGORY_VOCABULARIES})
SELECT record_id, h.category_index AS home_index, i.category_index AS intent_index,
       p.category_index AS prior_index
FROM loan_applications
JOIN vocabulary h ON h.field_name = 'person_home_ownership' AND h.category = person_home_ownership
JOIN vocabulary i ON i.field_name = 'loan_intent' AND i.category = loan_intent
JOIN vocabulary p ON p.field_name = 'previous_loan_defaults_on_file'
                 AND p.category = previous_loan_defaults_on_file"""

DECLARED_ONE_HOT = f"""
WITH ordered AS (
    SELECT field_name, list(category ORDER BY level_index, level_id) AS categories
    FROM category_levels GROUP BY field_name),
lists AS (
    SELECT max(categories) FILTER (field_name = 'person_home_ownership') AS home_values,
           max(categories) FILTER (field_name = 'loan_intent') AS intent_values,
           max(categories) FILTER (field_name = 'previous_loan_defaults_on_file') AS prior_values
    FROM ordered)
SELECT record_id, {flags("home_values", "person_home_ownership")} AS home_flags,
       {flags("intent_values", "loan_intent")} AS intent_flags,
       {flags("prior_values", "previous_loan_defaults_on_file")} AS prior_flags
FROM loan_applications, lists WHERE {IS_IN_VOCABULARY}"""

FEATURE_VECTORS = f"""
WITH {feature_state_ctes("0")}
FROM (SELECT record_id, {VECTOR} AS features, label FROM finite JOIN states USING (scope))
WHERE features IS NOT NULL"""

STANDARDIZE_NUMBERS = f"""
SELECT record_id, features[-4] AS income_scaled, features[-3] AS amount_scaled,
       features[-2] AS rate_scaled, features[-1] AS ratio_scaled
FROM ({FEATURE_VECTORS})"""

FEATURES_PER_BATCH = f"""
WITH {feature_state_ctes("batch_id")}
FROM (SELECT record_id, batch_id, {VECTOR} AS features FROM finite JOIN states USING (scope))
WHERE features IS NOT NULL"""

FROZEN_FEATURE_VECTORS = f"""
WITH {feature_state_ctes("batch_id")}
FROM (SELECT record_id, batch_id, {VECTOR} AS features
      FROM finite, (FROM states ORDER BY scope LIMIT 1))
WHERE features IS NOT NULL"""

DENSIFY_VECTORS = """
WITH expanded AS (
    SELECT row_id,
           if(vec_indices IS NULL, vec_values, list_transform(
               range(vec_size),
               lambda slot: coalesce(vec_values[list_position(vec_indices, slot)], 0)
           )) AS features,
           label
    FROM learner_rows)
SELECT *, coalesce(label IN (0, 1) AND len(features) = 13
                   AND list_bool_and(list_transform(features, lambda x: isfinite(x))), false)
          AS is_usable
FROM expanded"""
