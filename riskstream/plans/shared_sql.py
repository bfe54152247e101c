"""DuckDB SQL fragments shared by the reference queries."""

from riskstream.loans import FEATURES

CATEGORIES = ", ".join(FEATURES.categories)
HAS_CATEGORIES = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES.categories)
ALL_FINITE = " AND ".join(
    f"coalesce(isfinite({name}::DOUBLE), false)" for name in FEATURES.numbers
)

RISK_SCORE = """(
      if(previous_loan_defaults_on_file = 'Yes', 50, 0)
    + if(loan_percent_income > 0.4 AND NOT isnan(loan_percent_income), 25, 0)
    + if(loan_int_rate > 15 AND NOT isnan(loan_int_rate), 15, 0)
    + if(person_income < 30000, 20, 0)
    + if(person_home_ownership = 'RENT', 10, 0)
    + if(loan_intent IN ('PERSONAL', 'MEDICAL'), 5, 0))"""

REQUESTS_WITH_RATIO = """
requests AS (
    SELECT *, printf('%.2f', loan_amnt / nullif(person_income, 0))::DOUBLE AS loan_percent_income
    FROM loan_requests)"""


def json_integer(name: str, sql_type: str) -> str:
    """Return SQL extracting a JSON field of ``doc`` if it is an unquoted integer within range."""
    return f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(doc ->> '{name}' AS {sql_type}) END"""


def json_double(name: str) -> str:
    """Return SQL extracting a JSON field of ``doc`` if it is an unquoted number, NaN or infinity."""
    return f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR (doc ->> '{name}') IN ('NaN', 'Infinity', '-Infinity')
                    THEN try_cast(doc ->> '{name}' AS DOUBLE) END"""


def json_object_or_null(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is a single valid JSON object, else null."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


PARSED_MESSAGES = rf"""
documents AS MATERIALIZED (
    SELECT *, {json_object_or_null("text")} AS doc
    FROM (SELECT *, try(decode(msg_value)) AS text FROM loan_messages)),
parsed AS MATERIALIZED (
    SELECT msg_offset, batch_id, broker_time, msg_key, msg_value, doc,
           doc ->> 'timestamp' AS timestamp_text,
           doc ->> 'application_id' AS application_id,
           {json_integer("person_income", "INTEGER")} AS person_income,
           doc ->> 'person_home_ownership' AS person_home_ownership,
           {json_integer("loan_amnt", "INTEGER")} AS loan_amnt,
           doc ->> 'loan_intent' AS loan_intent,
           {json_double("loan_int_rate")} AS loan_int_rate,
           {json_double("loan_percent_income")} AS loan_percent_income,
           doc ->> 'previous_loan_defaults_on_file' AS previous_loan_defaults_on_file,
           {json_integer("label", "INTEGER")} AS label,
           CASE WHEN regexp_matches(timestamp_text, '^\d{{4}}-.*:.*(Z|[+-][\d:]+)$')
                THEN make_timestamp(epoch_us(try_cast(timestamp_text AS TIMESTAMPTZ)))
                WHEN regexp_matches(timestamp_text, '^\d{{4}}-.*\d$')
                THEN try_cast(timestamp_text AS TIMESTAMP) END AS event_timestamp
    FROM documents)"""

NEWEST_MODEL = (
    "models AS (FROM saved_models WHERE is_complete ORDER BY model_id DESC LIMIT 1)"
)
COMPLETE_MODELS = "models AS (FROM saved_models WHERE is_complete)"


def flags(vocabulary: str, column: str) -> str:
    """Return SQL that one-hot encodes ``column``, dropping the last category in ``vocabulary``."""
    return (
        f"list_transform({vocabulary}[1:-2], lambda value: (value = {column})::DOUBLE)"
    )


_SCALED_NUMBERS = ", ".join(
    f"if(stddevs[{index}] != 0, ({name} - means[{index}]) / stddevs[{index}], 0e0)"
    for index, name in enumerate(FEATURES.numbers, start=1)
)

# The next three expressions expect records joined with a model's vocabularies, means, standard
# deviations and weights.
IS_IN_VOCABULARY = """coalesce(list_contains(home_values, person_home_ownership)
    AND list_contains(intent_values, loan_intent)
    AND list_contains(prior_values, previous_loan_defaults_on_file), false)"""

VECTOR = f"""CASE WHEN {IS_IN_VOCABULARY} AND {ALL_FINITE} THEN
    {flags("home_values", "person_home_ownership")} || {flags("intent_values", "loan_intent")}
    || {flags("prior_values", "previous_loan_defaults_on_file")} || [{_SCALED_NUMBERS}] END"""

MARGIN = f"intercept + list_sum(list_transform({VECTOR}, lambda x, i: x * weights[i]))"

SCORED_ARCHIVE = f"""
scored AS MATERIALIZED (
    SELECT *, {MARGIN} AS margin, 1 / (1 + exp(-margin)) AS probability,
           (margin > 0)::INTEGER AS prediction
    FROM loan_applications, models),
used AS (FROM scored WHERE margin IS NOT NULL AND label IN (0, 1))"""


def unpivot_categories_sql(source: str) -> str:
    """Return SQL that unpivots each row's categorical columns, stopping at its first null."""
    selects = []
    for index, name in enumerate(FEATURES.categories, start=1):
        not_null = " AND ".join(
            f"{column} IS NOT NULL" for column in FEATURES.categories[:index]
        )
        selects.append(
            f"SELECT '{name}' AS field_name, {name} AS category, * FROM {source} WHERE {not_null}"
        )
    return f"({' UNION ALL '.join(selects)})"


def feature_state_ctes(scope: str) -> str:
    """Return CTEs ending in ``states``, the feature state fitted on the archive per ``scope``."""
    means = ", ".join(f"avg({name})" for name in FEATURES.numbers)
    stddevs = ", ".join(
        f"if(min({name}) = max({name}), 0, stddev_samp({name}))"
        for name in FEATURES.numbers
    )
    vocabularies = ", ".join(
        f"list(category ORDER BY n DESC, category) FILTER (field_name = '{name}') AS {alias}_values"
        for alias, name in zip(("home", "intent", "prior"), FEATURES.categories)
    )
    return f"""
finite AS (SELECT *, {scope} AS scope FROM loan_applications WHERE {ALL_FINITE}),
counts AS (
    SELECT scope, field_name, category, count(*) AS n FROM {unpivot_categories_sql("finite")} GROUP BY ALL),
lists AS (SELECT scope, {vocabularies} FROM counts GROUP BY scope),
moments AS (
    SELECT scope, [{means}] AS means, [{stddevs}] AS stddevs
    FROM finite WHERE {HAS_CATEGORIES} GROUP BY scope),
states AS (FROM lists JOIN moments USING (scope))"""
