"""DuckDB reference queries for the deployment jobs."""

from riskstream.loans import FEATURES
from riskstream.plans.shared_sql import (
    COMPLETE_MODELS,
    json_double,
    json_integer,
    json_object_or_null,
)

_WRITES = rf"""
writes AS (SELECT DISTINCT * FROM output_files),
documents AS (
    SELECT *, {json_integer("model_id", "BIGINT")} AS stated_id,
           {json_double("accuracy")} AS stated,
           stated_id IS NOT NULL AND coalesce(isfinite(stated), false) AS is_readable
    FROM (SELECT *, {json_object_or_null("file_text")} AS doc FROM writes)
    WHERE regexp_full_match(file_path, 'metrics/batch_[0-9]+_metrics\.json')),
metrics_writes AS (
    SELECT run_id, try_cast(split_part(file_path, '_', 2) AS BIGINT) AS batch_id,
           write_id, written_at, is_readable,
           if(is_readable, stated_id, NULL) AS model_id, if(is_readable, stated, NULL) AS accuracy
    FROM documents),
model_writes AS (
    SELECT run_id, write_id, written_at,
           try_cast(regexp_extract_all(file_path, '[0-9]+')[1] AS BIGINT) AS model_id,
           try_cast(regexp_extract_all(file_path, '[0-9]+')[2] AS BIGINT) AS batch_id
    FROM writes WHERE regexp_full_match(file_path, 'models/model_[0-9]+_batch_[0-9]+\.bin'))"""

_IS_LATEST_WRITE = "write_id = max(write_id) OVER (PARTITION BY run_id, batch_id)"

MODEL_TO_LOAD_AT_START = f"""
WITH {COMPLETE_MODELS},
starts AS (SELECT batch_id, min(broker_time) AS began FROM loan_messages GROUP BY batch_id),
matched AS (
    SELECT *, (SELECT max(m.model_id) FROM models m WHERE saved_at <= began) AS model_id
    FROM starts)
SELECT batch_id, make_timestamp(epoch_us(began)) AS started_at, model_id IS NULL AS is_untrained,
       model_id, coalesce(rows_seen, 0) AS rows_seen,
       coalesce(weights, repeat([0e0], 13)) AS weights, coalesce(intercept, 0) AS intercept
FROM matched LEFT JOIN models USING (model_id)"""

MODEL_STORE_ROUND_TRIP = f"""
WITH {COMPLETE_MODELS},
slots AS (
    SELECT model_id, means, stddevs, len(weights) - 4 AS n_flags,
           unnest(range(len(weights))) AS slot, unnest(weights) AS weight,
           unnest(repeat(['person_home_ownership'], len(home_values) - 1)
                  || repeat(['loan_intent'], len(intent_values) - 1)
                  || repeat(['previous_loan_defaults_on_file'], len(prior_values) - 1)
                  || {list(FEATURES.numbers)}) AS field_name,
           unnest(home_values[1:-2] || intent_values[1:-2] || prior_values[1:-2]) AS category
    FROM models)
SELECT model_id, slot::INTEGER AS slot, field_name, category, weight,
       if(slot >= n_flags, means[slot - n_flags + 1], NULL) AS mean_value,
       if(slot >= n_flags, stddevs[slot - n_flags + 1], NULL) AS stddev_value
FROM slots
UNION ALL SELECT model_id, -1, NULL, NULL, intercept, NULL, NULL FROM models"""

METRICS_HISTORY = f"""
WITH {_WRITES}
SELECT run_id, batch_id, count(*) OVER (PARTITION BY run_id, batch_id) AS n_writes,
       make_timestamp(epoch_us(written_at)) AS written_at, model_id, accuracy
FROM metrics_writes QUALIFY {_IS_LATEST_WRITE}"""

STREAM_UPSERT_METRICS = f"""
WITH {_WRITES}
SELECT run_id, batch_id, write_id, model_id, accuracy
FROM metrics_writes WHERE is_readable QUALIFY {_IS_LATEST_WRITE}"""

RUN_ACCURACY_SUMMARY = f"""
SELECT run_id, count(*) AS n_batches, avg(accuracy) AS mean_accuracy,
       first(accuracy ORDER BY batch_id) AS first_accuracy,
       last(accuracy ORDER BY batch_id) AS last_accuracy, max(accuracy) AS best_accuracy,
       first(batch_id ORDER BY accuracy DESC, batch_id) AS best_batch_id
FROM ({METRICS_HISTORY}) WHERE accuracy IS NOT NULL GROUP BY run_id"""

RUN_RESTART_POINTS = f"""
WITH {_WRITES}
SELECT run_id, write_id, batch_id, lag(batch_id) OVER run AS previous_batch_id,
       lag(model_id) OVER run AS previous_model_id,
       (epoch_us(written_at) - epoch_us(lag(written_at) OVER run)) // 1000000 AS pause_seconds,
       ['rewound', 'replayed', 'went_on'][sign(batch_id - previous_batch_id) + 2] AS kind
FROM model_writes WINDOW run AS (PARTITION BY run_id ORDER BY write_id)
QUALIFY model_id <= previous_model_id"""

UNPAIRED_OUTPUTS = f"""
WITH {_WRITES}
SELECT run_id, batch_id,
       CASE WHEN d.write_id IS NULL THEN 'no_metrics' WHEN NOT is_readable THEN 'unreadable_metrics'
            WHEN f.write_id IS NULL THEN 'no_model' WHEN d.model_id != f.model_id THEN 'other_model'
       END AS problem,
       d.model_id AS metrics_model_id, f.model_id AS file_model_id
FROM (FROM metrics_writes QUALIFY {_IS_LATEST_WRITE}) d
FULL JOIN (FROM model_writes QUALIFY {_IS_LATEST_WRITE}) f USING (run_id, batch_id)
WHERE problem IS NOT NULL"""
