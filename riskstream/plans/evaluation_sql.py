"""DuckDB reference queries for the evaluation jobs with exact results."""

from riskstream.plans.shared_sql import (
    CATEGORIES,
    COMPLETE_MODELS,
    NEWEST_MODEL,
    RISK_SCORE,
    SCORED_ARCHIVE,
    VECTOR,
)

SAVED_MODEL_BATCH_METRICS = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE}
SELECT batch_id, count(*) - count(against_label) AS n_skipped,
       count(*) FILTER (prediction = 1 AND label = 1) AS true_pos,
       count(*) FILTER (prediction = 1 AND label = 0) AS false_pos,
       count(*) FILTER (prediction = 0 AND label = 0) AS true_neg,
       count(*) FILTER (prediction = 0 AND label = 1) AS false_neg,
       (true_pos + true_neg) / greatest(count(against_label), 1) AS accuracy,
       avg(if(against_label > 40, against_label, ln(1 + exp(against_label)))) AS log_loss
FROM (SELECT *, CASE label WHEN 0 THEN margin WHEN 1 THEN -margin END AS against_label FROM scored)
GROUP BY batch_id"""

ACCURACY_BY_CATEGORY = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE}
SELECT field_name, category, count(*) AS n_used, avg(label) AS default_rate,
       avg(prediction) AS predicted_rate, avg((label = prediction)::INTEGER) AS accuracy
FROM (UNPIVOT used ON {CATEGORIES} INTO NAME field_name VALUE category)
GROUP BY field_name, category"""

CALIBRATION_BINS = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE}
SELECT band::INTEGER AS band, count(label) AS n_used, avg(probability) AS mean_probability,
       avg(label) AS default_rate
FROM range(10) bands(band) LEFT JOIN used ON band = least(floor(probability * 10), 9)
GROUP BY band"""

SCORE_STABILITY_BY_BATCH = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE},
shares AS (
    SELECT batch_id, band, count(*) AS n_scored,
           (count(*) FILTER (band = least(floor(probability * 10), 9)) + 5e-1) / (n_scored + 5)
               AS share
    FROM (SELECT *, unnest(range(10)) AS band FROM scored WHERE margin IS NOT NULL)
    GROUP BY batch_id, band)
SELECT batch_id, n_scored, sum((share - first_share) * ln(share / first_share)) AS stability_index
FROM (SELECT *, first(share) OVER (PARTITION BY band ORDER BY batch_id) AS first_share FROM shares)
GROUP BY batch_id, n_scored"""

MODEL_VERSUS_SCORECARD = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE}
SELECT margin > 0 AS model_flag, {RISK_SCORE} > 60 AS rule_flag,
       count(*) AS n_used, count(*) FILTER (label = 1) AS n_defaults
FROM used GROUP BY ALL"""

MODEL_RANKING_QUALITY = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE},
ranked AS (
    SELECT label, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           sum(label) OVER rising / nullif(sum(label) OVER (), 0)
               - sum(1 - label) OVER rising / nullif(sum(1 - label) OVER (), 0) AS gap
    FROM used WINDOW rising AS (ORDER BY margin))
SELECT (SELECT m.model_id FROM models m) AS model_id,
       count(*) FILTER (label = 1) AS n_defaults, count(*) FILTER (label = 0) AS n_others,
       (avg(mean_rank) FILTER (label = 1) - (n_defaults + 1) / 2) / nullif(n_others, 0) AS auc,
       max(abs(gap)) AS ks
FROM ranked"""

BATCH_LOSS_GRADIENTS = f"""
WITH {NEWEST_MODEL}, {SCORED_ARCHIVE},
terms AS (
    SELECT batch_id, probability - label AS residual, unnest(range(-1, len(weights))) AS slot,
           unnest([1e0] || {VECTOR}) AS value, unnest([0e0] || weights) AS penalised
    FROM used)
SELECT batch_id, slot::INTEGER AS slot, count(*) AS n_used,
       avg(residual * value + 1e-4 * penalised) AS gradient
FROM terms GROUP BY batch_id, slot"""

VERSION_ACCURACY_MATRIX = f"""
WITH {COMPLETE_MODELS}, {SCORED_ARCHIVE},
counts AS (
    SELECT model_id, batch_id, count(margin) FILTER (label IN (0, 1)) AS n_used,
           count(*) FILTER (label = prediction) AS n_correct,
           n_correct / greatest(n_used, 1) AS accuracy
    FROM scored GROUP BY model_id, batch_id)
SELECT *, rank() OVER (PARTITION BY batch_id ORDER BY accuracy DESC, model_id DESC) = 1 AS is_best
FROM counts"""

PREDICTION_FLIPS = f"""
WITH {COMPLETE_MODELS}, {SCORED_ARCHIVE},
changes AS (
    SELECT model_id, lag(model_id) OVER (ORDER BY model_id) AS previous_model_id FROM models),
decisions AS (
    SELECT model_id, prediction AS newer,
           lag(prediction) OVER (PARTITION BY record_id ORDER BY model_id) AS older
    FROM scored)
SELECT model_id, previous_model_id, count(older + newer) AS n_both,
       count(*) FILTER (older < newer) AS n_to_default,
       count(*) FILTER (older > newer) AS n_to_safe,
       count(newer) - n_both AS n_gained, count(older) - n_both AS n_lost
FROM changes LEFT JOIN decisions USING (model_id)
WHERE previous_model_id IS NOT NULL GROUP BY model_id, previous_model_id"""
