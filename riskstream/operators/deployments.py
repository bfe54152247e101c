"""Analyze past trainer deployments using the file write log.

The log has one row per write and may contain duplicates. Its columns are ``run_id``, ``write_id``
(higher is later), ``file_path``, ``written_at`` and ``file_text``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskstream.functions.numbers import is_finite
from riskstream.operators.json_objects import parse_objects
from riskstream.operators.ordering import with_previous

_METRICS_PATH_PATTERN = r"^metrics/batch_([0-9]+)_metrics\.json\z"
_MODEL_PATH_PATTERN = r"^models/model_([0-9]+)_batch_([0-9]+)\.bin\z"
_METRICS_FIELDS = {"model_id": "bigint", "accuracy": "double"}


def metrics_writes(log: DataFrame) -> DataFrame:
    """Return metrics document writes, with ``batch_id`` parsed from the path. Supports streaming.

    ``model_id`` and ``accuracy`` are parsed from the text; both are null unless ``is_readable``.
    """
    writes = (
        log.filter("startswith(file_path, 'metrics/batch_')")
        .selectExpr(
            "*", f"{_extract_path_number_sql(_METRICS_PATH_PATTERN, 1)} AS batch_id"
        )
        .filter("batch_id IS NOT NULL")
    )
    return (
        parse_objects(writes, "file_text", _METRICS_FIELDS)
        .withColumn("is_readable", is_finite(*_METRICS_FIELDS))
        .selectExpr(
            *writes.columns,
            "is_readable",
            *(f"if(is_readable, {name}, NULL) AS {name}" for name in _METRICS_FIELDS),
        )
    )


def model_writes(log: DataFrame) -> DataFrame:
    """Return model file writes, with ``model_id`` and ``batch_id`` parsed from the path."""
    return (
        log.filter("startswith(file_path, 'models/model_')")
        .selectExpr(
            "run_id",
            "write_id",
            "written_at",
            f"{_extract_path_number_sql(_MODEL_PATH_PATTERN, 1)} AS model_id",
            f"{_extract_path_number_sql(_MODEL_PATH_PATTERN, 2)} AS batch_id",
        )
        .filter("model_id IS NOT NULL AND batch_id IS NOT NULL")
    )


def get_latest_metrics(log: DataFrame) -> DataFrame:
    """Return the latest metrics document for each run and batch, even if it is unreadable."""
    return (
        metrics_writes(log)
        .groupBy("run_id", "batch_id")
        .agg(
            expr("count(DISTINCT write_id) AS n_writes"),
            expr("max_by(written_at, write_id) AS written_at"),
            expr("max_by(model_id, write_id) AS model_id"),
            expr("max_by(accuracy, write_id) AS accuracy"),
        )
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Compute the mean, first, last and best accuracy for each run.

    Uses the latest metrics document of each batch, skipping batches where it is unreadable.
    """
    return (
        get_latest_metrics(log)
        .filter("accuracy IS NOT NULL")
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_batches"),
            expr("avg(accuracy) AS mean_accuracy"),
            expr("min_by(accuracy, batch_id) AS first_accuracy"),
            expr("max_by(accuracy, batch_id) AS last_accuracy"),
            expr("max(accuracy) AS best_accuracy"),
            expr("max_by(batch_id, struct(accuracy, -batch_id)) AS best_batch_id"),
        )
    )


def find_restarts(log: DataFrame) -> DataFrame:
    """Find model writes where ``model_id`` did not increase, and classify how the run resumed."""
    writes = model_writes(log).distinct()
    return (
        with_previous(
            writes, ["run_id"], "write_id", ["model_id", "batch_id", "written_at"]
        )
        .filter("model_id <= previous_model_id")
        .selectExpr(
            "run_id",
            "write_id",
            "batch_id",
            "previous_batch_id",
            "previous_model_id",
            """(unix_micros(written_at) - unix_micros(previous_written_at)) DIV 1000000
               AS pause_seconds""",
            """CASE WHEN batch_id > previous_batch_id THEN 'went_on'
                    WHEN batch_id = previous_batch_id THEN 'replayed'
                    ELSE 'rewound' END AS kind""",
        )
    )


def find_mismatched_artifacts(log: DataFrame) -> DataFrame:
    """Find batches whose latest metrics document and model file are missing or inconsistent."""
    metrics = metrics_writes(log).selectExpr(
        "run_id", "batch_id", "model_id", "write_id AS metrics_write"
    )
    models = model_writes(log).selectExpr(
        "run_id", "batch_id", "model_id", "write_id AS model_write"
    )
    return (
        metrics.unionByName(models, allowMissingColumns=True)
        .groupBy("run_id", "batch_id")
        .agg(
            expr("count(metrics_write) > 0 AS has_metrics"),
            expr("max_by(model_id, metrics_write) AS metrics_model_id"),
            expr("max_by(model_id, model_write) AS file_model_id"),
        )
        .selectExpr(
            "run_id",
            "batch_id",
            """CASE WHEN NOT has_metrics THEN 'no_metrics'
                    WHEN metrics_model_id IS NULL THEN 'unreadable_metrics'
                    WHEN file_model_id IS NULL THEN 'no_model'
                    WHEN file_model_id != metrics_model_id THEN 'other_model' END AS problem""",
            "metrics_model_id",
            "file_model_id",
        )
        .filter("problem IS NOT NULL")
    )


def _extract_path_number_sql(pattern: str, group: int) -> str:
    return f"try_cast(regexp_extract(file_path, r'{pattern}', {group}) AS bigint)"
