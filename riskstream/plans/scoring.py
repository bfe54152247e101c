"""Scoring jobs that apply saved models to archived records, raw requests and the message stream.

The latest model is the complete version with the highest id. It can score records with known
categorical values and finite numeric features, and predicts a default if the margin is positive.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskstream.loans import FEATURES, INTENT
from riskstream.operators import scoring
from riskstream.operators.messages import decode_messages
from riskstream.operators.ordering import top_per_group
from riskstream.operators.requests import with_loan_to_income_ratio
from riskstream.sources.files import make_unique_path, write_and_read
from riskstream.sources.tables import (
    APPLICATIONS,
    MESSAGES,
    PAYLOADS,
    REQUESTS,
    read_complete_versions,
    read_newest_model,
)
from riskstream.streaming import decisions
from riskstream.streaming.replay import replay_with_restart

RISKIEST_PER_INTENT = 100
REASONS_PER_DECISION = 3


def predict_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest model's predictions for all scorable archived records to a table."""
    model = read_newest_model(spark, data_dir)
    predictions = (
        scoring.score(APPLICATIONS.read(spark, data_dir), FEATURES, model)
        .filter("margin IS NOT NULL")
        .select("record_id", "model_id", "margin", "probability", "prediction")
    )
    return write_and_read(
        predictions, output_dir or make_unique_path(spark, "predictions")
    )


def decision_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features contributing to each predicted default.

    Lenders must give declined applicants a reason. ``contribution`` is the amount the feature adds
    to the margin, relative to an average value.
    """
    records = APPLICATIONS.read(spark, data_dir)
    model = read_newest_model(spark, data_dir)
    reasons = scoring.explain_defaults(records, FEATURES, model, REASONS_PER_DECISION)
    return reasons.select("record_id", "reason_rank", "field_name", "contribution")


def score_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct raw request with the latest model, or report why it cannot be scored.

    ``status`` is 'missing_category', 'unseen_category', 'bad_number' or 'scored'.
    """
    model = read_newest_model(spark, data_dir)
    scored = scoring.score_with_status(
        with_loan_to_income_ratio(REQUESTS.read(spark, data_dir)), FEATURES, model
    )
    return scored.select("request_id", "status", "margin", "prediction").distinct()


def score_with_model_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct past decisions by scoring each message with the model as of its arrival time.

    Messages that predate the first saved model are left unscored; there is no fallback version.
    """
    records = decode_messages(MESSAGES.read(spark, data_dir), FEATURES.columns)
    versions = read_complete_versions(spark, data_dir)
    scored = scoring.score_as_of(records, "broker_time", FEATURES, versions)
    return scored.select("msg_offset", "model_id", "probability", "prediction")


def top_risk_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk records per loan intent, as scored by the latest model."""
    model = read_newest_model(spark, data_dir)
    scored = scoring.score(APPLICATIONS.read(spark, data_dir), FEATURES, model)
    top_risk_records = top_per_group(
        scored.filter("margin IS NOT NULL"),
        groups=[INTENT],
        order=[desc("margin"), "record_id"],
        k=RISKIEST_PER_INTENT,
        rank="risk_rank",
    )
    return top_risk_records.select(INTENT, "risk_rank", "record_id", "margin")


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with the latest model and append to a decision log, across a restart.

    Each offset gets exactly one row. Its decision is null if the model cannot score the record.
    """
    model = read_newest_model(spark, data_dir)
    log = decisions.DecisionLog(spark, make_unique_path(spark, "decision-log"))
    make_writer = partial(decisions.log_writer, current_model=lambda: model, log=log)
    replay_with_restart(spark, PAYLOADS, data_dir, make_writer)
    return log.read().drop("msg_partition", "stream_id", "batch_id")


def stream_upsert_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest decision per application from messages that may arrive out of order.

    The message with the highest offset takes precedence, even if the model cannot score it.
    """
    model = read_newest_model(spark, data_dir)
    table = decisions.create_latest_decisions_table(
        spark, make_unique_path(spark, "decisions")
    )
    make_writer = partial(decisions.upsert_writer, model=model, table=table)
    replay_with_restart(spark, PAYLOADS, data_dir, make_writer)
    return table.read().drop("msg_partition")
