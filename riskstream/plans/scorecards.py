"""Rule-based scorecard jobs: scoring, labelling, candidate scorecards and backtesting."""

from pyspark.sql import DataFrame, SparkSession

from riskstream.loans import FEATURES, SCORECARD
from riskstream.operators import scorecards
from riskstream.operators.requests import with_loan_to_income_ratio
from riskstream.sources.tables import APPLICATIONS, REQUESTS, SCORECARD_RULES


def risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the risk rules' points for every request, and flag scores above the cutoff."""
    scored = SCORECARD.score(with_loan_to_income_ratio(REQUESTS.read(spark, data_dir)))
    return scored.select("request_id", "risk_score", "is_high_risk")


def noisy_default_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct request as a default if high-risk, otherwise with reproducible noise."""
    labelled = SCORECARD.label(
        with_loan_to_income_ratio(REQUESTS.read(spark, data_dir)), key="request_id"
    )
    return labelled.select("request_id", "risk_score", "label").distinct()


def rule_table_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived record with each candidate scorecard in the analysts' rule table.

    Returns one row per record and scorecard, with a score of 0 if no rule fires. A rule that is
    invalid for its field never fires.
    """
    records = APPLICATIONS.read(spark, data_dir)
    rules = SCORECARD_RULES.read(spark, data_dir)
    return scorecards.score_by_rule_table(records, "record_id", rules, FEATURES)


def scorecard_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default rates of matching and non-matching records for each rule."""
    return scorecards.count_rule_hits(APPLICATIONS.read(spark, data_dir), SCORECARD)


def scorecard_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's accuracy using each observed risk score as the cutoff."""
    return scorecards.sweep_cutoffs(APPLICATIONS.read(spark, data_dir), SCORECARD)


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels that contradict the scorecard and measure label noise per batch.

    High-risk records must be labelled 1. For the remaining records, ``noise_rate`` should be close
    to the publisher's 15% noise rate.
    """
    return scorecards.audit_labels(APPLICATIONS.read(spark, data_dir), SCORECARD)
