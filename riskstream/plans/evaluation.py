"""Jobs that evaluate saved models on the application archive.

Unless stated otherwise, each job uses the records that the model can score and that have a label
of 0 or 1. As in training, records are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskstream.learning.examples import examples_from_records
from riskstream.learning.gradient import objective_gradients
from riskstream.loans import FEATURES, SCORECARD
from riskstream.operators import evaluation
from riskstream.operators.scoring import score
from riskstream.sources.tables import (
    APPLICATIONS,
    read_complete_versions,
    read_newest_model,
)

PROBABILITY_BANDS = 10
APPROVAL_PERCENTS = range(10, 100, 10)


def saved_model_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's accuracy, confusion matrix and log loss per batch."""
    return evaluation.confusion_by_batch(_score_archive(spark, data_dir))


def accuracy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's accuracy and predicted vs. actual default rate per category."""
    return evaluation.break_down_by_category(
        _score_archive(spark, data_dir), FEATURES.categories
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model's probabilities with observed default rates in ten bins."""
    return evaluation.compute_calibration(
        _score_archive(spark, data_dir), PROBABILITY_BANDS
    )


def score_stability_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each batch's default probabilities relative to the first batch.

    The population stability index (PSI) needs no labels, so it detects drift long before defaults
    are known. By convention, a PSI below 0.1 is stable and one above 0.25 calls for retraining.
    """
    return evaluation.compute_psi_by_batch(
        _score_archive(spark, data_dir), PROBABILITY_BANDS
    )


def approx_approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability cutoffs for approval rates of 10%, 20%, ..., 90%.

    Includes unlabelled records. Each cutoff has a rank error below 0.1% of the applicants.
    """
    return evaluation.estimate_approval_cutoffs(
        _score_archive(spark, data_dir), APPROVAL_PERCENTS
    )


def model_versus_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and defaults per combination of latest-model and scorecard decisions."""
    return evaluation.compare_with_scorecard(_score_archive(spark, data_dir), SCORECARD)


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's exact AUC and Kolmogorov-Smirnov statistic on the archive."""
    model = read_newest_model(spark, data_dir)
    metrics = evaluation.compute_ranking_metrics(
        score(APPLICATIONS.read(spark, data_dir), FEATURES, model)
    )
    return metrics.select(lit(model.model_id).cast("bigint").alias("model_id"), "*")


def batch_loss_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's loss gradient with respect to the latest model's weights.

    Training updates each weight in the direction opposite to its ``gradient``. Slot -1 is the
    intercept.
    """
    records = APPLICATIONS.read(spark, data_dir)
    model = read_newest_model(spark, data_dir)
    examples = examples_from_records(
        records, FEATURES, model.features, keep=["batch_id"]
    )
    return objective_gradients(examples, model.coefficients, by=["batch_id"])


def version_accuracy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complete version's accuracy per batch and flag the best, to guide rollbacks."""
    records = APPLICATIONS.read(spark, data_dir)
    versions = read_complete_versions(spark, data_dir)
    return evaluation.compute_accuracy_by_version(records, FEATURES, versions)


def prediction_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions flipped, gained or lost between consecutive model versions.

    Includes unlabelled records. A prediction is gained or lost if only one of the two versions
    can score the record.
    """
    records = APPLICATIONS.read(spark, data_dir)
    versions = read_complete_versions(spark, data_dir)
    return evaluation.count_prediction_flips(records, FEATURES, versions)


def _score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(
        APPLICATIONS.read(spark, data_dir), FEATURES, read_newest_model(spark, data_dir)
    )
