"""Batch training jobs: retraining from the archive, and experiments on encoded examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskstream.functions.numbers import is_binary
from riskstream.learning import studies, validation
from riskstream.learning.converged import retrain
from riskstream.learning.examples import expand_vectors
from riskstream.learning.gradient import GradientSteps
from riskstream.learning.trainer import IncrementalTrainer
from riskstream.loans import FEATURES, FULL_WIDTH
from riskstream.operators.scoring import score
from riskstream.sources.files import make_unique_path
from riskstream.sources.model_store import ModelStore
from riskstream.sources.tables import (
    APPLICATIONS,
    LEARNER_ROWS,
    read_newest_model,
    read_saved_versions,
)

TRIAL_PENALTIES = (1e-5, 1e-4, 1e-3, 1e-2, 1e-1)
N_FOLDS = 5


def backfill_train_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill each batch's model version and metrics from the archive; reruns overwrite them.

    Features are fitted on the first usable batch, and each batch runs five full-batch gradient
    steps, so the result doesn't depend on row order.
    """
    store = ModelStore(spark, output_dir or make_unique_path(spark, "backfill"))
    trainer = IncrementalTrainer(store, FEATURES, GradientSteps())
    trainer.backfill(APPLICATIONS.read(spark, data_dir))
    return store.metrics().select(
        "batch_id", "model_id", "n_rows", "n_used", "n_correct", "accuracy"
    )


def retrain_full_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a new version on the full archive, then reload it to score complete records.

    Records without a 0 or 1 label are used for feature fitting and scoring, but not for training.
    """
    records = APPLICATIONS.read(spark, data_dir)
    store = ModelStore(spark, output_dir or make_unique_path(spark, "retrained"))
    retrain(records, FEATURES, store)
    return score(
        records.filter(FEATURES.is_complete()), FEATURES, store.load_model()
    ).select(
        "record_id",
        is_binary("label").alias("was_trained_on"),
        "probability",
        expr("int(probability > 0.5D) AS prediction"),
    )


def promote_retrained_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the archive and promote the result only if it outperforms the latest saved model.

    The latest batch with usable records is the holdout set. The output directory receives the saved
    versions unchanged, plus the challenger if promoted, so its latest version is the one marked
    ``is_serving``. Reruns are idempotent.
    """
    versions = read_saved_versions(spark, data_dir)
    champion = read_newest_model(spark, data_dir)
    store = ModelStore(spark, output_dir or make_unique_path(spark, "released"))
    store.import_versions(versions)
    (max_model_id,) = versions.agg(F.max("model_id")).first()
    records = APPLICATIONS.read(spark, data_dir)
    return validation.promote_if_better(
        records, FEATURES, champion, max_model_id + 1, store
    )


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate out-of-sample loss and accuracy with five-fold cross-validation on the archive.

    ``n_skipped`` counts a fold's records with a category unseen in the training folds.
    """
    return validation.cross_validate(
        APPLICATIONS.read(spark, data_dir), FEATURES, N_FOLDS
    )


def one_pass_incremental_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training history of single-pass SGD over batches of encoded examples.

    Each row holds the weights after a batch and their accuracy on it. Earlier batches are never
    revisited.
    """
    return studies.trace_sgd_training(
        _read_encoded_examples(spark, data_dir), FULL_WIDTH
    )


def incremental_gradient_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch weights from full-batch gradient descent, which is independent of row order.

    Each batch runs five steps starting from the previous batch's weights. Slot -1 is the intercept.
    """
    return studies.trace_weights(_read_encoded_examples(spark, data_dir), FULL_WIDTH)


def test_then_train_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy on each batch before and after training on it; only the first is unbiased."""
    return studies.compare_before_and_after(
        _read_encoded_examples(spark, data_dir), FULL_WIDTH
    )


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the L2 regularization strength with the lowest loss on batches not yet trained on."""
    return studies.sweep_penalties(
        _read_encoded_examples(spark, data_dir), FULL_WIDTH, TRIAL_PENALTIES
    )


def converged_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all encoded examples to convergence as a best-case baseline for incremental training."""
    return studies.find_objective_minimum(
        _read_encoded_examples(spark, data_dir), FULL_WIDTH
    )


def _read_encoded_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_vectors(LEARNER_ROWS.read(spark, data_dir), FULL_WIDTH)
