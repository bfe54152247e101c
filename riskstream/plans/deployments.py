"""Jobs for monitoring deployments: saved model versions, metrics and restarts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.loans import FEATURES, FULL_WIDTH
from riskstream.operators import deployments, versions
from riskstream.sources.files import Folder, make_unique_path
from riskstream.sources.model_store import ModelStore
from riskstream.sources.tables import (
    MESSAGES,
    OUTPUT_FILES,
    read_complete_versions,
    read_saved_versions,
)
from riskstream.streaming.metrics import metrics_table, metrics_writer
from riskstream.streaming.replay import replay_with_restart


def model_to_load_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model version a trainer would have loaded if it had started at each batch.

    This is the latest complete version as of the batch's first message, or an untrained model with
    all-zero weights if there is none.
    """
    messages = MESSAGES.read(spark, data_dir)
    versions_df = read_complete_versions(spark, data_dir)
    batch_starts = messages.groupBy("batch_id").agg(
        F.min("broker_time").alias("started_at")
    )
    return versions.with_model_as_of(
        batch_starts, "started_at", versions_df, FULL_WIDTH
    )


def model_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the saved versions into a model store, read them back and list their slots.

    Partially written versions remain incomplete in the store and are not loaded.
    """
    store = ModelStore(spark, output_dir or make_unique_path(spark, "models"))
    store.import_versions(read_saved_versions(spark, data_dir))
    return versions.list_slots(store.versions(), FEATURES)


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each metrics document across all deployments.

    The latest write is used even if it is malformed; ``model_id`` and ``accuracy`` are then null.
    """
    return deployments.get_latest_metrics(OUTPUT_FILES.read(spark, data_dir))


def stream_upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch's latest valid metrics from a stream into a table, across a restart.

    Malformed documents never overwrite existing rows; they are quarantined next to the table.
    """
    root = make_unique_path(spark, "metrics")
    table = metrics_table(spark, f"{root}/table")
    quarantine = Folder(spark, f"{root}/quarantine")
    make_writer = partial(metrics_writer, table=table, quarantine=quarantine)
    replay_with_restart(spark, OUTPUT_FILES, data_dir, make_writer)
    return table.read()


def run_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each deployment's mean, first, last and best accuracy."""
    return deployments.summarize_runs(OUTPUT_FILES.read(spark, data_dir))


def run_restart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the restarts that reset a deployment's model counter, and where each one resumed.

    ``kind`` is 'went_on' if it resumed at a later batch, 'replayed' at the same batch, or 'rewound'
    at an earlier batch.
    """
    return deployments.find_restarts(OUTPUT_FILES.read(spark, data_dir))


def unpaired_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that a crash left with metrics but no matching model, or vice versa.

    ``problem`` is 'no_metrics', 'unreadable_metrics', 'no_model' or 'other_model'.
    """
    return deployments.find_mismatched_artifacts(OUTPUT_FILES.read(spark, data_dir))
