"""Streaming training jobs that use stored tables as their source.

Each job writes one metrics document and one model version per micro-batch, and resumes from any
existing model in ``output_dir``. The stream checkpoint is stored there too, so a rerun processes
only new batches, whether or not the previous run crashed. A batch's ``accuracy`` is training
accuracy, measured after the model is updated on that batch. ``python -m riskstream train`` runs
the same trainer on a live topic, with the directory, source and trigger interval read from the
environment.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, expr, get
from pyspark.sql.streaming import StreamingQuery

from riskstream.functions.literals import typed_literal
from riskstream.functions.times import utc_day_number
from riskstream.learning.gradient import GradientSteps
from riskstream.learning.sgd import OnePassSgd
from riskstream.learning.trainer import IncrementalTrainer
from riskstream.loans import FEATURES, TRIGGER_SECONDS
from riskstream.operators.messages import encode_messages
from riskstream.operators.requests import to_records
from riskstream.sources.files import Folder, make_unique_path
from riskstream.sources.model_store import ModelStore
from riskstream.sources.tables import (
    MAX_MICRO_BATCH_BYTES,
    MESSAGES,
    PAYLOADS,
    REQUESTS,
    read_saved_versions,
)
from riskstream.sources.topics import FolderTopic
from riskstream.streaming.decisions import DecisionLog
from riskstream.streaming.drills import simulate_crash_recovery
from riskstream.streaming.replay import Replay
from riskstream.streaming.runs import has_caught_up, run_available_now, run_live
from riskstream.streaming.training import (
    StreamLearner,
    score_then_train_writer,
    train_on_replay,
    training_writer,
)


def stream_train_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally train a loan default classifier, refitting features on each micro-batch.

    Returns a row per batch with its message and example counts, its accuracy, and the weights in
    that batch's feature order. When a refit reorders features, weights are realigned by category.
    """
    store = _create_model_store(spark, output_dir)
    with _replay(store, data_dir) as replay:
        train_on_replay(
            replay, IncrementalTrainer(store, FEATURES, refit_features=True)
        )
    return _read_training_history(store, "n_rows", "n_used")


def stream_train_frozen_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the stream with features fitted once, so that feature indices stay fixed.

    Features are fitted on the first batch with a complete record. ``n_skipped`` counts a batch's
    malformed and unlabelled messages, and those with a category unseen during fitting.
    """
    store = _create_model_store(spark, output_dir)
    with _replay(store, data_dir) as replay:
        train_on_replay(replay, IncrementalTrainer(store, FEATURES))
    return _read_training_history(store, "n_used", "n_rows - n_used AS n_skipped")


def stream_train_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the saved versions and warm-start streaming training from the latest complete one.

    Features stay frozen, and ``model_id`` and ``rows_seen`` continue from the saved values. Rows
    seen earlier came from another deployment and may have a different distribution, so they don't
    reduce the solver's learning rate.
    """
    store = _create_model_store(spark)
    store.import_versions(read_saved_versions(spark, data_dir))
    with _replay(store, data_dir) as replay:
        train_on_replay(
            replay, IncrementalTrainer(store, FEATURES, OnePassSgd(forgetful=True))
        )
    return _read_training_history(store, "n_used", "rows_seen")


def stream_train_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train with simulated stops and crashes, producing the same models as an uninterrupted run.

    Uses full-batch gradient descent, which is deterministic.
    """
    store = _create_model_store(spark, output_dir)
    with _replay(store, data_dir) as replay:
        simulate_crash_recovery(
            replay, IncrementalTrainer(store, FEATURES, GradientSteps())
        )
    return _read_training_history(store, "rows_seen")


def stream_score_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each micro-batch with the current model, then train on it.

    Returns one decision per message, made before the model saw its label, as in production.
    """
    store = _create_model_store(spark)
    log = DecisionLog(spark, store.folder.path("decisions"))
    with _replay(store, data_dir) as replay:
        learner = StreamLearner(IncrementalTrainer(store, FEATURES), replay.checkpoint)
        replay.play(
            lambda stream: score_then_train_writer(stream, learner, log, replay.key_of)
        )
    return log.read().drop("msg_partition", "stream_id")


def live_topic_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str = f"{TRIGGER_SECONDS} seconds",
    until: Callable[[StreamingQuery], bool] = has_caught_up,
    max_batch_bytes: int = MAX_MICRO_BATCH_BYTES,
) -> DataFrame:
    """Train on a topic's backlog, then on new messages every ``interval`` until stopped.

    The message table simulates the broker. Each micro-batch reads whole files totalling at most
    ``max_batch_bytes``, and backlog batches run without waiting for the trigger interval.
    ``until`` is polled as the stop condition; by default the job ends when a trigger finds no data.
    """
    store = _create_model_store(spark, output_dir)
    messages = FolderTopic(MESSAGES.path(data_dir), max_batch_bytes).subscribe(spark)
    checkpoint = store.folder.subfolder("checkpoints/train")
    learner = StreamLearner(
        IncrementalTrainer(store, FEATURES, refit_features=True), checkpoint
    )
    writer = training_writer(messages, learner)
    run_available_now(writer, checkpoint)
    run_live(writer, checkpoint, interval, until)
    return _read_training_history(store, "n_rows", "n_used")


def publish_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: label and publish the requests, then train on daily batches.

    Requests are batched by UTC receipt date. Those without a timestamp are processed last, with a
    null ``batch_day``.
    """
    records = to_records(REQUESTS.read(spark, data_dir))
    messages = encode_messages(records, utc_day_number("received_at").alias("day"))
    topic = Replay(messages, "day", Folder(spark, make_unique_path(spark, "topic")))

    store = _create_model_store(spark)
    trainer = IncrementalTrainer(store, FEATURES, refit_features=True)
    learner = StreamLearner(trainer, topic.checkpoint)
    topic.play(lambda stream: training_writer(stream, learner))

    day = get(typed_literal(topic.keys, "array<int>"), expr("int(batch_id)"))
    return store.metrics().select(
        "model_id",
        date_from_unix_date(day).alias("batch_day"),
        "n_rows",
        "n_used",
        "accuracy",
    )


def _create_model_store(
    spark: SparkSession, output_dir: str | None = None
) -> ModelStore:
    return ModelStore(spark, output_dir or make_unique_path(spark, "trainer"))


@contextmanager
def _replay(store: ModelStore, data_dir: str) -> Iterator[Replay]:
    """Yield a message replay staged in the model store, retained on failure so it can resume."""
    messages = PAYLOADS.read(store.folder.spark, data_dir)
    folder = store.folder.subfolder("_replay")
    replay = Replay(messages, "batch_id", folder, PAYLOADS.path(data_dir))
    yield replay
    replay.discard_played_parts()


def _read_training_history(store: ModelStore, *count_exprs: str) -> DataFrame:
    return store.history().selectExpr(
        "batch_id", "model_id", *count_exprs, "accuracy", "weights", "intercept"
    )
