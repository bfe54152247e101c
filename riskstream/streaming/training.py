"""Training on a stream of messages, with every micro-batch applied exactly once."""

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskstream.learning.trainer import IncrementalTrainer
from riskstream.operators.messages import decode_messages, message_position
from riskstream.sources.batches import cached
from riskstream.sources.files import Folder
from riskstream.streaming.decisions import DecisionLog
from riskstream.streaming.replay import Replay


class StreamLearner:
    """Maintains the model for a checkpointed stream, resuming from the latest stored version.

    Weights, counters and feature state are restored entirely from storage. Each version records
    its source stream and batch, so a batch retried after a crash is detected and skipped, while
    batches from a new checkpoint, whose ids restart at 0, are still processed.
    """

    def __init__(self, trainer: IncrementalTrainer, checkpoint: Folder):
        self._trainer = trainer
        self.fields = [*trainer.spec.columns, "label"]
        self.model = trainer.store.load_model()
        stream_id = _stream_id(checkpoint)
        if self.model.stream_id != stream_id:
            self.model = replace(self.model, stream_id=stream_id, batch_id=None)

    def learn(self, records: DataFrame, batch_id: int) -> None:
        """Train on a batch and save the new version, unless the batch was already applied."""
        if self.model.batch_id is None or batch_id > self.model.batch_id:
            self.model = self._trainer.train(self.model, records, batch_id)


def training_writer(
    messages: DataFrame,
    learner: StreamLearner,
    get_batch_id: Callable[[int], int] = lambda epoch: epoch,
) -> DataStreamWriter:
    """Return a writer that decodes messages and updates the learner's model per micro-batch."""

    def train_batch(records: DataFrame, epoch: int) -> None:
        learner.learn(records, get_batch_id(epoch))

    decoded = decode_messages(messages, ["timestamp", *learner.fields])
    return decoded.select("event_timestamp", *learner.fields).writeStream.foreachBatch(
        train_batch
    )


def score_then_train_writer(
    messages: DataFrame,
    learner: StreamLearner,
    log: DecisionLog,
    get_batch_id: Callable[[int], int] = lambda epoch: epoch,
) -> DataStreamWriter:
    """Return a writer that logs the model's decisions on each micro-batch before training on it."""

    def score_and_train_batch(records: DataFrame, epoch: int) -> None:
        with cached(records):
            log.add(records, learner.model, get_batch_id(epoch))
            learner.learn(records, get_batch_id(epoch))

    fields = ["application_id", *learner.fields]
    decoded = decode_messages(messages, fields).select(
        *message_position(messages), *fields
    )
    return decoded.writeStream.foreachBatch(score_and_train_batch)


def train_on_replay(
    replay: Replay, trainer: IncrementalTrainer, until: int | None = None
) -> None:
    """Train on replayed messages, using the replay's keys as batch ids."""
    learner = StreamLearner(trainer, replay.checkpoint)
    replay.play(
        lambda messages: training_writer(messages, learner, replay.key_of), until
    )


def _stream_id(checkpoint: Folder) -> str:
    """Get or create a stream id with the same lifetime as the checkpoint and its batch ids."""
    if not checkpoint.exists("stream_id"):
        checkpoint.write_text("stream_id", uuid.uuid4().hex)
    return checkpoint.read_text("stream_id")
