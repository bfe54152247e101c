"""Fault injection to check a trainer's crash recovery on real data and storage."""

import json
from dataclasses import replace

from pyspark.errors import StreamingQueryException

from riskstream.learning.trainer import IncrementalTrainer
from riskstream.models import Model
from riskstream.sources.model_store import ModelStore
from riskstream.streaming.replay import Replay
from riskstream.streaming.training import train_on_replay


def simulate_crash_recovery(replay: Replay, trainer: IncrementalTrainer) -> None:
    """Train on a replay in three runs: the first stops, the second crashes, the third finishes.

    The crash is the worst case: after a batch's metrics are saved, midway through the model save.
    """
    train_on_replay(replay, trainer, until=len(replay.keys) // 2)
    failing_store = _FailingStore(trainer.store.folder.spark, trainer.store.folder.root)
    try:
        train_on_replay(replay, replace(trainer, store=failing_store))
    except StreamingQueryException:
        if not failing_store.has_failed:
            raise
    train_on_replay(replay, trainer)


class _FailingStore(ModelStore):
    """A store that fails halfway through every model save."""

    has_failed = False

    def save_model(self, model: Model) -> None:
        model_json = json.dumps(model.to_document())
        self.folder.write_text(
            self.folder.draft_name(), model_json[: len(model_json) // 2]
        )
        self.has_failed = True
        raise OSError("rehearsed failure while saving a model")
