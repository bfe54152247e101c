"""Incremental training of one model version per batch, shared by batch and streaming jobs."""

import logging
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame

from riskstream.functions.numbers import is_binary, is_finite
from riskstream.learning.examples import encode_records, evaluate, filter_valid_examples
from riskstream.learning.sgd import OnePassSgd
from riskstream.learning.wide import refit
from riskstream.models import Coefficients, Evaluation, FeatureSpec, Model, Vocabularies
from riskstream.sources.batches import cached_batch, iterate_batches
from riskstream.sources.model_store import ModelStore

log = logging.getLogger(__name__)


class Solver(Protocol):
    """An update rule for a model's coefficients."""

    def update(
        self, examples: DataFrame, start: Coefficients, rows_seen: int
    ) -> Coefficients:
        """Resume training from ``start``, trained on ``rows_seen`` rows. Empty input is a no-op."""


@dataclass(frozen=True)
class IncrementalTrainer:
    """Updates a model once per batch, and saves each version with its accuracy on that batch.

    Features are fitted on the first batch that has a complete record and then frozen, so that every
    weight keeps its meaning. With ``refit_features`` they are refitted on each batch and the
    weights are remapped by category. ``vocabularies`` overrides the learned category values with
    predefined ones. Invalid records are skipped and counted; with ``strict``, an invalid numeric
    value or label raises an error instead.
    """

    store: ModelStore
    spec: FeatureSpec
    solver: Solver = OnePassSgd()
    refit_features: bool = False
    vocabularies: Vocabularies | None = None
    strict: bool = False

    def train(self, model: Model, records: DataFrame, batch_id: int) -> Model:
        """Train on one batch and return the saved version. An empty batch is a no-op."""
        batch = records.select(*self.spec.columns, "label")
        trained, n_rows, result = self._learn(model, batch, batch_id)
        if not n_rows:
            return model
        model_id = model.model_id + 1
        rows_seen = model.rows_seen + result.n_used
        version = replace(
            trained, model_id=model_id, batch_id=batch_id, rows_seen=rows_seen
        )
        # Write the model version last, because it marks the batch as committed.
        self.store.save_metrics(version, n_rows, result)
        self.store.save_model(version)
        log.info(
            "batch %d gave model %d, accuracy %.4f", batch_id, model_id, result.accuracy
        )
        return version

    def backfill(self, records: DataFrame) -> Model:
        """Train from scratch on a table's batches by ascending ``batch_id``.

        The new versions and metrics replace the stored ones only after all have been written.
        """
        model = Model()
        input_df = records.select("batch_id", *self.spec.columns, "label")
        with self.store.new_generation() as staging_store:
            for batch_id, batch in iterate_batches(input_df):
                model = replace(self, store=staging_store).train(model, batch, batch_id)
        return self.store.load_model()

    def _learn(
        self, model: Model, batch: DataFrame, batch_id: int
    ) -> tuple[Model, int, Evaluation]:
        """Return the updated model, the batch's row count and the training metrics."""
        needs_fit = self.refit_features or model.features is None
        if not (needs_fit or self.strict):
            return self._update(model, batch)
        with cached_batch(batch) as (cached_df, n_rows):
            if self.strict:
                self._refuse_bad_records(cached_df, batch_id)
            prepared = (
                refit(model, cached_df, self.spec, self.vocabularies)
                if needs_fit
                else model
            )
            return (
                self._update(prepared, cached_df)
                if prepared
                else (model, n_rows, Evaluation())
            )

    def _update(self, model: Model, batch: DataFrame) -> tuple[Model, int, Evaluation]:
        """Update and evaluate the model, caching the encoded batch for reuse across passes."""
        with cached_batch(encode_records(batch, self.spec, model.features)) as (
            encoded,
            n_rows,
        ):
            examples = filter_valid_examples(encoded)
            coefficients = self.solver.update(
                examples, model.coefficients, model.rows_seen
            )
            (result,) = evaluate(examples, [coefficients])
        return replace(model, coefficients=coefficients), n_rows, result

    def _refuse_bad_records(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = is_finite(*self.spec.numbers) & is_binary("label")
        n_invalid = batch.filter(self.spec.has_categories() & ~is_valid).count()
        if n_invalid:
            raise ValueError(
                f"batch {batch_id} has {n_invalid} records with a bad number or label"
            )
