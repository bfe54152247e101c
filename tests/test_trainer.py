"""Tests for the trainer on empty, invalid, single-class and replayed batches."""

import math
from dataclasses import replace

import pytest

from riskstream.learning.gradient import GradientSteps
from riskstream.learning.sgd import OnePassSgd
from riskstream.learning.trainer import IncrementalTrainer
from riskstream.loans import (
    CATEGORY_VALUES,
    FEATURES,
    FULL_WIDTH,
    HOME_OWNERSHIP,
    RATE,
    RATIO,
)
from riskstream.models import Model
from riskstream.operators.scoring import score
from riskstream.sources.files import Folder
from riskstream.sources.model_store import ModelStore
from riskstream.streaming.training import StreamLearner
from tests.awkward_tables import make_clean_records
from tests.support import records_table, visible_files


@pytest.fixture
def trainer(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    return IncrementalTrainer(store, FEATURES, GradientSteps(n_steps=1))


def test_empty_batch_writes_nothing_and_does_not_increment_model_id(
    spark, trainer, tmp_path
):
    assert trainer.train(Model(), records_table(spark, []), batch_id=3) == Model()
    assert visible_files(tmp_path) == []


def test_declared_vocabularies_set_vector_size_for_single_class_batch(spark, trainer):
    known, unknown = make_clean_records(2)
    records = records_table(
        spark, [known | {"label": 1}, unknown | {HOME_OWNERSHIP: "BOAT"}]
    )
    vocabularies = [list(values) for values in CATEGORY_VALUES.values()]

    model = replace(trainer, vocabularies=vocabularies).train(
        Model(), records, batch_id=3
    )

    assert (model.model_id, model.batch_id, model.rows_seen) == (1, 3, 1)
    assert (
        len(model.coefficients.weights) == FULL_WIDTH
        and model.coefficients.intercept == 0.5
    )
    assert trainer.store.load_model() == model


@pytest.mark.parametrize("flaw", [{RATE: math.nan}, {"label": 2}])
def test_strict_mode_raises_before_writing(spark, trainer, tmp_path, flaw):
    good, bad = make_clean_records(2)

    with pytest.raises(ValueError, match="batch 3 has 1 records"):
        replace(trainer, strict=True).train(
            Model(), records_table(spark, [good, bad | flaw]), 3
        )

    assert visible_files(tmp_path) == []


@pytest.mark.parametrize("refit_features", [True, False])
def test_numeric_overflow_does_not_corrupt_model(spark, trainer, refit_features):
    trainer = replace(trainer, solver=OnePassSgd(), refit_features=refit_features)
    rows = make_clean_records(200)
    overflow_rows = [row | {RATE: 1e200, RATIO: 1.7e308} for row in rows[:2]]

    model = trainer.train(Model(), records_table(spark, rows), batch_id=0)
    trainer.train(model, records_table(spark, rows + overflow_rows), batch_id=1)

    scored = score(records_table(spark, rows), FEATURES, trainer.store.load_model())
    assert all(math.isfinite(row.margin) for row in scored.collect())
    assert trainer.store.history().count() == 2


def test_cache_eviction_does_not_change_weights(spark, trainer):
    class CacheClearingSgd(OnePassSgd):
        def update(self, *args):
            spark.catalog.clearCache()
            return super().update(*args)

    records = records_table(spark, make_clean_records(200))

    baseline = replace(trainer, solver=OnePassSgd()).train(Model(), records, batch_id=0)
    recomputed = replace(trainer, solver=CacheClearingSgd()).train(
        Model(), records, batch_id=0
    )

    assert recomputed == baseline


def test_backfill_is_idempotent(spark, trainer, tmp_path):
    rows = [
        row | {"batch_id": 5 * (row["record_id"] % 2)} for row in make_clean_records(40)
    ]

    first = trainer.backfill(records_table(spark, rows))
    files = visible_files(tmp_path)
    second = trainer.backfill(records_table(spark, rows))

    assert second == first
    assert visible_files(tmp_path) == files and len(files) == 4


def test_backfill_of_changed_archive_removes_stale_versions(spark, trainer):
    rows = [row | {"batch_id": row["record_id"] % 3} for row in make_clean_records(60)]
    trainer.backfill(records_table(spark, rows))

    model = trainer.backfill(records_table(spark, rows).filter("batch_id = 2"))

    assert (model.model_id, model.rows_seen) == (
        1,
        20,
    ) and trainer.store.load_model() == model
    assert trainer.store.versions().count() == trainer.store.metrics().count() == 1


def test_failed_backfill_preserves_existing_versions(spark, trainer):
    rows = [row | {"batch_id": row["record_id"] % 2} for row in make_clean_records(20)]
    original_model = trainer.backfill(records_table(spark, rows))

    with pytest.raises(ValueError, match="batch 1"):
        replace(trainer, strict=True).backfill(
            records_table(spark, [rows[0], rows[1] | {"label": 2}])
        )

    assert trainer.store.load_model() == original_model


def test_category_missing_from_last_batch_is_still_scored(spark, trainer):
    trainer = replace(trainer, refit_features=True)
    records = records_table(spark, make_clean_records(80))

    trainer.train(
        trainer.train(Model(), records, 0),
        records.filter(f"{HOME_OWNERSHIP} = 'RENT'"),
        1,
    )

    assert (
        score(records, FEATURES, trainer.store.load_model())
        .filter("margin IS NULL")
        .isEmpty()
    )


def test_batch_is_processed_once_per_checkpoint(spark, trainer, tmp_path):
    records = records_table(spark, make_clean_records(10))

    def train_with_checkpoint(checkpoint: str) -> Model:
        StreamLearner(trainer, Folder(spark, f"{tmp_path}/{checkpoint}")).learn(
            records, batch_id=0
        )
        return trainer.store.load_model()

    first, restarted, fresh = map(train_with_checkpoint, ["one", "one", "another"])

    assert restarted == first
    assert (fresh.model_id, fresh.rows_seen) == (2, 20)
