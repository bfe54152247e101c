"""Tests for atomic, idempotent writes to folders, keyed tables and model stores."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskstream.models import Coefficients, Evaluation, FeatureState, Model
from riskstream.sources import batches, keyed_table
from riskstream.sources.files import (
    Folder,
    get_shared_root,
    temporary_folder,
    write_and_read,
)
from riskstream.sources.model_store import ModelStore
from riskstream.sources.tables import (
    read_newest_model,
    read_saved_versions,
    create_small_dataframe,
)
from tests.support import visible_files

MODEL = Model(
    FeatureState([["é\n", ""]], means=[0.1], stddevs=[0.0]),
    Coefficients([1 / 3, -1e-300], intercept=2.5),
    model_id=9,
    batch_id=4,
    rows_seen=7,
)


def test_failed_table_write_leaves_no_partial_output(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    failing_df = spark.range(4).filter("assert_true(id < 3, 'made to fail') IS NULL")

    with pytest.raises(PySparkException, match="made to fail"):
        folder.write_table_once("epoch=0", failing_df)
    assert folder.names() == []

    folder.write_table_once("epoch=0", spark.range(1))
    folder.write_table_once("epoch=0", spark.range(5))
    assert folder.read_table("id bigint, epoch int").collect() == [(0, 0)]


def test_folder_deletes_only_directories_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))

    for name in ("theirs", "ours", ""):
        folder.make(name)
        folder.discard_own(name)

    assert folder.names() == ["theirs"]


def test_temporary_folder_uses_shared_root_and_is_deleted_on_error(spark):
    with pytest.raises(KeyError), temporary_folder(spark, "trial") as temp_folder:
        temp_folder.write_text("note", "text")
        raise KeyError

    assert (
        temp_folder.root.startswith(get_shared_root(spark)) and not temp_folder.exists()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("is_cut_by_batch", [True, False])
def test_batches_are_staged_only_if_not_partitioned_by_batch(
    spark, tmp_path, is_cut_by_batch
):
    df = spark.range(0, 12, 1, 2).selectExpr("id", "id % 3 AS batch_id")
    df.write.partitionBy(["batch_id"] if is_cut_by_batch else []).parquet(
        f"{tmp_path}/table"
    )

    actual = [
        (batch_id, batch_df.count(), str(tmp_path) in batch_df.inputFiles()[0])
        for batch_id, batch_df in batches.iterate_batches(
            spark.read.parquet(f"{tmp_path}/table").select("*")
        )
    ]

    assert actual == [(batch_id, 4, is_cut_by_batch) for batch_id in range(3)]


def test_write_overwrites_existing_table_but_not_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")

    write_and_read(spark.range(9), f"{tmp_path}/table")

    assert write_and_read(spark.range(1), f"{tmp_path}/table").collect() == [(0,)]
    with pytest.raises(FileExistsError):
        write_and_read(spark.range(1), str(tmp_path))


@pytest.mark.parametrize("always_rewrite_bytes", [keyed_table.ALWAYS_REWRITE_BYTES, 0])
def test_keyed_table_merge_is_idempotent_per_epoch(
    spark, tmp_path, monkeypatch, always_rewrite_bytes
):
    monkeypatch.setattr(keyed_table, "ALWAYS_REWRITE_BYTES", always_rewrite_bytes)
    schema = "key string, n bigint"

    def open_table() -> keyed_table.KeyedTable:
        total = F.sum("n").alias("n")
        return keyed_table.KeyedTable(
            spark, str(tmp_path), schema, lambda df: df.groupBy("key").agg(total)
        )

    table = open_table()
    for epoch, keys in [
        (0, "aab"),
        (1, "bc"),
        (1, "bc"),
        (2, "a"),
        (0, "aab"),
        (3, "d"),
    ]:
        table.merge(
            create_small_dataframe(spark, [(key, 1) for key in keys], schema), epoch
        )
    open_table().merge(create_small_dataframe(spark, [("d", 1)], schema), 3)

    assert dict(open_table().read().collect()) == {"a": 3, "b": 2, "c": 1, "d": 1}
    assert any(tmp_path.glob("*-changes")) == (always_rewrite_bytes == 0)


def test_store_loads_highest_committed_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    assert store.load_model() == Model()

    latest_model = replace(MODEL, model_id=10, batch_id=-1)
    for model in (MODEL, latest_model, MODEL):
        store.save_model(model)
    # Simulate a partial file left by an interrupted save.
    store.folder.write_text(store.folder.draft_name(), '{"model_id": 11, "wei')

    assert store.load_model() == latest_model
    assert sorted(row.model_id for row in store.versions().collect()) == [9, 10]


def test_load_model_lists_versions_only_after_interrupted_save(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    store.save_model(MODEL)

    with monkeypatch.context() as patch:
        patch.delattr(Folder, "names")
        assert store.load_model() == MODEL
    # Simulate a dangling pointer left by an interrupted save.
    store.folder.write_text("models/_newest", "model_10_batch_5.json")
    assert store.load_model() == MODEL


def test_save_metrics_overwrites_metrics_for_same_batch(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))

    store.save_metrics(MODEL, 5, Evaluation())
    store.save_metrics(MODEL, 5, Evaluation(4, 3, 2.0))

    assert visible_files(tmp_path) == ["metrics/batch_4_metrics.json"]
    assert store.metrics().collect() == [(4, 9, 0.75, 0.5, 5, 4, 3)]


def test_import_versions_is_idempotent(spark, awkward_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))

    for _ in range(2):
        store.import_versions(read_saved_versions(spark, awkward_dir))

    model_ids = [int(Path(name).stem.split("_")[1]) for name in visible_files(tmp_path)]
    assert sorted(model_ids) == [1, 2, 3, 9, 10]
    assert store.load_model() == read_newest_model(spark, awkward_dir)
