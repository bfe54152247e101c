"""Tests for rerunning jobs with the same output directory after a failed or successful run."""

import inspect
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskstream.learning.trainer import IncrementalTrainer
from riskstream.loans import RECORD_COLUMNS
from riskstream.plans import JOBS, intake, stream_training
from riskstream.plans.intake_sql import PARSE_MESSAGES
from riskstream.sources.model_store import ModelStore
from riskstream.sources.tables import MESSAGES
from tests.brute_force import compute_training_history
from tests.support import assert_same_rows, duckdb_rows, spark_rows

WRITING_JOBS = [
    name for name in JOBS if "output_dir" in inspect.signature(JOBS[name]).parameters
]


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_rerun_with_same_output_dir_is_idempotent(spark, awkward_dir, tmp_path, name):
    first, second = (
        spark_rows(JOBS[name](spark, awkward_dir, str(tmp_path))) for _ in range(2)
    )

    assert first
    assert_same_rows(second, first, tolerance=1e-3 if "retrain" in name else 1e-9)


def test_training_restarted_after_crash_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_train = IncrementalTrainer.train

    def fail_on_third_batch(trainer, model, *args):
        if model.model_id == 2:
            raise OSError("made to fail")
        return original_train(trainer, model, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalTrainer, "train", fail_on_third_batch)
        stream_training.stream_train_restart(spark, awkward_dir, str(tmp_path))
    history = spark_rows(
        stream_training.stream_train_restart(spark, awkward_dir, str(tmp_path))
    )

    expected = compute_training_history(duckdb_rows(awkward_dir, PARSE_MESSAGES))
    assert_same_rows(
        history, [{name: row[name] for name in history[0]} for row in expected]
    )


def test_live_training_processes_backlog_in_batches_then_new_files(
    spark, awkward_dir, tmp_path
):
    *backlog, late_file = Path(MESSAGES.path(awkward_dir)).iterdir()
    topic_dir = Path(MESSAGES.path(str(tmp_path)))
    store = ModelStore(spark, f"{tmp_path}/out")
    topic_dir.mkdir()
    for file in backlog:
        shutil.copy(file, topic_dir)
    staged_file = Path(shutil.copy(late_file, tmp_path))

    def deliver_file_and_check_done(query) -> bool:
        if query.lastProgress and staged_file.exists():
            staged_file.rename(topic_dir / staged_file.name)
        return store.load_model().model_id == 3

    history_df = stream_training.live_topic_training(
        spark,
        str(tmp_path),
        store.folder.root,
        "1 second",
        deliver_file_and_check_done,
        max_batch_bytes=1,
    )

    batch_sizes = [row["n_rows"] for row in spark_rows(history_df)]
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == MESSAGES.read(spark, awkward_dir).count()
    )


def test_accepted_and_rejected_messages_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    intake.quarantine_messages(spark, awkward_dir, str(tmp_path))

    raw_cols = ["msg_offset", "msg_key", "msg_value"]
    parsed_cols = ["msg_offset", *RECORD_COLUMNS.values()]
    rejected = spark_rows(
        spark.read.parquet(f"{tmp_path}/verdict=refused").select(raw_cols)
    )
    accepted = spark_rows(
        spark.read.parquet(f"{tmp_path}/verdict=accepted").select(parsed_cols)
    )

    is_rejected = f"msg_offset IN {[row['msg_offset'] for row in rejected]}"
    rejected_sql = (
        f"SELECT {', '.join(raw_cols)} FROM loan_messages WHERE {is_rejected}"
    )
    accepted_sql = f"SELECT {', '.join(parsed_cols)} FROM ({PARSE_MESSAGES}) WHERE NOT {is_rejected}"
    assert rejected and accepted
    assert_same_rows(rejected, duckdb_rows(awkward_dir, rejected_sql))
    assert_same_rows(accepted, duckdb_rows(awkward_dir, accepted_sql))
