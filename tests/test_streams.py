"""Tests that streaming output is unaffected by micro-batch boundaries and redelivery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from riskstream.operators.deployments import metrics_writes
from riskstream.sources.files import Folder
from riskstream.sources.tables import (
    OUTPUT_FILES,
    PAYLOADS,
    read_newest_model,
    create_small_dataframe,
)
from riskstream.streaming import decisions
from riskstream.streaming.metrics import metrics_table, metrics_writer
from riskstream.streaming.replay import Replay, replay_with_restart, replay_of
from riskstream.streaming.sinks import AggregateTable, snapshot_writer
from tests.support import assert_same_rows, duckdb_rows, spark_rows, get_reference_sql


@pytest.fixture
def words(spark):
    rows = [(10, "a"), (None, "c"), (-1, "a"), (-1, "b"), (None, "a")]
    return create_small_dataframe(spark, rows, "batch_id int, word string")


def make_three_batch_replay(df):
    return replay_of(df.withColumn("cut", pmod(F.hash(df.columns[0]), 3)), by="cut")


def replay_with_lost_commit(replay: Replay, make_writer) -> None:
    """Replay with a simulated crash after the second batch is written but before its commit."""
    replay.play(make_writer, until=2)
    for name in ("1", ".1.crc"):
        Path(replay.checkpoint.path(f"commits/{name}").removeprefix("file:")).unlink()
    replay.play(make_writer)


def test_replay_emits_one_micro_batch_per_key_with_nulls_last(words):
    batches = []

    def record_batch(batch_df, epoch):
        batches.append((epoch, sorted(batch_df.collect())))

    with replay_of(words) as replay:
        replay.play(lambda stream: stream.writeStream.foreachBatch(record_batch))

    assert replay.keys == [-1, 10, None]
    assert batches == [
        (0, [(-1, "a"), (-1, "b")]),
        (1, [(10, "a")]),
        (2, [(None, "a"), (None, "c")]),
    ]


def test_failed_stream_raises_and_restores_session_state(spark, words):
    def fail_batch(batch_df, epoch):
        raise ValueError("made to fail")

    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="made to fail"), replay_of(
        words
    ) as replay:
        replay.play(lambda stream: stream.writeStream.foreachBatch(fail_batch))

    assert spark.streams.active == [] and spark.conf.getAll == original_conf


@pytest.mark.parametrize("is_lone_file", [True, False])
def test_stream_receives_rows_before_and_after_restart(
    spark, sample_dir, awkward_dir, is_lone_file
):
    data_dir = sample_dir if is_lone_file else awkward_dir
    counts_by_run = []

    def make_writer(stream):
        counts = []
        counts_by_run.append(counts)
        return stream.writeStream.foreachBatch(
            lambda batch_df, epoch: counts.append(batch_df.count())
        )

    replay_with_restart(spark, PAYLOADS, data_dir, make_writer)

    n_before, n_after = map(sum, counts_by_run)
    assert (
        n_before
        and n_after
        and n_before + n_after == PAYLOADS.read(spark, data_dir).count()
    )


def test_aggregate_table_is_idempotent_on_redelivery(words, tmp_path):
    def make_count_table(df) -> AggregateTable:
        return AggregateTable(df.groupBy("word").count(), ["word"], str(tmp_path))

    with replay_of(words) as replay:
        replay_with_lost_commit(
            replay, lambda stream: make_count_table(stream).writer()
        )

    assert dict(make_count_table(words).read().collect()) == {"a": 3, "b": 1, "c": 1}


def test_snapshot_writer_is_idempotent_on_redelivery(spark, words, tmp_path):
    folder = Folder(spark, str(tmp_path))

    with replay_of(words) as replay:
        replay_with_lost_commit(
            replay, lambda stream: snapshot_writer(stream.groupBy().count(), folder)
        )

    snapshots_df = folder.read_table("count bigint, batch_id int")
    assert sorted(snapshots_df.collect()) == [(2, 0), (3, 1), (5, 2)]


def test_decision_upserts_handle_out_of_order_and_redelivered_messages(
    spark, awkward_dir, tmp_path
):
    model = read_newest_model(spark, awkward_dir)
    table = decisions.create_latest_decisions_table(spark, str(tmp_path))

    with make_three_batch_replay(PAYLOADS.read(spark, awkward_dir)) as replay:
        replay_with_lost_commit(
            replay, lambda stream: decisions.upsert_writer(stream, model, table)
        )

    expected = duckdb_rows(awkward_dir, get_reference_sql("stream_upsert_decisions"))
    assert_same_rows(spark_rows(table.read().drop("msg_partition")), expected)


def test_new_checkpoint_does_not_lose_decisions(spark, awkward_dir, tmp_path):
    model = read_newest_model(spark, awkward_dir)
    messages_df = PAYLOADS.read(spark, awkward_dir)
    log = decisions.DecisionLog(spark, f"{tmp_path}/log")
    table = decisions.create_latest_decisions_table(spark, f"{tmp_path}/table")

    for predicate in ("msg_offset % 2 = 0", "msg_offset % 2 != 0"):
        with replay_of(
            messages_df.filter(predicate).withColumn("batch_id", lit(0))
        ) as replay:
            replay.play(lambda stream: decisions.log_writer(stream, lambda: model, log))
        with replay_of(
            messages_df.filter(predicate).withColumn("batch_id", lit(0))
        ) as replay:
            replay.play(lambda stream: decisions.upsert_writer(stream, model, table))

    assert log.read().count() == messages_df.count()
    expected = duckdb_rows(awkward_dir, get_reference_sql("stream_upsert_decisions"))
    assert_same_rows(spark_rows(table.read().drop("msg_partition")), expected)


@pytest.mark.parametrize("in_subfolders", [True, False])
def test_files_already_split_by_batch_are_replayed_without_staging(
    spark, tmp_path, in_subfolders
):
    source_dir, batches = f"{tmp_path}/a source", []

    def append_batch(batch_id: int) -> None:
        writer = (
            spark.range(0, 4, 1, 2)
            .withColumn("batch_id", lit(batch_id))
            .write.mode("append")
        )
        writer.partitionBy(["batch_id"] if in_subfolders else []).parquet(source_dir)

    def record_batch(batch_df, epoch):
        batches.append((epoch, [row.batch_id for row in batch_df.collect()]))

    for batch_ids in ([7, 3], [9]):
        for batch_id in batch_ids:
            append_batch(batch_id)
        replay = Replay(
            spark.read.parquet(source_dir),
            "batch_id",
            Folder(spark, f"{tmp_path}/out"),
            source_dir,
        )
        replay.play(lambda stream: stream.writeStream.foreachBatch(record_batch))

    assert batches == [(0, [3] * 4), (1, [7] * 4), (2, [9] * 4)]
    assert not list(Path(tmp_path, "out").rglob("*.parquet"))


def test_unreadable_metrics_are_quarantined_once(spark, awkward_dir, tmp_path):
    log_df = OUTPUT_FILES.read(spark, awkward_dir)
    table = metrics_table(spark, f"{tmp_path}/table")
    quarantine = Folder(spark, f"{tmp_path}/bad")

    with make_three_batch_replay(log_df) as replay:
        replay_with_lost_commit(
            replay, lambda stream: metrics_writer(stream, table, quarantine)
        )

    unreadable = spark_rows(
        metrics_writes(log_df).filter("NOT is_readable").select(log_df.columns)
    )
    quarantined = spark_rows(
        quarantine.read_table(OUTPUT_FILES.schema).select(log_df.columns)
    )
    assert unreadable
    assert_same_rows(quarantined, unreadable)
    expected = duckdb_rows(awkward_dir, get_reference_sql("stream_upsert_metrics"))
    assert_same_rows(spark_rows(table.read()), expected)
