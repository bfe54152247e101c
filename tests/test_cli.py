"""Test the CLI with a directory-backed topic configured through environment variables."""

import signal

import pytest

from riskstream import cli
from riskstream.operators.messages import validate_messages
from riskstream.plans import JOBS
from riskstream.sources.model_store import ModelStore
from riskstream.sources.tables import REQUESTS
from riskstream.streaming import runs
from riskstream.streaming.archive import read_archive
from riskstream.streaming.decisions import DecisionLog


@pytest.fixture(autouse=True)
def environment(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    monkeypatch.setenv("TOPIC_DIR", f"{tmp_path}/topic")
    monkeypatch.setenv("OUTPUT_DIR", f"{tmp_path}/out")
    for name in ("BATCH_INTERVAL", "KAFKA_BOOTSTRAP_SERVERS"):
        monkeypatch.delenv(name, raising=False)


def test_scorer_uses_latest_model_across_runs(spark, awkward_dir, tmp_path):
    for commands in (["score", "train"], ["train", "score", "archive"]):
        cli.main(["publish", awkward_dir])
        for command in commands:
            cli.main([command, "--once"])

    n_requests = REQUESTS.read(spark, awkward_dir).count()
    metrics = (
        ModelStore(spark, f"{tmp_path}/out").metrics().select("model_id", "n_rows")
    )
    decision_counts = (
        DecisionLog(spark, f"{tmp_path}/out/decisions")
        .read()
        .groupBy("model_id")
        .count()
    )
    assert dict(metrics.collect()) == {1: n_requests, 2: n_requests}
    assert dict(decision_counts.collect()) == {None: n_requests, 2: n_requests}
    archived = read_archive(spark, f"{tmp_path}/out/archive").select(
        "msg_partition", "msg_offset"
    )
    logged = (
        DecisionLog(spark, f"{tmp_path}/out/decisions").read().select(archived.columns)
    )
    assert (
        archived.count()
        == archived.dropna().intersect(logged).count()
        == 2 * n_requests
    )
    with pytest.raises(ValueError, match="filled by batch jobs"):
        cli.main(["generate"])


def test_trainer_resumes_from_model_retrained_on_archive(spark, awkward_dir, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/out")
    for args in (["publish", awkward_dir], ["archive", "--once"], ["retrain"]):
        cli.main(args)
    retrained = store.load_model()

    cli.main(["train", "--once", "--freeze-features"])

    resumed = store.load_model()
    assert (retrained.model_id, resumed.model_id) == (1, 2)
    assert resumed.features == retrained.features
    assert resumed.rows_seen == 2 * retrained.rows_seen > 0


def test_generator_publishes_valid_messages_until_interrupted(
    spark, awkward_dir, monkeypatch, tmp_path
):
    def run_and_interrupt(writer, checkpoint, interval, until):
        def interrupt_after_first_rows(query) -> bool:
            if any(progress["numInputRows"] for progress in query.recentProgress):
                signal.raise_signal(signal.SIGINT)
            return until(query)

        runs.run_live(writer, checkpoint, interval, interrupt_after_first_rows)

    monkeypatch.setattr(cli, "run_live", run_and_interrupt)

    cli.main(["generate", "--rows-per-second", "50", "--batch-interval", "1 second"])

    assert spark.streams.active == []
    validated = validate_messages(spark.read.parquet(f"{tmp_path}/topic")).collect()
    assert {row.verdict for row in validated} == {"accepted"}
    assert len({row.application_id for row in validated}) == len(validated)
    with pytest.raises(ValueError, match="filled by a stream"):
        cli.main(["publish", awkward_dir])


def test_config_precedence_is_cli_then_env_then_defaults(monkeypatch):
    def parse_interval(*args: str) -> str:
        return cli.build_parser().parse_args(["train", *args]).batch_interval

    assert parse_interval() == "30 seconds"
    monkeypatch.setenv("BATCH_INTERVAL", "5 seconds")
    assert parse_interval() == "5 seconds"
    assert parse_interval("--batch-interval", "1 hour") == "1 hour"


def test_streaming_command_requires_topic(monkeypatch):
    monkeypatch.delenv("TOPIC_DIR")
    with pytest.raises(SystemExit, match="KAFKA_BOOTSTRAP_SERVERS"):
        cli.main(["train", "--once"])


def test_lists_jobs_and_saves_job_output(spark, awkward_dir, tmp_path, capsys):
    cli.main(["jobs"])
    cli.main(["run", "scorecard_rule_hits", awkward_dir, "--save", f"{tmp_path}/hits"])

    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    assert spark.read.parquet(f"{tmp_path}/hits").count() == 6
