"""Run streaming queries on a topic, or a built-in job on a data directory."""

import argparse
import inspect
import logging
import os
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskstream.learning import converged
from riskstream.learning.gradient import GradientSteps
from riskstream.learning.sgd import OnePassSgd
from riskstream.learning.trainer import IncrementalTrainer
from riskstream.loans import CATEGORY_VALUES, FEATURES, TRIGGER_SECONDS
from riskstream.operators.messages import encode_messages
from riskstream.operators.requests import generate_random_requests, to_records
from riskstream.plans import JOBS
from riskstream.session import build_session
from riskstream.sources.files import Folder
from riskstream.sources.model_store import ModelStore
from riskstream.sources.tables import REQUESTS
from riskstream.sources.topics import FolderTopic, KafkaTopic, Topic
from riskstream.streaming.archive import archive_writer, read_archive
from riskstream.streaming.decisions import DecisionLog, log_writer
from riskstream.streaming.runs import run_available_now, run_live
from riskstream.streaming.training import StreamLearner, training_writer

# Solver factories by name. Each takes a shard count or None.
SOLVERS = {
    "sgd": lambda n_shards: OnePassSgd(n_shards=n_shards),
    "forgetful": lambda n_shards: OnePassSgd(n_shards=n_shards, forgetful=True),
    "gradient": lambda n_shards: GradientSteps(),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskstream").setLevel(logging.INFO)
    options.action(build_session(f"riskstream {options.command}"), options)


def generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish random labelled applications at a fixed rate."""
    rate_df = spark.readStream.load(
        format="rate", rowsPerSecond=options.rows_per_second
    )
    arrivals_df = rate_df.selectExpr(
        "xxhash64(*) AS request_id", "timestamp AS received_at"
    )
    messages = encode_messages(to_records(generate_random_requests(arrivals_df)))
    _run_stream(spark, options, _build_topic(options).stream_writer(messages))


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Label and publish the raw requests in a data directory."""
    _build_topic(options).publish(
        encode_messages(to_records(REQUESTS.read(spark, options.data_dir)))
    )


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the model on each micro-batch, saving versions and metrics to the output directory."""
    declared_vocabularies = [
        list(CATEGORY_VALUES[name]) for name in FEATURES.categories
    ]
    trainer = IncrementalTrainer(
        ModelStore(spark, options.output_dir),
        FEATURES,
        solver=SOLVERS[options.solver](options.shards),
        refit_features=not options.freeze_features,
        vocabularies=declared_vocabularies if options.declared_categories else None,
        strict=options.strict,
    )
    learner = StreamLearner(trainer, _get_checkpoint_dir(spark, options))
    _run_stream(
        spark, options, training_writer(_build_topic(options).subscribe(spark), learner)
    )


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score each message with the latest saved model and append the result to the decision log."""
    store = ModelStore(spark, options.output_dir)
    decision_log = DecisionLog(spark, f"{options.output_dir}/decisions")
    messages = _build_topic(options).subscribe(spark)
    _run_stream(spark, options, log_writer(messages, store.load_model, decision_log))


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive every message as a parsed record, in one directory per micro-batch."""
    messages = _build_topic(options).subscribe(spark)
    path = f"{options.output_dir}/archive"
    _run_stream(spark, options, archive_writer(messages, path))


def retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the next model version on the full archive. Stop the streaming trainer first."""
    records = read_archive(spark, f"{options.output_dir}/archive")
    converged.retrain(records, FEATURES, ModelStore(spark, options.output_dir))


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory and show or save the result."""
    job, job_kwargs = JOBS[options.job], {}
    if options.output_dir:
        if "output_dir" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} takes no --output-dir; use --save for its result"
            )
        job_kwargs["output_dir"] = options.output_dir
    result = job(spark, options.data_dir, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Topic, output and trigger options default to environment variables."""
    topic_parser = argparse.ArgumentParser(add_help=False)
    _add_env_option(topic_parser, "KAFKA_BOOTSTRAP_SERVERS", "the Kafka brokers")
    _add_env_option(
        topic_parser, "KAFKA_TOPIC", "the Kafka topic", default="loan-applications"
    )
    _add_env_option(
        topic_parser,
        "MAX_OFFSETS_PER_TRIGGER",
        "most Kafka messages per micro-batch",
        type=int,
    )
    _add_env_option(
        topic_parser, "TOPIC_DIR", "a folder to use as the topic instead of Kafka"
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    _add_env_option(
        output_parser, "OUTPUT_DIR", "where outputs and checkpoints go", required=True
    )

    stream_parser = argparse.ArgumentParser(
        add_help=False, parents=[topic_parser, output_parser]
    )
    _add_env_option(
        stream_parser,
        "BATCH_INTERVAL",
        "trigger interval",
        default=f"{TRIGGER_SECONDS} seconds",
    )
    consumer_parser = argparse.ArgumentParser(add_help=False, parents=[stream_parser])
    consumer_parser.add_argument(
        "--once", action="store_true", help="stop when the backlog is done"
    )

    parser = argparse.ArgumentParser(prog="riskstream", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(action, *parents) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            action.__name__, help=action.__doc__, parents=parents
        )
        command_parser.set_defaults(action=action, once=False)
        return command_parser

    add_command(generate, stream_parser).add_argument(
        "--rows-per-second", type=int, default=10
    )
    add_command(publish, topic_parser).add_argument("data_dir")

    train_parser = add_command(train, consumer_parser)
    train_parser.add_argument("--solver", choices=SOLVERS, default="sgd")
    train_parser.add_argument(
        "--shards", type=int, help="of the SGD solvers; by default one per core"
    )
    train_parser.add_argument(
        "--freeze-features", action="store_true", help="fit them only once"
    )
    train_parser.add_argument(
        "--declared-categories", action="store_true", help="skip other values"
    )
    train_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad number or label"
    )

    add_command(score, consumer_parser)
    add_command(archive, consumer_parser)
    add_command(retrain, output_parser)

    run_parser = add_command(run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one that 'jobs' lists"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir", help="where the job writes its models or tables"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def _add_env_option(
    parser, env_var: str, help_text: str, default=None, required=False, **more
) -> None:
    """Add an option whose name and default come from an environment variable."""
    value = os.environ.get(env_var) or default
    parser.add_argument(
        f"--{env_var.lower().replace('_', '-')}",
        default=value,
        required=required and value is None,
        help=f"{help_text} (${env_var})",
        **more,
    )


def _build_topic(options: argparse.Namespace) -> Topic:
    if options.topic_dir:
        return FolderTopic(options.topic_dir)
    if not options.kafka_bootstrap_servers:
        raise SystemExit("name a topic with KAFKA_BOOTSTRAP_SERVERS or TOPIC_DIR")
    return KafkaTopic(
        options.kafka_bootstrap_servers,
        options.kafka_topic,
        options.max_offsets_per_trigger,
    )


def _get_checkpoint_dir(spark: SparkSession, options: argparse.Namespace) -> Folder:
    return Folder(spark, f"{options.output_dir}/checkpoints/{options.command}")


def _run_stream(
    spark: SparkSession, options: argparse.Namespace, writer: DataStreamWriter
) -> None:
    checkpoint_dir = _get_checkpoint_dir(spark, options)
    if options.once:
        run_available_now(writer, checkpoint_dir)
        return
    with _graceful_shutdown() as stop_event:
        run_live(
            writer,
            checkpoint_dir,
            options.batch_interval,
            until=lambda query: stop_event.is_set(),
        )


@contextmanager
def _graceful_shutdown() -> Iterator[Event]:
    """Yield an event set on SIGINT or SIGTERM, so that signals don't interrupt a Spark call."""
    stop_event = Event()
    signals = signal.SIGINT, signal.SIGTERM
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
