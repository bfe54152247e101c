"""Stream monitoring jobs. Each runs a stateful query and returns the output stored in its sink."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskstream.loans import INTENT, TRIGGER_SECONDS
from riskstream.operators.vocabularies import frequency_ordering, rank_categories
from riskstream.sources.files import Folder, make_unique_path
from riskstream.sources.tables import MESSAGES, PAYLOADS
from riskstream.streaming import monitors
from riskstream.streaming.replay import replay_of
from riskstream.streaming.runs import run_available_now
from riskstream.streaming.sinks import AggregateTable, snapshot_writer

FLOODING_SHARE = 0.01


def stream_trigger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per trigger interval to gauge micro-batch sizes."""
    traffic = monitors.traffic_per_interval(
        MESSAGES.read_stream(spark, data_dir), TRIGGER_SECONDS
    )
    return _run_aggregate_to_table(traffic, keys=["interval_start"])


def stream_hourly_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track volume and default rate per event hour and loan intent, including late records."""
    hourly_stats = monitors.hourly_defaults(MESSAGES.read_stream(spark, data_dir))
    return _run_aggregate_to_table(hourly_stats, keys=["hour_start", INTENT])


def stream_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each category value's count, first batch and index over the whole stream."""
    counts = monitors.running_vocabularies(MESSAGES.read_stream(spark, data_dir))
    stored_counts = _run_aggregate_to_table(counts, keys=["field_name", "category"])
    return rank_categories(stored_counts, frequency_ordering()).drop("n_categories")


def stream_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (keys on more than 1% of keyed messages) using a fixed-size sketch.

    Counts are overestimated by less than 0.1% of keyed messages, so a key just below the
    threshold may also be reported.
    """
    sketch = _run_aggregate_to_table(
        monitors.key_sketch(MESSAGES.read_stream(spark, data_dir)), keys=[]
    )
    return monitors.frequent_keys(sketch, FLOODING_SHARE)


def stream_running_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each numeric feature's running mean and standard deviation after every micro-batch.

    The statistics cover only complete records and match what a scaler fitted at that point would
    use.
    """
    folder = Folder(spark, make_unique_path(spark, "moments"))
    with replay_of(
        PAYLOADS.read(spark, data_dir), source=PAYLOADS.path(data_dir)
    ) as replay:
        replay.play(
            lambda stream: snapshot_writer(
                monitors.running_moments(stream), folder, replay.key_of
            )
        )
    snapshots = folder.read_table(
        "field_name string, n_rows bigint, mean_value double, stddev_value double, batch_id bigint"
    )
    return snapshots.selectExpr("batch_id", "* EXCEPT (batch_id)")


def _run_aggregate_to_table(aggregate: DataFrame, keys: Sequence[str]) -> DataFrame:
    spark = aggregate.sparkSession
    output_folder = Folder(spark, make_unique_path(spark, "monitor"))
    table = AggregateTable(aggregate, keys, output_folder.path("table"))
    run_available_now(table.writer(), output_folder.subfolder("checkpoint"))
    return table.read()
