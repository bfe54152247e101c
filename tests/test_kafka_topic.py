"""Test the options passed to Spark's Kafka connector, using a dummy address and no broker."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from riskstream.sources.topics import KafkaTopic

TOPIC = KafkaTopic("broker:9092", "loans", max_offsets_per_trigger=500)


def test_subscribe_sets_earliest_offsets_and_min_partitions(spark, monkeypatch):
    captured_options = {}

    def fake_load(reader, **options):
        captured_options.update(options)
        return spark.sql("""
            SELECT binary('k') AS key, binary('v') AS value, 'loans' AS topic, 2 AS partition,
                   7L AS offset, timestamp(NULL) AS timestamp, 0 AS timestampType""")

    monkeypatch.setattr(DataStreamReader, "load", fake_load)

    message = TOPIC.subscribe(spark).first()

    assert (message.msg_partition, message.msg_offset) == (2, 7)
    assert (message.msg_key, message.msg_value) == (b"k", b"v")
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "loans",
        "startingOffsets": "earliest",
        "minPartitions": spark.sparkContext.defaultParallelism,
        "maxOffsetsPerTrigger": 500,
    }


def test_publish_sets_bootstrap_servers_and_topic(spark, monkeypatch):
    captured_options = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: captured_options.update(options),
    )

    TOPIC.publish(spark.sql("SELECT binary('k') AS msg_key, binary('v') AS msg_value"))

    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "loans",
    }
