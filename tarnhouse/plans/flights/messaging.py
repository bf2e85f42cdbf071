"""Publish flights to a topic as JSON messages and consume them into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators.quality import expect_count
from tarnhouse.sources.datasets import row_position, stream_dataset
from tarnhouse.streaming import topics
from tarnhouse.streaming.runs import await_queries
from tarnhouse.streaming.sinks import drain_to_table
from tarnhouse.tables import Lake

TOPIC = "flight_topic"
TOPIC_PARTITIONS = 15
RECEIVED_TABLE = "flight_messages"


def publish_flights(
    lake: Lake, flights: DataFrame, partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Publish new flights from a Parquet file stream and return all messages in the topic."""
    messages = topics.encode(flights, partitions, row_position())
    with topics.concurrent_partition_writes(flights.sparkSession, partitions):
        await_queries(topics.publish(messages, lake.path(TOPIC), lake.progress(TOPIC)))
    return topics.read_topic(lake.spark, lake.path(TOPIC))


def consume_flights(lake: Lake) -> DataFrame:
    """Append the topic's new messages to a registered table without decoding them, and return the table."""
    return drain_to_table(
        topics.subscribe(lake.spark, lake.path(TOPIC)), lake, RECEIVED_TABLE
    )


def round_trip_flights(lake: Lake, flights: DataFrame) -> DataFrame:
    """Publish and consume flights, verify that the message counts match, and decode the consumed messages."""
    published = publish_flights(lake, flights)
    consumed = consume_flights(lake)
    expect_count(consumed, published.count(), RECEIVED_TABLE)
    return topics.decode(consumed, flights.schema)


def flights_stream_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per flight, distributed evenly across the topic's partitions."""
    return publish_flights(
        Lake.scratch(spark), stream_dataset(spark, data_dir, "flight_delays")
    )


def flights_message_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded flights after a round trip through the topic and the sink table."""
    return round_trip_flights(
        Lake.scratch(spark), stream_dataset(spark, data_dir, "flight_delays")
    )
