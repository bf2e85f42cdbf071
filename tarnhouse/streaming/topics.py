"""File-backed message topics: one subdirectory per topic partition and one JSON `body` per message."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarnhouse.functions.columns import column
from tarnhouse.session import setting
from tarnhouse.sources.datasets import BYTES_PER_BATCH, BatchLimit, file_stream_reader
from tarnhouse.streaming.runs import configure_writer

MESSAGE_SCHEMA = "body string, topic_partition int"

# Limits memory use: each open Parquet writer buffers its messages, and a task has one writer per topic partition.
MESSAGES_PER_FILE = 100_000


def encode(df: DataFrame, partitions: int, position: Column) -> DataFrame:
    """Serialize each row as a JSON message without null fields, assigning partitions round-robin by `position`.

    This keeps the partitions balanced regardless of data skew or duplicate rows, and requires no shuffle.
    """
    body = F.to_json(F.struct(*map(column, df.columns)), {"ignoreNullFields": "true"})
    return df.select(
        body.alias("body"),
        F.pmod(position, F.lit(partitions)).cast("int").alias("topic_partition"),
    )


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize messages produced by `encode` back into rows."""
    return messages.select(F.inline(F.array(F.from_json("body", schema))))


def publish(
    messages: DataFrame, topic: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Write a message stream to the topic directory, exactly once. Run it within `concurrent_partition_writes`."""
    writer = messages.writeStream.format("parquet").partitionBy("topic_partition")
    return configure_writer(
        writer.option("maxRecordsPerFile", MESSAGES_PER_FILE), checkpoint_dir, interval
    ).start(topic)


def concurrent_partition_writes(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Return a context in which tasks write to all `partitions` concurrently instead of sorting their messages first.

    Spark reads the setting for each micro-batch, and falls back to sorting once a task reaches the open writer limit.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(partitions + 1)
    )


def subscribe(
    spark: SparkSession, topic: str, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataFrame:
    """Read a topic as a stream, starting from the earliest message."""
    return file_stream_reader(spark, batch_limit).schema(MESSAGE_SCHEMA).parquet(topic)


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in a topic as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic)
