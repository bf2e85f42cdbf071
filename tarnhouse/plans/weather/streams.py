"""Streaming jobs that incrementally update tables as weather readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.functions.columns import row_count
from tarnhouse.operators.quality import expect_count
from tarnhouse.plans.weather.layers import WEATHER_BRONZE
from tarnhouse.sources.datasets import BYTES_PER_BATCH, BatchLimit, stream_dataset
from tarnhouse.streaming.runs import await_queries
from tarnhouse.streaming.sinks import (
    drain_to_table,
    write_aggregate_stream,
    stream_to_table,
)
from tarnhouse.tables import Lake

COPY_TABLE = "weather_copy"
COUNTS_TABLE = "weather_airport_counts"


def start_weather_copy(
    lake: Lake, trigger_interval: str, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> StreamingQuery:
    """Start a streaming query that copies newly appended bronze rows every `trigger_interval` until stopped."""
    return stream_to_table(
        lake.stream(WEATHER_BRONZE, batch_limit), lake, COPY_TABLE, trigger_interval
    )


def update_weather_copy(
    lake: Lake, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataFrame:
    """Copy bronze rows not processed by an earlier one-off or periodic run, check row counts, and return the copy."""
    copy_df = drain_to_table(lake.stream(WEATHER_BRONZE, batch_limit), lake, COPY_TABLE)
    expect_count(copy_df, lake.table(WEATHER_BRONZE).count(), COPY_TABLE)
    return copy_df


def update_airport_counts(lake: Lake, readings: DataFrame) -> DataFrame:
    """Update the running count for each airport name from a stream of readings and return the counts table."""
    table = lake.versioned(COUNTS_TABLE)
    counts = readings.groupBy("displayairportname").agg(row_count("readings"))
    await_queries(write_aggregate_stream(counts, table, lake.progress(COUNTS_TABLE)))
    return table.read()


def weather_stream_airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per airport name using a streaming aggregation."""
    return update_airport_counts(
        Lake.scratch(spark), stream_dataset(spark, data_dir, "airport_weather")
    )
