"""Helpers for starting and awaiting streaming queries.

Every stream accepts a trigger `interval` such as "10 seconds". Without one, it processes all available data and stops.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnhouse.sources.locations import Location
from tarnhouse.tables.lake import Batch

BatchHandler = Callable[[DataFrame, Batch], object]


def configure_writer(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Set the writer's checkpoint location and trigger."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for `availableNow` queries to finish. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` on each micro-batch. After a restart, the last one may be replayed with the same `Batch`."""
    # Spark assigns each checkpoint its own query ID, so a stream with a new checkpoint is not mistaken for a replay.
    metadata_file = Location(stream.sparkSession, checkpoint_dir) / "metadata"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Batch(json.loads(metadata_file.read_text())["id"], batch_id))

    return configure_writer(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint_dir,
        interval,
    ).start()
