"""Ingest heart-rate readings from JSON files. A reading is a line containing a single well-formed JSON object.

Each job processes the new files in `folder` and then stops, so run it on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.operators.schemas import as_schema, cast_to_schema, to_schema_ddl
from tarnhouse.sources.datasets import BYTES_PER_BATCH, BatchLimit
from tarnhouse.sources.json_text import parse_strictly
from tarnhouse.streaming.ingest import ingest_files, stream_lines
from tarnhouse.streaming.runs import await_queries
from tarnhouse.streaming.sinks import write_aggregate_stream
from tarnhouse.tables import Lake
from tarnhouse.tables.json_records import JsonTable

READINGS_TABLE = "device_readings"

# Base fields are sent by every device; known fields are those available to reports.
# The table infers the types of all fields except the base fields.
BASE_FIELD_TYPES = {"device_id": "bigint", "heartrate": "double", "time": "bigint"}
KNOWN_FIELD_TYPES = {
    **BASE_FIELD_TYPES,
    "battery": "bigint",
    "firmware": "string",
    "diagnostics": "string",
}


def ingest_readings(
    lake: Lake, folder: str, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataFrame:
    """Append new readings to the table, evolving its schema with a column per new key, and return all readings."""
    await_queries(
        ingest_files(
            lake,
            folder,
            "json",
            READINGS_TABLE,
            type_hints=BASE_FIELD_TYPES,
            batch_limit=batch_limit,
        )
    )
    stored = JsonTable(lake, READINGS_TABLE, KNOWN_FIELD_TYPES).read()
    readings = cast_to_schema(
        stored, to_schema_ddl({"source_file": "string", **KNOWN_FIELD_TYPES})
    )
    return readings.withColumnRenamed("time", "reading_time")


def get_ingested_files(lake: Lake) -> DataFrame:
    """Return the reading count, malformed line count and first ingestion time per file name from the ingestion log."""
    by_file = JsonTable(lake, READINGS_TABLE).ledger().groupBy("source_file")
    return by_file.agg(
        F.sum("records").alias("readings"),
        F.sum("broken_records").alias("broken_lines"),
        F.min("ingested_at").alias("ingested_at"),
    )


def update_recording_counts(lake: Lake, folder: str) -> DataFrame:
    """Ingest new files, then overwrite the table of reading counts per device."""
    counts = (
        ingest_readings(lake, folder)
        .groupBy("device_id")
        .agg(row_count("total_recordings"))
    )
    return lake.versioned("device_recording_counts").replace(counts).read()


def update_mean_heartrates(
    lake: Lake, folder: str, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataFrame:
    """Update each device's running mean heart rate from new files.

    The streaming state holds only a sum and a count per device, so no file is read twice.
    """
    table_name = "device_mean_heartrates"
    lines = stream_lines(lake.spark, folder, batch_limit)
    parsed = parse_strictly(
        lines,
        F.col("value"),
        as_schema("device_id bigint, heartrate double"),
        "reading",
    )
    readings = parsed.filter(F.isnotnull("reading")).select("reading.*")
    means = readings.groupBy("device_id").agg(F.avg("heartrate").alias("avg_heartrate"))
    await_queries(
        write_aggregate_stream(
            means, lake.versioned(table_name), lake.progress(table_name)
        )
    )
    return lake.versioned(table_name).read()
