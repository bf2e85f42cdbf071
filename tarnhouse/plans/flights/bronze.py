"""Bronze layer: ingest raw CSV files and exports into tables without dropping any rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.operators.profiling import null_counts
from tarnhouse.operators.quality import expect_count
from tarnhouse.plans.flights.columns import CSV_COLUMNS
from tarnhouse.session import run_concurrently
from tarnhouse.sources.csv_files import (
    DIALECT,
    count_data_lines,
    read_with_schema,
    read_with_inferred_schema,
)
from tarnhouse.sources.datasets import file_name, collect_paths, stream_files
from tarnhouse.streaming.runs import await_queries, for_each_batch
from tarnhouse.tables import Lake
from tarnhouse.tables.lake import Batch

FLIGHTS_BRONZE = "flights_bronze"
STREAMED_FLIGHTS = "flights_streamed"
STREAMED_FILES = "flights_streamed_files"

BACKLOG_BATCH_BYTES = 12 * 1024 * 1024


def load_flight_files(lake: Lake, csv_dir: str) -> int:
    """Overwrite the bronze flight table from the CSV files and return its validated row count.

    Malformed numbers become null and their rows are kept, so the row count must match the number of CSV data lines.
    """
    load = partial(
        lake.save, read_with_schema(lake.spark, csv_dir, CSV_COLUMNS), FLIGHTS_BRONZE
    )
    bronze, line_count = run_concurrently(
        lake.spark, [load, partial(count_data_lines, lake.spark, csv_dir)]
    )
    return expect_count(bronze, line_count, FLIGHTS_BRONZE)


def ingest_backlog(
    lake: Lake, csv_dir: str, max_batch_bytes: int = BACKLOG_BATCH_BYTES
) -> DataFrame:
    """Append pending CSV files to a table in micro-batches of up to `max_batch_bytes` (or one larger file), then stop.

    Returns one row per file ingested so far, with its size, flight count and 1-based `batch_no`.
    """

    def process_batch(files: DataFrame, batch: Batch) -> None:
        if paths := collect_paths(files):
            batch_no = F.lit(batch.number + 1)
            flights = read_with_schema(lake.spark, paths, CSV_COLUMNS)
            flights = flights.withColumns(
                {"source_file": file_name(), "batch_no": batch_no}
            )
            written = lake.append_batch(flights, STREAMED_FLIGHTS, batch)
            counts = written.groupBy("source_file").agg(row_count("flights"))
            sizes = files.groupBy("source_file").agg(
                F.sum("file_bytes").alias("file_bytes")
            )
            stats = (
                sizes.join(counts, "source_file", "left")
                .fillna(0, ["flights"])
                .withColumn("batch_no", batch_no)
            )
            lake.append_batch(stats, STREAMED_FILES, batch)

    lake.declare(
        STREAMED_FILES,
        "source_file string, file_bytes bigint, flights bigint, batch_no int",
    )
    pending_files = stream_files(lake.spark, csv_dir, f"{max_batch_bytes}b")
    await_queries(
        for_each_batch(pending_files, process_batch, lake.progress(STREAMED_FLIGHTS))
    )
    return lake.table(STREAMED_FILES)


def count_raw_labels(lake: Lake, csv_dir: str) -> DataFrame:
    """Count flights per raw delay label value, using an all-string external table over the CSV files."""
    flights = lake.register("flights_text", csv_dir, "csv", options=DIALECT)
    return flights.groupBy("depdel15").agg(row_count("flights"))


def source_name(csv_path: str) -> str:
    """The name that an export goes by: `exports/Airport Codes.csv` gives `airport_codes`."""
    stem = csv_path.rstrip("/").rpartition("/")[2].lower().removesuffix(".csv")
    return re.sub(r"[^a-z0-9]+", "_", stem).strip("_")


def load_export(lake: Lake, csv_path: str, multiline: bool = False) -> DataFrame:
    """Overwrite the table `<source name>_bronze` with a CSV export, inferring the schema from all rows.

    Set `multiline` if fields may contain line breaks; each file is then read by a single task.
    """
    return lake.save(
        read_with_inferred_schema(lake.spark, csv_path, multiline),
        f"{source_name(csv_path)}_bronze",
    )


def load_exports(
    lake: Lake, csv_paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Load CSV exports into bronze tables and report each column's inferred type, row count and null count."""
    tables = run_concurrently(
        lake.spark, [partial(load_export, lake, path, multiline) for path in csv_paths]
    )
    reports = [
        null_counts(table).select(F.lit(source_name(path)).alias("table_name"), "*")
        for path, table in zip(csv_paths, tables)
    ]
    return reduce(DataFrame.unionByName, reports).withColumnRenamed(
        "data_type", "inferred_type"
    )
