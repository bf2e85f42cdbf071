"""Incremental file ingestion: each file is loaded exactly once, however often the job runs."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.functions.columns import is_blank
from tarnhouse.functions.times import timestamp_literal
from tarnhouse.sources.csv_files import read_by_header
from tarnhouse.sources.datasets import (
    BYTES_PER_BATCH,
    BatchLimit,
    file_name,
    file_stream_reader,
    collect_paths,
    stream_files,
)
from tarnhouse.sources.json_arrays import array_records, stream_pieces
from tarnhouse.sources.json_text import parse_object
from tarnhouse.streaming.runs import for_each_batch
from tarnhouse.tables import Lake
from tarnhouse.tables.json_records import JsonTable
from tarnhouse.tables.lake import Batch

FORMATS = ("csv", "json", "json_array", "parquet")


def copy_new_files(
    lake: Lake,
    folder: str,
    name: str,
    file_format: str = "parquet",
    stamps: Mapping[str, Column] | None = None,
    options: Mapping[str, str] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append files under `folder` that have not been loaded yet to the declared table `name`, using its schema.

    `stamps` defines computed columns that are not in the files. Only files are deduplicated; duplicate rows are kept.
    """
    stamps = dict(stamps or {})
    schema = lake.table(name).drop(*stamps).schema
    stream = file_stream_reader(lake.spark).load(
        folder, file_format, schema, recursiveFileLookup=True, **(options or {})
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        lake.append_batch(batch_df, name, batch)

    return for_each_batch(
        stream.withColumns(stamps), append_batch, lake.progress(name), interval
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the non-blank lines (`value`) of new text files under `folder`, with their `source_file`."""
    lines = file_stream_reader(spark, batch_limit).text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(file_name().alias("source_file"), "value").filter(
        ~is_blank(F.col("value"))
    )


def ingest_files(
    lake: Lake,
    folder: str,
    file_format: str,
    name: str,
    checkpoint_dir: str | None = None,
    type_hints: Mapping[str, str] | None = None,
    batch_limit: BatchLimit = BYTES_PER_BATCH,
    interval: str | None = None,
    multiline: bool = False,
) -> StreamingQuery:
    """Ingest new files into the catalog table `name`, evolving its schema as new columns appear.

    Each row also gets its `source_file` and an `ingested_at` timestamp. The resulting rows and types do not depend on
    how files are grouped into micro-batches and runs. Supported values of `file_format`:

    - `parquet`: columns are matched by name and keep their types.
    - `csv`: columns are matched by each file's header and read as strings. Set `multiline` if fields may span lines.
    - `json` (one object per line) or `json_array` (one array of objects per file): types are inferred from all
      records unless specified in `type_hints`; see `JsonTable`.
    """
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")
    spark = lake.spark
    checkpoint_dir = checkpoint_dir or lake.progress(name)

    if file_format in ("csv", "parquet"):

        def append_files(files: DataFrame, batch: Batch) -> None:
            if paths := collect_paths(files):
                df = (
                    read_by_header(spark, paths, multiline)
                    if file_format == "csv"
                    else _read_parquet(spark, paths)
                )
                lake.append_batch(_with_ingested_at(df), name, batch)

        lake.declare(name, "source_file string, ingested_at timestamp")
        return for_each_batch(
            stream_files(spark, folder, batch_limit),
            append_files,
            checkpoint_dir,
            interval,
        )

    stream_text, parse_records = (
        (stream_lines, _parse_json_lines)
        if file_format == "json"
        else (stream_pieces, array_records)
    )
    table = JsonTable(lake, name, type_hints or {}).create_if_absent()

    def append_records(batch_df: DataFrame, batch: Batch) -> None:
        with parse_records(batch_df) as records:
            table.append(_with_ingested_at(records), batch)

    return for_each_batch(
        stream_text(spark, folder, batch_limit),
        append_records,
        checkpoint_dir,
        interval,
    )


def _read_parquet(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.parquet(*paths, mergeSchema=True).withColumn(
        "source_file", file_name()
    )


def _parse_json_lines(lines: DataFrame) -> AbstractContextManager[DataFrame]:
    """Parse JSON Lines with the same interface as `array_records`, but without `record_no`."""
    return nullcontext(parse_object(lines, F.col("value"), "record").drop("value"))


def _with_ingested_at(df: DataFrame) -> DataFrame:
    return df.withColumn("ingested_at", timestamp_literal(datetime.now(UTC)))
