"""Parquet sources. A data directory contains one `<name>.parquet` file or directory per dataset."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tarnhouse.functions.columns import quoted
from tarnhouse.sources.locations import Location

# Maximum input per micro-batch: a file count, a size such as "12m", or None for no limit.
BatchLimit = int | str | None
BYTES_PER_BATCH = "32g"

_BYTES_PER_UNIT = {"b": 1, "k": 1024, "m": 1024**2, "g": 1024**3}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def file_stream_reader(
    spark: SparkSession, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a streaming file reader limited by `batch_limit`. A file is never split across micro-batches."""
    # Raise maxFileAge: by default the file source skips files over a week older than the newest it has seen.
    # Disable the cache of pending files, so that reaching its end cannot produce an undersized batch.
    reader = spark.readStream.options(maxFileAge="36500d", maxCachedFiles=0)
    if isinstance(batch_limit, str):
        return reader.option(
            "maxBytesPerTrigger",
            int(batch_limit[:-1]) * _BYTES_PER_UNIT[batch_limit[-1]],
        )
    return (
        reader
        if batch_limit is None
        else reader.option("maxFilesPerTrigger", batch_limit)
    )


def stream_files(
    spark: SparkSession, folder: str, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the `path`, `source_file` and `file_bytes` of new files under `folder`, for batch handlers to read."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = file_stream_reader(spark, batch_limit).load(
        folder, "binaryFile", schema, recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path").alias("path")
    return files.select(
        path, file_name().alias("source_file"), F.col("length").alias("file_bytes")
    )


def collect_paths(files: DataFrame) -> list[str]:
    """Collect the file paths in one `stream_files` micro-batch, decoded and glob-escaped for Spark's readers."""
    return [reader_path(url) for (url,) in files.select("path").collect()]


def reader_path(url: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(url))


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_limit: BatchLimit = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a dataset as a stream: existing files first, then files added to its directory."""
    path = dataset_path(data_dir, name)
    reader = file_stream_reader(spark, batch_limit).schema(
        spark.read.parquet(path).schema
    )
    # The file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(
        path
        if Location(spark, path).is_folder()
        else dataset_path(data_dir, f"{{{name}}}")
    )


def query_files(spark: SparkSession, path: str) -> DataFrame:
    """Query Parquet files by path in SQL, without registering a table."""
    return spark.sql(f"SELECT * FROM parquet.{quoted(path)}")


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under `paths` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files.select(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def file_name() -> Column:
    """Return the URL-decoded base name of each row's source file."""
    name = F.col("_metadata.file_name")
    return F.when(
        name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    ).otherwise(name)


def row_position() -> Column:
    """Return each row's index within its Parquet file, offset by a hash of the file path.

    This distinguishes duplicate rows and, unlike a random number, is deterministic across task retries.
    """
    return F.hash("_metadata.file_path").cast("bigint") + F.col("_metadata.row_index")
