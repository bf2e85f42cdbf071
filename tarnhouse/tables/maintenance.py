"""Maintenance operations for versioned tables: compaction, clustering and copying."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.operators.layout import repartition_by_z_order
from tarnhouse.sources.datasets import row_position
from tarnhouse.tables.versioned import (
    CHANGE_TYPE_COLUMN,
    KEPT,
    Version,
    VersionedTable,
    stored_folder,
)

DEFAULT_ROWS_PER_FILE = 1_000_000

log = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    files_before: int
    files_after: int


def compact(
    table: VersionedTable, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> CompactionResult:
    """Compact small files into files of at most `rows_per_file` rows.

    Folders whose files are within the limit and at least half full on average are skipped. The rest are coalesced into
    as few tasks as possible, each writing at most one partially filled file. An unpartitioned table therefore ends up
    with at most twice the minimum number of files, without a shuffle.
    """
    base_version = table.version()
    size_condition = (F.avg("file_rows") >= rows_per_file / 2) & (
        F.max("file_rows") <= rows_per_file
    )
    folder_stats = (
        _get_file_sizes(table)
        .groupBy("folder")
        .agg(F.count("*"), F.sum("file_rows"), size_condition)
        .collect()
    )
    folders_to_compact = {
        folder: num_rows
        for folder, _, num_rows, is_well_sized in folder_stats
        if not is_well_sized
    }
    num_partitions = max(math.ceil(sum(folders_to_compact.values()) / rows_per_file), 1)
    compacted_df = (
        table.scan(folders_to_compact, base_version.schema)
        .coalesce(num_partitions)
        .withColumn(CHANGE_TYPE_COLUMN, F.lit(KEPT))
    )
    table.rewrite(
        base_version, "compact", folders_to_compact, compacted_df, rows_per_file
    )
    result = CompactionResult(
        sum(num_files for _, num_files, _, _ in folder_stats),
        _get_file_sizes(table).count(),
    )
    log.info("compacted %s: %d files before, %d after", table.path, *result)
    return result


def cluster(
    table: VersionedTable,
    columns: Sequence[str],
    min_files: int = 1,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> Version:
    """Z-order the table by `columns` to enable data skipping on them. This replaces any existing partitioning."""
    base_version = replace(table.version(), partition_by=())
    num_files = max(math.ceil(base_version.table_rows / rows_per_file), min_files)
    clustered_df = repartition_by_z_order(
        table.read(), columns, num_files, row_position()
    )
    return table.rewrite(
        base_version,
        "cluster",
        base_version.folders,
        clustered_df.withColumn(CHANGE_TYPE_COLUMN, F.lit(KEPT)),
    )


def copy_table(source: VersionedTable, target: VersionedTable) -> VersionedTable:
    """Replace `target` with a deep clone of the schema, constraints and data of `source`. No files are shared."""
    return target.load(source.read(), source.version(), "copy")


def get_storage_stats(table: VersionedTable) -> DataFrame:
    """Return one row of stats for deciding when to compact: file, byte and row totals, and min/max rows per file."""
    return _get_file_sizes(table).select(
        row_count("data_files"),
        F.zeroifnull(F.sum("file_size")).alias("table_bytes"),
        F.zeroifnull(F.sum("file_rows")).alias("table_rows"),
        F.min("file_rows").alias("smallest_file_rows"),
        F.max("file_rows").alias("largest_file_rows"),
    )


def _get_file_sizes(table: VersionedTable) -> DataFrame:
    grouped_by_file = table.read().groupBy(
        stored_folder().alias("folder"), "_metadata.file_name", "_metadata.file_size"
    )
    return grouped_by_file.agg(row_count("file_rows"))
