"""Flight table maintenance: schema enforcement on append, schema evolution, compaction and change data capture."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.schemas import SchemaMismatch
from tarnhouse.plans.flights.columns import read_flights
from tarnhouse.plans.flights.layouts import read_with_data_file
from tarnhouse.session import create_small_df
from tarnhouse.streaming.sinks import drain_to_table
from tarnhouse.tables import Lake, VersionedTable
from tarnhouse.tables.lake import Batch
from tarnhouse.tables.maintenance import DEFAULT_ROWS_PER_FILE, compact

log = logging.getLogger(__name__)

CHANGES_TABLE = "flight_changes"
DELIVERED_TABLE = "flights_delivered"


def append_matching_batches(
    table: VersionedTable, batches: Iterable[DataFrame]
) -> DataFrame:
    """Append batches that match the table schema and report each outcome, with the first mismatch if rejected."""
    report = []
    for attempt, batch in enumerate(batches, start=1):
        try:
            table.append(batch)
            outcome = (True, None, None)
        except SchemaMismatch as exc:
            log.warning("batch %d refused: %s", attempt, exc)
            outcome = (False, *exc.issues[0])
        report.append((attempt, *outcome, table.version().table_rows))
    schema = "attempt int, accepted boolean, column_name string, issue string, table_rows bigint"
    return create_small_df(table.spark, report, schema)


def compact_flights(
    table: VersionedTable, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> DataFrame:
    """Compact the table into fewer, larger files and return each row with its new data file."""
    compact(table, rows_per_file)
    return read_with_data_file(table)


def capture_changes(lake: Lake, table: VersionedTable) -> None:
    """Diff each new table version against the previous one and append inserted or updated rows to the change table.

    The first call captures a full snapshot. Deletes, compaction and clustering produce no change rows.
    """
    journal = lake.journal(CHANGES_TABLE)
    current_version = table.version().version
    for version in range(
        journal.latest()["version"] + 1 if len(journal) else current_version,
        current_version + 1,
    ):
        changes = table.new_rows(version) if len(journal) else table.read(version)
        lake.append_batch(
            changes.withColumn("table_version", F.lit(version)),
            CHANGES_TABLE,
            Batch("version", version),
        )
        journal.add({"version": version})


def deliver_changes(lake: Lake, table: VersionedTable) -> DataFrame:
    """Stream flights inserted or updated since the last run to the sink table, and return that table.

    The stream reads the append-only change table, so rewrites of the flight table cannot affect it. Each row carries
    the `table_version` that produced it; rows reinserted by a restore are emitted again.
    """
    capture_changes(lake, table)
    return drain_to_table(lake.stream(CHANGES_TABLE), lake, DELIVERED_TABLE)


def flights_add_column(
    spark: SparkSession, data_dir: str, columns: str = "new_column int"
) -> DataFrame:
    """Add all-null `columns` to a registered flight table and return it. No data files are rewritten."""
    lake = Lake.scratch(spark)
    lake.save(read_flights(spark, data_dir), "flights")
    lake.sql(f"ALTER TABLE {{flights}} ADD COLUMNS ({columns})")
    return lake.table("flights")
