"""Carrier updates and deletes on a versioned flight table, with restore and time travel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.plans.flights.columns import read_flights
from tarnhouse.tables import Lake, VersionedTable
from tarnhouse.tables.changes import delete, update
from tarnhouse.tables.maintenance import copy_table
from tarnhouse.tables.versioned import Version


def write_flights(
    lake: Lake, flights: DataFrame, partition_by: Sequence[str] = ("carrier",)
) -> VersionedTable:
    """Create or replace the versioned flight table. By default, a change to one carrier rewrites only its partition."""
    return lake.versioned("flights").replace(flights, partition_by)


def rename_carrier(table: VersionedTable, old_code: str, new_code: str) -> Version:
    return update(table, F.col("carrier") == old_code, {"carrier": F.lit(new_code)})


def delete_carrier(table: VersionedTable, carrier: str) -> Version:
    return delete(table, F.col("carrier") == carrier)


def restore_before_version(
    table: VersionedTable, bad_commit: Version
) -> VersionedTable:
    """Restore the table to the version before `bad_commit`. The reverted commit remains in the history."""
    return table.restore(bad_commit.version - 1)


def compare_carriers(source: DataFrame, clone: DataFrame) -> DataFrame:
    """Compare flight counts per carrier between a table and its clone."""
    combined = source.select("carrier", F.lit(True).alias("in_source")).union(
        clone.select("carrier", F.lit(False))
    )
    return combined.groupBy("carrier").agg(
        F.count_if("in_source").alias("source_flights"),
        F.count_if(~F.col("in_source")).alias("copy_flights"),
    )


def flights_update_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename carriers WN and US in two separate updates and return the flight table."""
    table = write_flights(Lake.scratch(spark), read_flights(spark, data_dir))
    rename_carrier(table, "WN", "WN_up")
    rename_carrier(table, "US", "US_up")
    return table.read()


def flights_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and total delay per table version and carrier, across a rename, delete and restore."""
    grouped = (
        _rename_delete_and_restore(spark, data_dir)
        .read_all_versions()
        .groupBy("table_version", "carrier")
    )
    return grouped.agg(row_count("flights"), F.sum("depdelay").alias("total_depdelay"))


def flights_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation, affected row counts and commit time of each version of the `flights_time_travel` table."""
    return _rename_delete_and_restore(spark, data_dir).history()


def flights_clone_and_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the flight table, delete carrier MQ from the clone only, and compare flight counts per carrier."""
    lake = Lake.scratch(spark)
    source = write_flights(lake, read_flights(spark, data_dir))
    clone = copy_table(source, lake.versioned("flights_copy"))
    delete_carrier(clone, "MQ")
    return compare_carriers(source.read(), clone.read())


def _rename_delete_and_restore(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = write_flights(Lake.scratch(spark), read_flights(spark, data_dir))
    rename_carrier(table, "OO", "OO-01")
    return restore_before_version(table, delete_carrier(table, "OO-01"))
