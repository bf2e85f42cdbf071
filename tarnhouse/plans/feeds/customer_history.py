"""Batch jobs over the full, unvalidated customer change history: backfill, merge, point-in-time query and rollback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.feeds.definitions import CUSTOMER_CHANGES, CUSTOMERS
from tarnhouse.tables import KeyedTable, Lake, VersionedTable
from tarnhouse.tables.changes import MergeClauses

# 2023-09-15 00:00 UTC in epoch seconds.
CUTOFF_EPOCH_SECONDS = 1694736000


def backfill_customer_snapshot(lake: Lake, changes: DataFrame) -> DataFrame:
    """Overwrite the snapshot with each customer's latest change and change count, keeping deletes as tombstones."""
    return (
        lake.versioned("customer_states")
        .replace(CUSTOMER_CHANGES.states(changes))
        .read()
    )


def write_customers(lake: Lake, changes: DataFrame) -> KeyedTable:
    """Overwrite the customer table that `merge_changes` maintains with the result of applying `changes`."""
    customers = CUSTOMER_CHANGES.present(CUSTOMER_CHANGES.states(changes))
    table = KeyedTable(lake, "customers", CUSTOMER_CHANGES.keys)
    return table.replace(customers.withColumn("last_action", F.lit("kept")))


def merge_changes(target_table: KeyedTable, changes: DataFrame) -> None:
    """Apply each customer's latest change in a single merge. A change with a null email never updates a row."""
    clauses = MergeClauses(
        delete_when=F.col("source.is_deleted"),
        update_when=F.col("source.email").isNotNull(),
        insert_when=~F.col("source.is_deleted"),
        update_values={"last_action": F.lit("updated")},
        insert_values={"last_action": F.lit("inserted")},
    )
    target_table.merge(CUSTOMER_CHANGES.states(changes), clauses)


def roll_back(history: VersionedTable, moment: int) -> DataFrame:
    """Append compensating changes to `history` that restore the customers as of `moment`, and return them as actions.

    They are timestamped one second after the latest change, so they supersede it without deleting any history.
    """
    changes = history.read()
    actions = CUSTOMER_CHANGES.rollback(changes, moment)
    latest_timestamp = changes.select(F.max("change_timestamp")).scalar()
    operation = F.when(F.col("action") == "insert", "NEW").otherwise(F.upper("action"))
    metadata_columns = {
        "operation": operation,
        "change_timestamp": latest_timestamp + 1,
        "source_file": F.lit(f"rollback-{history.version().version + 1}"),
        "record_no": F.col("customer_id"),
    }
    history.append(actions.withColumns(metadata_columns).drop("action"))
    appended = history.new_rows(history.version().version)
    action = F.when(F.col("operation") == "NEW", "insert").otherwise(
        F.lower("operation")
    )
    return appended.withColumn("action", action).select(actions.columns)


def customers_cdc_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the CDC state of every customer from the full feed in one batch."""
    return backfill_customer_snapshot(
        Lake.scratch(spark), CUSTOMERS.read(spark, data_dir)
    ).drop("source_file", "record_no")


def customers_merge_upsert(
    spark: SparkSession, data_dir: str, moment: int = CUTOFF_EPOCH_SECONDS
) -> DataFrame:
    """Build the customer table from changes before `moment`, merge in the rest, and record each row's merge action."""
    changes = CUSTOMERS.read(spark, data_dir)
    before_cutoff = F.col("change_timestamp") < moment
    target_table = write_customers(Lake.scratch(spark), changes.filter(before_cutoff))
    merge_changes(target_table, changes.filter(~before_cutoff))
    return target_table.read()


def customers_as_of(
    spark: SparkSession, data_dir: str, moment: int = CUTOFF_EPOCH_SECONDS
) -> DataFrame:
    """Return the customer snapshot as of `moment`, given in epoch seconds."""
    return CUSTOMER_CHANGES.as_of(CUSTOMERS.read(spark, data_dir), moment)


def customers_restore_changes(
    spark: SparkSession, data_dir: str, moment: int = CUTOFF_EPOCH_SECONDS
) -> DataFrame:
    """Roll a copy of the customer history back to `moment` and return the appended inserts, updates and deletes."""
    return roll_back(
        Lake.scratch(spark)
        .versioned("customer_history")
        .replace(CUSTOMERS.read(spark, data_dir)),
        moment,
    )
