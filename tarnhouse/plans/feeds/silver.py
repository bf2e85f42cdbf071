"""Silver feed tables: validated records and the current state of each customer.

Each job processes the new records in a stream incrementally, then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.plans.feeds.definitions import (
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ORDERS,
    STATUSES,
    STATUS_TIMESTAMP_THRESHOLD,
    Feed,
    build_status_feed,
)
from tarnhouse.streaming.runs import await_queries
from tarnhouse.streaming.sinks import (
    apply_changes,
    current_table,
    drain_to_table,
    apply_changes_scd2,
    validate_stream,
)
from tarnhouse.tables import Lake

CUSTOMERS_CLEAN = "customers_bronze_clean"
CUSTOMERS_SILVER = "customers_silver"
CUSTOMERS_HISTORY = "customers_history"
ORDERS_SILVER = "orders_silver"
STATUS_SILVER = "status_silver"


def rule_metrics_table(feed: Feed) -> str:
    """Return the name of the feed's metrics table, which holds pass and fail counts per file and validation rule."""
    return f"{feed.name}_rule_metrics"


def read_current_customers(lake: Lake) -> DataFrame:
    """Read the silver customer table, excluding the tombstones of deleted customers."""
    return current_table(CUSTOMER_CHANGES, lake, CUSTOMERS_SILVER).read()


def validate_customers(lake: Lake, changes: DataFrame) -> DataFrame:
    """Append valid CDC records to the clean table. A missing customer ID rejects the entire file."""
    return drain_to_table(
        _validate_records(lake, CUSTOMERS, changes), lake, CUSTOMERS_CLEAN
    )


def update_customers(lake: Lake, changes: DataFrame) -> DataFrame:
    """Validate CDC records and apply them to the silver customer table in timestamp order."""
    validate_customers(lake, changes)
    await_queries(
        apply_changes(
            lake.stream(CUSTOMERS_CLEAN), CUSTOMER_CHANGES, lake, CUSTOMERS_SILVER
        )
    )
    return read_current_customers(lake)


def update_customer_history(lake: Lake, changes: DataFrame) -> DataFrame:
    """Validate CDC records and apply them to the SCD Type 2 history table. A delete only closes a validity interval."""
    validate_customers(lake, changes)
    await_queries(
        apply_changes_scd2(
            lake.stream(CUSTOMERS_CLEAN), CUSTOMER_CHANGES, lake, CUSTOMERS_HISTORY
        )
    )
    return lake.table(CUSTOMERS_HISTORY).select(
        "customer_id", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to"
    )


def update_orders(lake: Lake, orders: DataFrame) -> DataFrame:
    """Convert epoch seconds to timestamps and append the orders to silver. An invalid date rejects the entire file."""
    order_ts = F.timestamp_seconds("order_timestamp").alias("order_timestamp")
    valid_orders = _validate_records(lake, ORDERS, orders).select(
        order_ts, "order_id", "customer_id", "notifications"
    )
    return drain_to_table(valid_orders, lake, ORDERS_SILVER)


def update_statuses(
    lake: Lake, statuses: DataFrame, threshold: int = STATUS_TIMESTAMP_THRESHOLD
) -> DataFrame:
    """Append status events later than `threshold` (epoch seconds) to silver. The rest are counted and dropped."""
    feed = build_status_feed(threshold)
    return drain_to_table(
        _validate_records(lake, feed, statuses).select(*feed.columns),
        lake,
        STATUS_SILVER,
    )


def customers_bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer feed and return the CDC records that pass validation."""
    return validate_customers(Lake.scratch(spark), CUSTOMERS.stream(spark, data_dir))


def customers_silver_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current state after applying the validated stream of inserts, updates and deletes."""
    return update_customers(Lake.scratch(spark), CUSTOMERS.stream(spark, data_dir))


def customers_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer, with validity intervals in epoch seconds."""
    return update_customer_history(
        Lake.scratch(spark), CUSTOMERS.stream(spark, data_dir)
    )


def orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed and return the orders from files with no invalid dates."""
    return update_orders(Lake.scratch(spark), ORDERS.stream(spark, data_dir))


def status_silver(
    spark: SparkSession, data_dir: str, threshold: int = STATUS_TIMESTAMP_THRESHOLD
) -> DataFrame:
    """Stream the status feed and return the events later than `threshold` (epoch seconds)."""
    return update_statuses(
        Lake.scratch(spark), STATUSES.stream(spark, data_dir), threshold
    )


def _validate_records(lake: Lake, feed: Feed, records: DataFrame) -> DataFrame:
    return validate_stream(
        feed.records(records), feed.rules, lake, rule_metrics_table(feed)
    )
