"""Schemas and data quality rules for the customer, order and status feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators.change_capture import ChangeFeed
from tarnhouse.operators.quality import Rule
from tarnhouse.operators.schemas import cast_to_schema, to_schema_ddl
from tarnhouse.sources.datasets import (
    BYTES_PER_BATCH,
    BatchLimit,
    read_dataset,
    stream_dataset,
)

# Pattern for valid email addresses, and exclusive lower bounds (epoch seconds) for order and status timestamps.
EMAIL_PATTERN = r"[a-zA-Z0-9_.-]+@[a-zA-Z0-9_.-]+\.[a-zA-Z]{2,5}"
ORDER_TIMESTAMP_THRESHOLD = 1609459200
STATUS_TIMESTAMP_THRESHOLD = 1691942211

CUSTOMER_ATTRIBUTES = ("customer_name", "email", "address", "city", "state", "zip_code")

_IS_DELETION = "operation = 'DELETE'"
_HAS_ADDRESS = " AND ".join(
    f"{name} IS NOT NULL" for name in ("address", "city", "state", "zip_code")
)


@dataclass(frozen=True)
class Feed:
    """A file-based feed. Each record also includes its `source_file` and its `record_no` within that file."""

    name: str
    dataset: str
    bronze_table: str
    columns: Mapping[str, str]
    time_column: str
    rules: tuple[Rule, ...]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_dataset(spark, data_dir, self.dataset)

    def stream(
        self,
        spark: SparkSession,
        data_dir: str,
        batch_limit: BatchLimit = BYTES_PER_BATCH,
    ) -> DataFrame:
        return stream_dataset(spark, data_dir, self.dataset, batch_limit)

    def records(self, bronze_df: DataFrame) -> DataFrame:
        """Cast bronze rows to the feed's declared schema, plus `source_file` and `record_no`."""
        return cast_to_schema(
            bronze_df,
            to_schema_ddl(
                {**self.columns, "source_file": "string", "record_no": "bigint"}
            ),
        )


CUSTOMERS = Feed(
    name="customers",
    dataset="customer_feed",
    bronze_table="customers_bronze",
    columns={
        "customer_id": "bigint",
        **dict.fromkeys(CUSTOMER_ATTRIBUTES, "string"),
        "operation": "string",
        "change_timestamp": "bigint",
    },
    time_column="change_timestamp",
    rules=(
        Rule("valid_id", "customer_id IS NOT NULL", "fail"),
        Rule("valid_operation", "operation IS NOT NULL", "drop"),
        Rule("valid_name", f"{_IS_DELETION} OR customer_name IS NOT NULL", "warn"),
        Rule("valid_address", f"{_IS_DELETION} OR ({_HAS_ADDRESS})", "warn"),
        Rule(
            "valid_email",
            rf"{_IS_DELETION} OR email RLIKE r'\A{EMAIL_PATTERN}\z'",
            "drop",
        ),
    ),
)

ORDERS = Feed(
    name="orders",
    dataset="order_feed",
    bronze_table="orders_bronze",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_timestamp": "bigint",
        "notifications": "string",
    },
    time_column="order_timestamp",
    rules=(
        Rule("valid_date", f"order_timestamp > {ORDER_TIMESTAMP_THRESHOLD}", "fail"),
    ),
)


def build_status_feed(threshold: int) -> Feed:
    """Build the status feed with a rule that drops records at or before `threshold`, given in epoch seconds."""
    return Feed(
        name="statuses",
        dataset="status_feed",
        bronze_table="status_bronze",
        columns={
            "order_id": "bigint",
            "status_timestamp": "bigint",
            "order_status": "string",
        },
        time_column="status_timestamp",
        rules=(Rule("valid_timestamp", f"status_timestamp > {threshold:d}", "drop"),),
    )


STATUSES = build_status_feed(STATUS_TIMESTAMP_THRESHOLD)
FEEDS = (CUSTOMERS, ORDERS, STATUSES)

# Timestamp ties are broken by arrival order, with the later change taking precedence.
CUSTOMER_CHANGES = ChangeFeed(
    keys=("customer_id",),
    attributes=CUSTOMER_ATTRIBUTES,
    sequence=("change_timestamp", "source_file", "record_no"),
    deletes=_IS_DELETION,
)
