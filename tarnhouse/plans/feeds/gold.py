"""Gold feed tables and the end-to-end pipeline update that refreshes all tables from the raw feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.functions.times import utc_date
from tarnhouse.intermediates import staged
from tarnhouse.operators.joins import salted_join
from tarnhouse.plans.feeds.bronze import load_dataset
from tarnhouse.plans.feeds.definitions import (
    CUSTOMERS,
    FEEDS,
    ORDERS,
    STATUSES,
    STATUS_TIMESTAMP_THRESHOLD,
    Feed,
)
from tarnhouse.plans.feeds.run_log import LoggedUpdate
from tarnhouse.plans.feeds.silver import (
    CUSTOMERS_CLEAN,
    CUSTOMERS_SILVER,
    ORDERS_SILVER,
    STATUS_SILVER,
    read_current_customers,
    update_customers,
    update_orders,
    update_statuses,
)
from tarnhouse.session import run_concurrently
from tarnhouse.tables import Lake

SUBSCRIBED_VIEW = "subscribed_order_emails"
FEED_TABLES = (
    *(feed.bronze_table for feed in FEEDS),
    *(CUSTOMERS_CLEAN, CUSTOMERS_SILVER, ORDERS_SILVER, STATUS_SILVER),
    *("customer_counts_by_state", "orders_by_date", "email_updates", SUBSCRIBED_VIEW),
)

# To avoid skew, the join key is salted for customers with more orders than this.
# The broadcast list of skewed customers stays small: at most one row per this many orders.
ORDERS_PER_LANE = 1_000_000

_SUBSCRIBED_ORDERS = """
WITH subscribed AS (
    SELECT customer_id, order_id FROM {{orders_silver}} WHERE notifications = 'Y'
), busy AS (
    SELECT customer_id, ceil(count(*) / {per_lane}) AS lanes FROM subscribed GROUP BY customer_id HAVING lanes > 1
), dealt AS (
    SELECT /*+ BROADCAST(busy) */ customer_id, order_id, pmod(hash(order_id), coalesce(lanes, 1)) AS lane
    FROM subscribed LEFT JOIN busy USING (customer_id)
), copied AS (
    SELECT /*+ BROADCAST(busy) */ customer_id, email, explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane
    FROM {{customers_silver}} LEFT JOIN busy USING (customer_id)
)
SELECT customer_id, order_id, email FROM dealt JOIN copied USING (customer_id, lane)
"""


def refresh_customer_counts(lake: Lake) -> DataFrame:
    """Overwrite the table of customer counts per state, adding the refresh timestamp."""
    counts = (
        read_current_customers(lake).groupBy("state").agg(row_count("customer_count"))
    )
    timestamped_counts = counts.withColumn("updated_at", F.current_timestamp())
    return lake.versioned("customer_counts_by_state").replace(timestamped_counts).read()


def refresh_daily_orders(lake: Lake) -> DataFrame:
    """Overwrite the table of order counts per UTC date."""
    by_date = lake.table(ORDERS_SILVER).groupBy(
        utc_date("order_timestamp").alias("order_date")
    )
    return (
        lake.versioned("orders_by_date")
        .replace(by_date.agg(row_count("total_daily_orders")))
        .read()
    )


def create_subscribed_orders_view(lake: Lake) -> DataFrame:
    """Create a view of silver orders with notifications enabled, joined to the customer's current email address."""
    lake.view(SUBSCRIBED_VIEW, _SUBSCRIBED_ORDERS.format(per_lane=ORDERS_PER_LANE))
    return lake.table(SUBSCRIBED_VIEW)


def refresh_email_updates(lake: Lake) -> DataFrame:
    """Overwrite the table of status notifications to send to subscribed customers."""
    statuses = lake.table(STATUS_SILVER)
    with staged(
        create_subscribed_orders_view(lake).select("order_id", "email")
    ) as subscribed:
        return (
            lake.versioned("email_updates")
            .replace(salted_join(statuses, subscribed, ["order_id"]))
            .read()
        )


def run_feed_update(
    lake: Lake,
    load_bronze: Callable[[Feed], DataFrame],
    status_threshold: int = STATUS_TIMESTAMP_THRESHOLD,
) -> DataFrame:
    """Refresh all feed tables and return the email updates. Safe to interrupt and rerun at any point.

    `load_bronze` appends a feed's new input to its bronze table, using `load_json_files` or `load_dataset`. The three
    feeds run concurrently until the final step joins them. The outcome of each flow is written to the update log.
    """
    update = LoggedUpdate(lake)

    @update.flow("customers")
    def run_customers_flow() -> None:
        update_customers(lake, load_bronze(CUSTOMERS))
        refresh_customer_counts(lake)

    @update.flow("orders")
    def run_orders_flow() -> None:
        update_orders(lake, load_bronze(ORDERS))
        refresh_daily_orders(lake)

    @update.flow("statuses")
    def run_statuses_flow() -> None:
        update_statuses(lake, load_bronze(STATUSES), status_threshold)

    with update:
        run_concurrently(
            lake.spark, [run_customers_flow, run_orders_flow, run_statuses_flow]
        )
        with update.flow("email_updates"):
            return refresh_email_updates(lake)


def get_table_counts(lake: Lake) -> DataFrame:
    """Query each feed table by its SQL name for its row count and distinct email count (null if no email column)."""

    def get_counts(name: str) -> DataFrame:
        table = lake.qualified(name)
        email_expr = (
            "count(DISTINCT email)"
            if "email" in lake.spark.table(table).columns
            else "bigint(NULL)"
        )
        return lake.spark.sql(
            f"SELECT '{name}' AS table_name, count(*) AS table_rows, {email_expr} AS emails FROM {table}"
        )

    return reduce(DataFrame.union, map(get_counts, FEED_TABLES))


def customer_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the silver customer table and return the number of active customers per state."""
    lake = Lake.scratch(spark)
    update_customers(lake, CUSTOMERS.stream(spark, data_dir))
    return refresh_customer_counts(lake)


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the silver order table and return the number of valid orders per UTC date."""
    lake = Lake.scratch(spark)
    update_orders(lake, ORDERS.stream(spark, data_dir))
    return refresh_daily_orders(lake)


def subscribed_order_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid orders with notifications enabled, along with the recipient's email address."""
    lake = Lake.scratch(spark)
    customers = CUSTOMERS.stream(spark, data_dir)
    orders = ORDERS.stream(spark, data_dir)
    run_concurrently(
        spark,
        [
            partial(update_customers, lake, customers),
            partial(update_orders, lake, orders),
        ],
    )
    return create_subscribed_orders_view(lake)


def email_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the three raw feeds and return the status notifications for subscribed customers."""
    lake = Lake.scratch(spark)
    return run_feed_update(lake, partial(load_dataset, lake, data_dir))
