"""Basket reports based on the `items` array of shop events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import is_true
from tarnhouse.plans.shop.events import (
    PARTITION_OFFSET_COLUMNS,
    may_have_basket,
    may_contain_text,
    parse_events,
    read_messages,
)

# Item ID substrings that identify the product grade, and the exchange rate for the ILS report.
STANDARD_GRADE = "STAN"
PREMIUM_GRADE = "PREM"
USD_TO_ILS_RATE = 3.4


def parse_basket_events(
    messages: DataFrame, *fields: str, min_lines: int = 1
) -> DataFrame:
    """Parse `items` and `fields` for events with at least `min_lines` basket lines. `min_lines` must be positive."""
    return parse_events(messages.filter(may_have_basket()), *fields, "items").filter(
        F.array_size("items") >= min_lines
    )


def explode_basket_lines(messages: DataFrame, min_lines: int = 1) -> DataFrame:
    """Explode baskets with at least `min_lines` lines, keeping the device, event name and location on each row."""
    events = parse_basket_events(
        messages, "device", "event_name", "geo", min_lines=min_lines
    )
    return events.withColumn("line", F.explode("items")).select(
        "device", "event_name", "geo.*", "line.*"
    )


def city_basket_revenues(
    spark: SparkSession, data_dir: str, city: str = "Fargo"
) -> DataFrame:
    """Return the line revenues for each event from `city`, in basket order."""
    messages = read_messages(spark, data_dir).filter(may_contain_text(city))
    events = parse_events(messages, "device", "event_name", "geo", "items")
    city_events = events.filter((F.col("geo.city") == city) & F.isnotnull("items"))
    revenues = F.col("items.item_revenue_in_usd").alias("revenues")
    return city_events.select(
        *PARTITION_OFFSET_COLUMNS, "device", "event_name", "geo.state", revenues
    )


def largest_basket_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of basket lines for each device type."""
    events = parse_events(read_messages(spark, data_dir), "device", "items")
    return events.groupBy("device").agg(F.max(F.array_size("items")).alias("item_size"))


def multi_item_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines from baskets with more than one line."""
    return explode_basket_lines(read_messages(spark, data_dir), min_lines=2)


def user_cart_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct event names and basket item IDs for each user into sorted arrays.

    Baskets are exploded and partially aggregated into sets within each task, so memory per user scales with the
    number of distinct names and items rather than the number of messages.
    """
    events = parse_events(
        read_messages(spark, data_dir), "user_id", "event_name", "items"
    )
    lines = events.select(
        "user_id",
        "event_name",
        F.posexplode_outer("items.item_id").alias("line", "item_id"),
    )
    users = lines.groupBy("user_id").agg(
        F.sort_array(F.collect_set("event_name")).alias("event_collection"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.bool_or(F.isnotnull("line") & F.isnull("item_id")).alias("has_unknown_item"),
    )
    cart = F.when(
        F.col("has_unknown_item"), F.concat(F.array(F.lit(None)), "items")
    ).otherwise(F.col("items"))
    return users.select("user_id", "event_collection", cart.alias("cart_collection"))


def event_name_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with a sorted array of distinct event names. Names are deduplicated before the shuffle."""
    events = parse_events(read_messages(spark, data_dir), "event_name")
    return events.agg(F.sort_array(F.collect_set("event_name")).alias("event_names"))


def distinct_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct basket lines in the topic."""
    events = parse_basket_events(read_messages(spark, data_dir))
    return events.select(F.explode("items").alias("line")).select("line.*").distinct()


def standard_items_converted(
    spark: SparkSession, data_dir: str, rate: float = USD_TO_ILS_RATE
) -> DataFrame:
    """Return each basket's standard-grade lines and their revenues in ILS, dropping baskets that have none."""
    events = parse_basket_events(
        read_messages(spark, data_dir).filter(may_contain_text(STANDARD_GRADE)),
        "user_id",
        "event_name",
    )
    standard_items = F.filter(
        "items", lambda line: line["item_id"].contains(STANDARD_GRADE)
    ).alias("standard_items")
    baskets = events.select("user_id", "event_name", standard_items).filter(
        F.array_size("standard_items") > 0
    )
    revenues_ils = F.transform(
        "standard_items", lambda line: line["item_revenue_in_usd"] * rate
    )
    return baskets.withColumn("nis_price", revenues_ils)


def baskets_with_premium_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each non-empty basket contains a premium item."""
    baskets = parse_basket_events(read_messages(spark, data_dir), "user_id")
    has_premium = F.exists(
        "items", lambda line: line["item_id"].contains(PREMIUM_GRADE)
    )
    return baskets.select(
        *PARTITION_OFFSET_COLUMNS, "user_id", is_true(has_premium).alias("has_premium")
    )
