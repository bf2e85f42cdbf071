"""Data quality and cross-feed consistency checks on the raw feeds."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import is_true, row_count
from tarnhouse.operators.joins import compare_sets, matched_rows, unmatched_rows
from tarnhouse.operators.quality import passes_rules, rule_metrics
from tarnhouse.plans.feeds.definitions import CUSTOMERS, FEEDS, ORDERS, STATUSES, Feed
from tarnhouse.session import run_concurrently
from tarnhouse.tables import Lake


def audit_files(feed: Feed, records: DataFrame) -> DataFrame:
    """Report whether each file can be published, which `fail` rules it violates, and its first invalid record."""
    is_invalid = ~passes_rules(feed.rules, "fail")
    violated = [
        F.when(F.bool_or(~is_true(rule.condition)), rule.name)
        for rule in feed.rules
        if rule.action == "fail"
    ]
    return records.groupBy(F.lit(feed.name).alias("feed"), "source_file").agg(
        row_count("records"),
        F.count_if(is_invalid).alias("violations"),
        F.min(F.when(is_invalid, F.col("record_no"))).alias("first_bad_record"),
        (F.count_if(is_invalid) == 0).alias("accepted"),
        F.array_compact(F.array(*violated)).cast("array<string>").alias("broken_rules"),
    )


def publish_accepted_files(lake: Lake, feed: Feed, records: DataFrame) -> DataFrame:
    """Overwrite `<feed>_accepted` with the records from files that pass all `fail` rules.

    The audit results for all files are written to `<feed>_verdicts` first, and are returned.
    """
    audit_results = lake.save(audit_files(feed, records), f"{feed.name}_verdicts")
    accepted = unmatched_rows(
        records, audit_results.filter(~F.col("accepted")), ["source_file"]
    )
    lake.versioned(f"{feed.name}_accepted").replace(accepted)
    return audit_results


def feed_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass and fail each rule of the three feeds, evaluating each rule independently."""
    metrics = [
        rule_metrics(feed.read(spark, data_dir), feed.rules).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, metrics)


def feed_update_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every customer and order file, publish only the accepted ones, and return the audit results."""
    lake = Lake.scratch(spark)
    tasks = [
        partial(publish_accepted_files, lake, feed, feed.read(spark, data_dir))
        for feed in (CUSTOMERS, ORDERS)
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, tasks)).drop(
        "broken_rules"
    )


def changes_of_ordering_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change records of customers who have placed an order."""
    changes = CUSTOMERS.read(spark, data_dir)
    changes = changes.select(
        "customer_id", "operation", "change_timestamp", "source_file", "record_no"
    )
    return matched_rows(changes, ORDERS.read(spark, data_dir), ["customer_id"])


def orders_without_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with no matching status, including those with a null order ID."""
    return unmatched_rows(
        ORDERS.read(spark, data_dir), STATUSES.read(spark, data_dir), ["order_id"]
    )


def customer_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer IDs found in either feed (`union`), in orders only (`minus`) and in both (`intersect`)."""
    order_feed_ids, customer_feed_ids = (
        feed.read(spark, data_dir).select("customer_id") for feed in (ORDERS, CUSTOMERS)
    )
    return compare_sets(order_feed_ids, customer_feed_ids)
