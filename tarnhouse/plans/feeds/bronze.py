"""Bronze feed tables: raw records with their source file and ingestion time."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.plans.feeds.definitions import FEEDS, Feed
from tarnhouse.session import run_concurrently
from tarnhouse.sources.datasets import BYTES_PER_BATCH, BatchLimit
from tarnhouse.streaming.ingest import ingest_files
from tarnhouse.streaming.runs import await_queries
from tarnhouse.streaming.sinks import drain_to_table
from tarnhouse.tables import Lake
from tarnhouse.tables.json_records import JsonTable


def load_json_files(
    lake: Lake, landing: str, feed: Feed, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataFrame:
    """Append the new JSON array files in `<landing>/<feed name>` to the feed's bronze table, with inferred types.

    Returns the bronze records as a stream.
    """
    await_queries(
        ingest_files(
            lake,
            f"{landing}/{feed.name}",
            "json_array",
            feed.bronze_table,
            batch_limit=batch_limit,
        )
    )
    return JsonTable(lake, feed.bronze_table).stream(feed.columns, batch_limit)


def load_dataset(
    lake: Lake, data_dir: str, feed: Feed, batch_limit: BatchLimit = BYTES_PER_BATCH
) -> DataFrame:
    """Append the new Parquet files in the feed's dataset to its bronze table, and return the table as a stream."""
    records = feed.stream(lake.spark, data_dir, batch_limit).withColumn(
        "ingested_at", F.current_timestamp()
    )
    drain_to_table(records, lake, feed.bronze_table)
    return lake.stream(feed.bronze_table, batch_limit)


def ingest_feeds(lake: Lake, landing: str) -> DataFrame:
    """Load new files into the three bronze tables, and return each file's record count and latest timestamp."""

    def ingest_feed(feed: Feed) -> DataFrame:
        load_json_files(lake, landing, feed)
        by_file = feed.records(lake.table(feed.bronze_table)).groupBy(
            F.lit(feed.name).alias("feed"), "source_file"
        )
        return by_file.agg(
            row_count("records"), F.max(feed.time_column).alias("newest_timestamp")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(lake.spark, [partial(ingest_feed, feed) for feed in FEEDS]),
    )


def get_load_history(lake: Lake) -> DataFrame:
    """Return one row per bronze table load with its ingestion time, file count, row count and cumulative row count."""

    def get_loads(table_name: str) -> DataFrame:
        by_batch = lake.table(table_name).groupBy(
            F.lit(table_name).alias("table_name"), "ingested_at"
        )
        return by_batch.agg(
            F.count_distinct("source_file").alias("source_files"),
            row_count("rows_inserted"),
        )

    cum_rows = F.sum("rows_inserted").over(
        Window.partitionBy("table_name").orderBy("ingested_at")
    )
    return reduce(
        DataFrame.union, (get_loads(feed.bronze_table) for feed in FEEDS)
    ).withColumn("table_rows", cum_rows)


def feed_table_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three feeds into their bronze tables and return the load history, derived from the stored records."""
    lake = Lake.scratch(spark)
    run_concurrently(
        spark, [partial(load_dataset, lake, data_dir, feed) for feed in FEEDS]
    )
    return get_load_history(lake)
