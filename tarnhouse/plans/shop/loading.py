"""Load raw messages into a table by full refresh, append, insert-only merge, incremental file load or streaming."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.functions.times import timestamp_literal
from tarnhouse.plans.shop.events import PARTITION_OFFSET_COLUMNS, read_messages
from tarnhouse.sources.datasets import query_files, stream_dataset
from tarnhouse.streaming.ingest import copy_new_files
from tarnhouse.streaming.runs import await_queries
from tarnhouse.streaming.sinks import drain_to_table
from tarnhouse.tables import Lake, VersionedTable
from tarnhouse.tables.changes import insert_unmatched

MESSAGE_COLUMNS = "msg_key binary, msg_value binary, msg_partition int, msg_offset bigint, msg_timestamp timestamp"

CUTOFF_TIMESTAMP = datetime(2023, 9, 15, tzinfo=UTC)


def sent_before(moment: datetime) -> Column:
    return F.col("msg_timestamp") < timestamp_literal(moment)


def message_table(lake: Lake) -> VersionedTable:
    return lake.versioned("messages")


def replace_messages(lake: Lake, path: str) -> DataFrame:
    """Create or replace the message table from Parquet files, regardless of their schema."""
    return message_table(lake).replace(query_files(lake.spark, path)).read()


def overwrite_messages(lake: Lake, path: str) -> DataFrame:
    """Overwrite the rows of the message table, which must exist and match the schema of the files."""
    return message_table(lake).overwrite(query_files(lake.spark, path)).read()


def append_messages(lake: Lake, messages: DataFrame) -> DataFrame:
    """Append messages to the table, creating it if needed. Messages are not deduplicated."""
    return message_table(lake).create_if_absent(messages.schema).append(messages).read()


def count_copies_by_offset(messages: DataFrame) -> DataFrame:
    """Return the number of stored copies and their total value bytes for each partition and offset."""
    return messages.groupBy(*PARTITION_OFFSET_COLUMNS).agg(
        row_count("copies"), _sum_value_bytes()
    )


def load_new_files(lake: Lake, source_dir: str) -> DataFrame:
    """Incrementally load new Parquet files from `source_dir`, tagging each row with the run number."""
    table_name = "loaded_messages"
    lake.declare(table_name, f"{MESSAGE_COLUMNS}, load_run int")
    run_number = lake.journal(table_name).add({"folder": source_dir}) + 1
    await_queries(
        copy_new_files(
            lake, source_dir, table_name, stamps={"load_run": F.lit(run_number)}
        )
    )
    return lake.table(table_name)


def ingest_topic(lake: Lake, messages: DataFrame) -> DataFrame:
    """Append a message stream unchanged to a registered table and return statistics for each topic partition."""
    by_partition = drain_to_table(messages, lake, "landed_messages").groupBy(
        "msg_partition"
    )
    return by_partition.agg(
        row_count("messages"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        _sum_value_bytes(),
    )


def messages_insert_only_merge(
    spark: SparkSession, data_dir: str, moment: datetime = CUTOFF_TIMESTAMP
) -> DataFrame:
    """Load messages sent before `moment`, then run an insert-only merge of all messages on `msg_key`."""
    messages = read_messages(spark, data_dir)
    table = message_table(Lake.scratch(spark)).replace(
        messages.filter(sent_before(moment))
    )
    insert_unmatched(table, messages, ["msg_key"])
    return table.read()


def messages_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table and return message, offset and byte statistics for each partition."""
    return ingest_topic(
        Lake.scratch(spark), stream_dataset(spark, data_dir, "shop_messages")
    )


def _sum_value_bytes() -> Column:
    return F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes")
