"""Parse raw messages into typed events. A valid event's message value is a single well-formed UTF-8 JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.intermediates import checkpoint_to_storage
from tarnhouse.operators.json_discovery import discover_fields, infer_merged_schema
from tarnhouse.operators.profiling import null_counts
from tarnhouse.operators.schemas import as_schema, to_schema_ddl
from tarnhouse.sources.datasets import read_dataset
from tarnhouse.sources.json_text import extract_strings, parse_strictly
from tarnhouse.tables import Lake

BASKET_LINE_SCHEMA = "struct<item_id:string,item_name:string,item_revenue_in_usd:double,price_in_usd:double,quantity:bigint>"

EVENT_FIELDS = {
    "device": "string",
    "event_name": "string",
    "event_previous_timestamp": "bigint",
    "event_timestamp": "bigint",
    "geo": "struct<city:string,state:string>",
    "items": f"array<{BASKET_LINE_SCHEMA}>",
    "traffic_source": "string",
    "user_first_touch_timestamp": "bigint",
    "user_id": "string",
}

PARTITION_OFFSET_COLUMNS = ("msg_partition", "msg_offset")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "shop_messages")


def with_event(messages: DataFrame, *fields: str) -> DataFrame:
    """Add an `event` struct column, which is null if the message is not a valid event.

    Pass `fields` to parse only those fields. By default, all fields are parsed.
    """
    schema = as_schema(
        to_schema_ddl({name: EVENT_FIELDS[name] for name in fields or EVENT_FIELDS})
    )
    return parse_strictly(messages, _json_text(), schema, "event")


def parse_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Return one row per valid event with its partition, offset and `fields`."""
    return (
        with_event(messages, *fields)
        .filter(F.isnotnull("event"))
        .select(*PARTITION_OFFSET_COLUMNS, "event.*")
    )


def may_contain_text(text: str) -> Column:
    """Prefilter on raw bytes to avoid parsing most messages. False only if no JSON string contains `text`."""
    payload = F.col("msg_value").cast("string")
    return payload.contains(text) | payload.contains("\\")


def may_have_basket() -> Column:
    """Prefilter for messages with a basket. False only if the message has no non-empty array."""
    return F.replace(F.col("msg_value").cast("string"), F.lit("[]")).contains("[")


def infer_event_schema(lake: Lake, messages: DataFrame) -> DataFrame:
    """Return field counts across all events and save the merged schema for `load_inferred_event_schema`."""
    fields = checkpoint_to_storage(discover_fields(messages, _json_text()))
    lake.journal("event_schema").add({"event": infer_merged_schema(fields)})
    return fields.drop("exact_path")


def load_inferred_event_schema(lake: Lake) -> StructType:
    """Load the latest schema saved by `infer_event_schema`."""
    return as_schema(lake.journal("event_schema").latest()["event"])


def infer_schema_from_example(messages: DataFrame) -> StructType:
    """Infer the schema from the first event with a basket. Faster than full inference, but may miss rare fields."""
    baskets = with_event(messages.filter(may_have_basket()), "items").filter(
        F.array_size("event.items") > 0
    )
    sample_json = baskets.select(
        F.min_by(_json_text(), F.struct(*PARTITION_OFFSET_COLUMNS))
    ).first()[0]
    if sample_json is None:
        return as_schema(to_schema_ddl(EVENT_FIELDS))
    return as_schema(
        messages.sparkSession.range(1).select(F.schema_of_json(sample_json)).first()[0]
    )


def messages_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message key and extract the device, event name and city by JSON path, without a full schema."""
    paths = {"device": "device", "event_name": "event_name", "city": "geo.city"}
    key = F.make_valid_utf8(F.col("msg_key").cast("string")).alias("message_key")
    messages = read_messages(spark, data_dir)
    return extract_strings(messages, _json_text(), paths).select(
        *PARTITION_OFFSET_COLUMNS, key, *paths
    )


def messages_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count for each field path and JSON type found in the events."""
    return infer_event_schema(Lake.scratch(spark), read_messages(spark, data_dir))


def messages_example_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and types inferred from one sample event, with their null counts across all messages."""
    messages = read_messages(spark, data_dir)
    events = parse_strictly(
        messages, _json_text(), infer_schema_from_example(messages), "event"
    )
    return null_counts(events.select("event.*"))


def messages_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into typed event columns, which are all null if the message is not a valid event."""
    return with_event(read_messages(spark, data_dir)).select(
        *PARTITION_OFFSET_COLUMNS,
        "event.device",
        "event.event_name",
        "event.event_previous_timestamp",
        "event.event_timestamp",
        "event.geo.*",
        F.col("event.items").alias("basket"),
        "event.traffic_source",
        "event.user_first_touch_timestamp",
        "event.user_id",
    )


def _json_text() -> Column:
    return F.try_validate_utf8(F.col("msg_value").cast("string"))
