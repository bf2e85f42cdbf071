"""Parse heart-rate lines with a fixed schema, preserving nonconforming data in separate columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import is_blank
from tarnhouse.plans.devices.readings import BASE_FIELD_TYPES
from tarnhouse.sources.datasets import read_dataset
from tarnhouse.sources.json_text import parse_object, unpack_records


def parse_and_rescue(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a row, rescuing unknown keys and values with mismatched types.

    Malformed lines are preserved in `corrupt_text`. If an object has duplicate keys, the last value is used.
    """
    line_text = F.col("line_text")
    parsed = parse_object(lines.filter(~is_blank(line_text)), line_text, "record")
    parsed = parsed.withColumn("corrupt_text", F.when(F.isnull("record"), line_text))
    return unpack_records(parsed, "record", BASE_FIELD_TYPES, "rescued").select(
        "source_file",
        "line_no",
        "device_id",
        "heartrate",
        F.col("time").alias("reading_time"),
        F.coalesce(F.sort_array(F.map_keys("rescued")), F.array()).alias(
            "rescued_keys"
        ),
        F.when(F.size("rescued") > 0, F.to_json("rescued")).alias("rescued_data"),
        "corrupt_text",
    )


def device_rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all heart-rate lines as typed readings, including rescued data and corrupt records."""
    return parse_and_rescue(read_dataset(spark, data_dir, "device_lines"))
