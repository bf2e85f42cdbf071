"""Profile the raw weather readings before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.numbers import is_plain_number
from tarnhouse.operators.profiling import exact_profile, value_counts
from tarnhouse.plans.weather.layers import MEASURES, read_weather


def weather_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw value counts for the three measures. Non-numeric values are the sentinels that need cleaning."""
    counts = value_counts(
        read_weather(spark, data_dir), MEASURES, "measure", "raw_value", "readings"
    )
    return counts.withColumn("is_number", is_plain_number(F.col("raw_value")))


def weather_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact null percentage, distinct count, range, mean and standard deviation of each weather column."""
    return exact_profile(read_weather(spark, data_dir))
