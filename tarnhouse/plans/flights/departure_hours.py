"""Python and pandas UDFs that compute the departure hour, called from both the DataFrame API and SQL.

Follow these patterns for logic that Spark's built-in functions cannot express. The jobs themselves use `hour_of`.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession

from tarnhouse.functions.user_defined import define_batch_function, define_row_function
from tarnhouse.plans.flights.columns import read_flights


def hour_of_time(hhmm: int) -> int:
    return hhmm // 100


def hours_of_times(hhmm: pd.Series) -> pd.Series:
    return hhmm // 100


def departure_hour_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's departure hour with a row-at-a-time Python UDF."""
    hour_udf = define_row_function(spark, "departure_hour", hour_of_time, "int")
    return _apply_udf_via_api_and_sql(
        read_flights(spark, data_dir), hour_udf, "departure_hour"
    )


def departure_hour_batch_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's departure hour with a vectorized pandas UDF."""
    hour_udf = define_batch_function(spark, "departure_hours", hours_of_times, "int")
    return _apply_udf_via_api_and_sql(
        read_flights(spark, data_dir), hour_udf, "departure_hours"
    )


def _apply_udf_via_api_and_sql(
    flights: DataFrame, hour_udf: Callable[..., Column], sql_name: str
) -> DataFrame:
    hours = flights.select(
        "carrier", "crsdeptime", hour_udf("crsdeptime").alias("dep_hour")
    )
    return flights.sparkSession.sql(
        f"SELECT *, {sql_name}(crsdeptime) AS dep_hour_sql FROM {{hours}}", hours=hours
    )
