"""Build the typed bronze and cleaned silver tables from raw weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.numbers import parse_measurement
from tarnhouse.functions.times import hour_of
from tarnhouse.operators.schemas import as_schema, cast_to_schema, to_schema_ddl
from tarnhouse.sources.datasets import read_dataset
from tarnhouse.tables import Lake

WEATHER_BRONZE = "weather_bronze"
WEATHER_SILVER = "weather_silver"

WEATHER_COLUMNS = """
    obs_year int, obs_month int, obs_day int, obs_time int, timezone int,
    skycondition string, visibility string, weathertype string, drybulbfarenheit string, drybulbcelsius float,
    wetbulbfarenheit float, wetbulbcelsius float, dewpointfarenheit float, dewpointcelsius float,
    relativehumidity int, windspeed int, winddirection int, valueforwindcharacter int,
    stationpressure float, pressuretendency int, pressurechange int, sealevelpressure float,
    recordtype string, hourlyprecip string, altimeter float,
    airportcode string, displayairportname string, latitude float, longitude float
"""

# Imputed values for the M (missing) and T (trace) sentinels: an amount too small to measure, and standard pressure.
TRACE_AMOUNT = 0.005
STANDARD_PRESSURE = 29.92

MEASURES = ("windspeed", "sealevelpressure", "hourlyprecip")

# Numeric columns in which stations also report sentinel values.
_COLUMNS_WITH_SENTINELS = (
    "windspeed",
    "winddirection",
    "stationpressure",
    "sealevelpressure",
)


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "airport_weather")


def parse_csv_readings(readings: DataFrame) -> DataFrame:
    """Cast a CSV export to the bronze schema. Columns that may contain sentinels remain untrimmed strings."""
    types = {
        field.name: field.dataType.simpleString()
        for field in as_schema(WEATHER_COLUMNS)
    }
    double_overrides = {
        name: "double" for name, dtype in types.items() if dtype == "float"
    }
    return cast_to_schema(
        readings,
        to_schema_ddl(
            types | double_overrides | dict.fromkeys(_COLUMNS_WITH_SENTINELS, "string")
        ),
    )


def write_typed_weather(lake: Lake, readings: DataFrame) -> DataFrame:
    """Replace the managed table of typed readings, adding audit columns for the ingestion time and user."""
    typed_df = cast_to_schema(readings, WEATHER_COLUMNS)
    bronze_df = typed_df.select(
        F.current_timestamp().alias("ingestion_time"),
        F.current_user().alias("ingested_by"),
        "*",
    )
    return lake.save_managed(bronze_df, "weather_bronze_typed")


def clean_weather(readings: DataFrame) -> DataFrame:
    """Select the airport and observation hour and parse the three measures as numbers. No rows are dropped.

    Null wind speed and precipitation default to zero; null pressure remains null.
    """
    return readings.select(
        "airportcode",
        "obs_month",
        "obs_day",
        hour_of("obs_time").alias("obs_hour"),
        parse_measurement(F.col("windspeed"), {"M": TRACE_AMOUNT}, missing=0).alias(
            "windspeed"
        ),
        parse_measurement(F.col("sealevelpressure"), {"M": STANDARD_PRESSURE}).alias(
            "sealevelpressure"
        ),
        parse_measurement(F.col("hourlyprecip"), {"T": TRACE_AMOUNT}, missing=0).alias(
            "hourlyprecip"
        ),
    )


def store_silver_weather(lake: Lake, readings: DataFrame) -> DataFrame:
    """Replace the silver weather table."""
    return lake.save(clean_weather(readings), WEATHER_SILVER)


def weather_bronze_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed bronze table. Sentinels in numeric columns become null; no rows are dropped."""
    return write_typed_weather(Lake.scratch(spark), read_weather(spark, data_dir))


def weather_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver weather table, ready to join with flights on airport and hour."""
    return store_silver_weather(Lake.scratch(spark), read_weather(spark, data_dir))
