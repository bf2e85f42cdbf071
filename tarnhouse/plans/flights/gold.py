"""The main flight job: clean flights into silver, join them to departure weather, and export gold."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.times import hour_of
from tarnhouse.operators.joins import size_aware_join
from tarnhouse.operators.schemas import cast_to_schema
from tarnhouse.plans.flights.bronze import FLIGHTS_BRONZE, load_flight_files
from tarnhouse.plans.flights.columns import read_flights
from tarnhouse.plans.weather.layers import (
    WEATHER_BRONZE,
    WEATHER_SILVER,
    parse_csv_readings,
    read_weather,
    store_silver_weather,
)
from tarnhouse.session import run_concurrently
from tarnhouse.sources.csv_files import read_text_columns
from tarnhouse.sources.datasets import fingerprint_files
from tarnhouse.tables import Lake
from tarnhouse.tables.resumable import ResumableRun

log = logging.getLogger(__name__)

FLIGHTS_SILVER = "flights_silver"
GOLD_EXPORT = "flights_weather_gold"

SILVER_COLUMNS = """
    originairportcode string, originlatitude double, originlongitude double,
    flight_month int, dayofmonth int, crsdeptime bigint, dayofweek int, carrier string,
    destairportcode string, destlatitude double, destlongitude double, depdel15 int
"""
GOLD_COLUMNS = (
    "originairportcode",
    "flight_month",
    "dayofmonth",
    "crsdephour",
    "dayofweek",
    "carrier",
    "destairportcode",
    "depdel15",
    "windspeed",
    "sealevelpressure",
    "hourlyprecip",
)

# Maps each weather join key to the corresponding flight column.
_WEATHER_JOIN_KEYS = {
    "airportcode": "originairportcode",
    "obs_month": "flight_month",
    "obs_day": "dayofmonth",
    "obs_hour": "crsdephour",
}


class SilverCounts(NamedTuple):
    bronze: int
    dropped: int
    silver: int


def clean_flights(bronze: DataFrame) -> DataFrame:
    """Select and cast the model's columns, drop rows with missing values, and add the scheduled departure hour."""
    return (
        cast_to_schema(bronze, SILVER_COLUMNS)
        .dropna()
        .withColumn("crsdephour", hour_of("crsdeptime"))
    )


def join_departure_weather(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Join silver flights to all silver weather readings for their origin, date and departure hour, ignoring the year.

    Both sides grow with the data, so parallelism scales with their row counts and skewed keys are split across tasks.
    """
    projected = flights.select(
        [name for name in GOLD_COLUMNS if name in flights.columns]
    )
    joined = size_aware_join(
        projected,
        weather.withColumnsRenamed(_WEATHER_JOIN_KEYS),
        list(_WEATHER_JOIN_KEYS.values()),
    )
    return joined.select(*GOLD_COLUMNS)


def store_silver_flights(lake: Lake, bronze: DataFrame) -> SilverCounts:
    """Overwrite the silver flight table and return the bronze, dropped and silver row counts."""
    silver_count = lake.save(clean_flights(bronze), FLIGHTS_SILVER).count()
    bronze_count = bronze.count()
    counts = SilverCounts(bronze_count, bronze_count - silver_count, silver_count)
    log.info("flights: %d in bronze, %d dropped, %d in silver", *counts)
    return counts


def export_gold(lake: Lake) -> DataFrame:
    """Join the two silver tables, overwrite the gold CSV export, and register it with its schema."""
    return lake.save_csv(
        join_departure_weather(lake.table(FLIGHTS_SILVER), lake.table(WEATHER_SILVER)),
        GOLD_EXPORT,
    )


def build_gold(lake: Lake, flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the silver tables from bronze flights and weather, then write the gold export."""
    silver_jobs = [
        partial(store_silver_flights, lake, flights),
        partial(store_silver_weather, lake, weather),
    ]
    run_concurrently(lake.spark, silver_jobs)
    return export_gold(lake)


def run_flight_job(
    lake: Lake, csv_dir: str, weather_path: str, weather_format: str = "parquet"
) -> dict[str, int]:
    """Run the pipeline from flight CSVs and weather data (`parquet` or `csv`) to gold. Returns row counts per layer.

    Each layer overwrites its table. An interrupted run resumes after its last completed layer unless the input changed.
    """
    run = ResumableRun(
        lake.journal("flight_job"), fingerprint_files(lake.spark, csv_dir, weather_path)
    )

    def process_flights() -> None:
        run.step(FLIGHTS_BRONZE, lambda: load_flight_files(lake, csv_dir))
        run.step(
            FLIGHTS_SILVER,
            lambda: store_silver_flights(lake, lake.table(FLIGHTS_BRONZE)).silver,
        )

    def process_weather() -> None:
        if weather_format == "csv":
            readings = parse_csv_readings(
                read_text_columns(lake.spark, weather_path, multiline=True)
            )
        else:
            readings = lake.spark.read.load(weather_path, weather_format)
        run.step(WEATHER_BRONZE, lambda: lake.save(readings, WEATHER_BRONZE).count())
        run.step(
            WEATHER_SILVER,
            lambda: store_silver_weather(lake, lake.table(WEATHER_BRONZE)).count(),
        )

    run_concurrently(lake.spark, [process_flights, process_weather])
    run.step(GOLD_EXPORT, lambda: export_gold(lake).count())
    counts = run.finish()
    log.info("flight job: rows in each layer: %s", counts)
    return counts


def flights_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver flight table: flights with no missing values, plus their departure hour."""
    lake = Lake.scratch(spark)
    store_silver_flights(lake, read_flights(spark, data_dir))
    return lake.table(FLIGHTS_SILVER)


def flights_weather_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read back the gold export: cleaned flights joined to the weather in their scheduled departure hour."""
    return build_gold(
        Lake.scratch(spark),
        read_flights(spark, data_dir),
        read_weather(spark, data_dir),
    )
