"""Analytical queries on the flight table. Null keys form their own group, and rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.functions.times import hour_of
from tarnhouse.intermediates import checkpoint_to_storage
from tarnhouse.operators.joins import key_grid, lookup_join
from tarnhouse.operators.profiling import approximate_profile
from tarnhouse.plans.flights.columns import DELAYED, SUMMER, read_flights
from tarnhouse.plans.weather.layers import read_weather
from tarnhouse.sources.datasets import read_dataset

_AIRPORT_HOUR_KEYS = ["airportcode", "flight_month", "dayofmonth", "hour_of_day"]


def count_delays_by_origin(flights: DataFrame, date_filter: str = "true") -> DataFrame:
    """Count departures 15+ minutes late that match the SQL predicate `date_filter`, by origin in descending order."""
    delayed = flights.filter(date_filter).filter(DELAYED)
    counts = delayed.groupBy(F.col("originairportname").alias("origin")).agg(
        row_count("total_delays")
    )
    return counts.orderBy(F.desc_nulls_last("origin"))


def flights_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per calendar month, busiest first."""
    return (
        read_flights(spark, data_dir)
        .groupBy("flight_month")
        .agg(row_count("flights"))
        .orderBy(F.desc("flights"))
    )


def busiest_airport_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per origin airport and month, busiest first."""
    counts = (
        read_flights(spark, data_dir)
        .groupBy("originairportname", "flight_month")
        .agg(row_count("flights"))
    )
    return counts.orderBy(F.desc("flights"))


def top_delay_airports(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the `top` origin airports with the most delayed departures, breaking ties by name."""
    by_origin = read_flights(spark, data_dir).groupBy(
        F.col("originairportname").alias("origin_airport")
    )
    totals = by_origin.agg(F.sum("depdel15").alias("dep_total_delays"))
    return totals.orderBy(
        F.desc_nulls_last("dep_total_delays"), F.asc_nulls_last("origin_airport")
    ).limit(top)


def delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by number of delayed departures, counting each direction separately."""
    delayed = read_flights(spark, data_dir).filter(F.col("depdel15") == 1)
    counts = delayed.groupBy("originairportname", "destairportname").agg(
        row_count("delay_count")
    )
    return counts.orderBy(F.desc("delay_count"))


def airport_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, min and mean departure delay per origin airport, sorted by max delay descending."""
    by_origin = read_flights(spark, data_dir).groupBy(
        F.col("originairportname").alias("origin")
    )
    stats = by_origin.agg(
        F.max("depdelay").alias("max_delay"),
        F.min("depdelay").alias("min_delay"),
        F.avg("depdelay").alias("avg_delay"),
    )
    return stats.orderBy(F.desc_nulls_last("max_delay"))


def late_departures_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed departures per origin airport across all dates."""
    return count_delays_by_origin(read_flights(spark, data_dir))


def summer_delays_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed departures per origin airport in June and July 2013."""
    return count_delays_by_origin(read_flights(spark, data_dir), SUMMER)


def delay_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of delay label values. The null row gives the percentage of missing labels."""
    counts = read_flights(spark, data_dir).groupBy("depdel15").agg(row_count("flights"))
    totals = counts.select(
        F.struct(F.sum("flights").alias("flights"), F.count("depdel15").alias("values"))
    ).scalar()
    return counts.withColumn("totals", totals).select(
        "depdel15",
        "flights",
        (100.0 * F.col("flights") / F.col("totals.flights")).alias("share_percent"),
        F.col("totals.values").alias("valid_values"),
    )


def flights_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every flight column in a single scan, with approximate distinct counts and quartiles."""
    return approximate_profile(read_flights(spark, data_dir))


def flights_with_airport_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join flights to the airport lookup table on origin, giving one row per match, or nulls if unmatched."""
    flights = read_flights(spark, data_dir)
    flights = flights.select(
        "flight_month", "dayofmonth", "crsdeptime", "carrier", "originairportcode"
    )
    airports = read_dataset(spark, data_dir, "airport_locations").withColumnRenamed(
        "airportcode", "originairportcode"
    )
    joined = lookup_join(flights, airports, ["originairportcode"], "left")
    return joined.select(
        *flights.columns, "airport_id", "displayairportname", "latitude", "longitude"
    )


def airports_with_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures for every row of the airport lookup table, with 0 for airports that have none."""
    counts = (
        read_flights(spark, data_dir)
        .groupBy("originairportcode")
        .agg(row_count("departures"))
    )
    airports = read_dataset(spark, data_dir, "airport_locations")
    joined = counts.join(
        airports, F.col("originairportcode") == F.col("airportcode"), "right"
    )
    return joined.select(
        "airport_id", "airportcode", "displayairportname", "departures"
    ).fillna(0, ["departures"])


def airport_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and weather readings per airport and hour to show where the gold join drops rows or fans out."""
    flights = read_flights(spark, data_dir).select(
        "originairportcode", "flight_month", "dayofmonth", "crsdeptime"
    )
    readings = read_weather(spark, data_dir).select(
        "airportcode", "obs_month", "obs_day", "obs_time"
    )
    joined = _count_by_hour(flights, "flights").join(
        _count_by_hour(readings, "readings"), _AIRPORT_HOUR_KEYS, "full"
    )
    coverage = (
        F.when(F.isnull("readings"), "flights_only")
        .when(F.isnull("flights"), "weather_only")
        .otherwise("both")
    )
    return joined.withColumn("coverage", coverage)


def carrier_airport_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights for every combination of carrier, origin and calendar month, filling missing ones with 0.

    Flights are scanned and aggregated once; the distinct carriers and origins come from the checkpointed counts.
    """
    keys = ["carrier", "originairportcode", "flight_month"]
    counts = checkpoint_to_storage(
        read_flights(spark, data_dir).groupBy(keys).agg(row_count("flights"))
    )
    origins, carriers = (
        counts.select(name).dropna().distinct()
        for name in ("originairportcode", "carrier")
    )
    grid = key_grid(origins, carriers).withColumn(
        "flight_month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    return grid.join(counts, keys, "left").fillna(0, ["flights"])


def _count_by_hour(df: DataFrame, count_column: str) -> DataFrame:
    """Count (airport, month, day, hhmm) rows per airport, date and hour, dropping rows with nulls."""
    hourly = (
        df.dropna()
        .toDF(*_AIRPORT_HOUR_KEYS)
        .withColumn("hour_of_day", hour_of("hour_of_day").cast("int"))
    )
    return hourly.groupBy(_AIRPORT_HOUR_KEYS).agg(row_count(count_column))
