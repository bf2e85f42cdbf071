"""Flight storage layouts (partitioned by day, clustered or CSV) and their effect on query performance."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.operators.layout import repartition_by_z_order
from tarnhouse.plans.flights.carriers import write_flights
from tarnhouse.plans.flights.columns import (
    DAY_COLUMNS,
    DELAYED,
    REPORT_DAY,
    SUMMER,
    read_flights,
)
from tarnhouse.plans.flights.reports import count_delays_by_origin
from tarnhouse.session import run_concurrently, create_small_df
from tarnhouse.sources.datasets import file_name, row_position
from tarnhouse.tables import Lake, VersionedTable
from tarnhouse.tables.maintenance import DEFAULT_ROWS_PER_FILE, cluster

FLIGHTS_BY_DAY = "flights_by_day"

BENCHMARK_FILTERS = {
    "all": "true",
    "delayed": DELAYED,
    "seattle": "originairportname LIKE '%Seattle%'",
    "one_day": f"{DELAYED} AND {REPORT_DAY}",
    "two_months": f"{DELAYED} AND {SUMMER}",
}

# With fewer files, Z-ordering cannot split the table on all four clustering columns.
MIN_CLUSTERED_FILES = 64


def write_partitioned_by_day(lake: Lake, flights: DataFrame) -> DataFrame:
    """Overwrite the day-partitioned flight table."""
    return lake.save(flights, FLIGHTS_BY_DAY, DAY_COLUMNS)


def overwrite_day_partitions(lake: Lake, corrected_flights: DataFrame) -> DataFrame:
    """Overwrite the partitions present in `corrected_flights`, then count flights and cancellations for every day."""
    by_day = lake.overwrite_partitions(corrected_flights, FLIGHTS_BY_DAY).groupBy(
        *DAY_COLUMNS
    )
    return by_day.agg(
        row_count("flights"),
        F.count_if(F.col("canceled") == 1).alias("canceled_flights"),
    )


def read_with_data_file(table: VersionedTable) -> DataFrame:
    """Read the table, adding a `data_file` column with the name of each row's file."""
    return table.read().withColumn("data_file", file_name())


def write_layouts(lake: Lake, flights: DataFrame) -> dict[str, DataFrame]:
    """Write and register a table in each of the four layouts. `flights` must be read from Parquet files."""

    def write_clustered() -> DataFrame:
        num_rows = flights.count()
        num_files = max(
            math.ceil(num_rows / DEFAULT_ROWS_PER_FILE),
            lake.spark.sparkContext.defaultParallelism,
        )
        return lake.save(
            repartition_by_z_order(flights, DAY_COLUMNS, num_files, row_position()),
            "flights_clustered",
        )

    writers = {
        "partitioned": lambda: lake.save(
            flights, "flights_partitioned", (*DAY_COLUMNS, "carrier")
        ),
        "csv": lambda: lake.save_csv(flights, "flights_csv"),
        "columnar": lambda: lake.save(flights, "flights_columnar"),
        "clustered": write_clustered,
    }
    return dict(zip(writers, run_concurrently(lake.spark, writers.values())))


def benchmark_layouts(
    spark: SparkSession,
    layouts: Mapping[str, DataFrame],
    filters: Mapping[str, str] = BENCHMARK_FILTERS,
) -> DataFrame:
    """Time a count query for each layout and filter. Queries run sequentially to keep the timings comparable."""
    results = []
    for layout, table in layouts.items():
        for filter_name, condition in filters.items():
            start_time = time.perf_counter()
            flight_count = table.filter(condition).count()
            results.append(
                (layout, filter_name, flight_count, time.perf_counter() - start_time)
            )
    return create_small_df(
        spark, results, "layout string, question string, flights bigint, seconds double"
    )


def flights_bronze_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day-partitioned table and return the flight count and total departure delay per partition."""
    by_day = write_partitioned_by_day(
        Lake.scratch(spark), read_flights(spark, data_dir)
    ).groupBy(*DAY_COLUMNS)
    return by_day.agg(row_count("flights"), F.sum("depdelay").alias("total_depdelay"))


def flights_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the July 2013 partitions with non-canceled flights, then count flights and cancellations per day."""
    lake = Lake.scratch(spark)
    flights = read_flights(spark, data_dir)
    write_partitioned_by_day(lake, flights)
    return overwrite_day_partitions(
        lake, flights.filter("flight_year = 2013 AND flight_month = 7 AND canceled = 0")
    )


def flights_pruned_day_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed departures per origin on 7 July 2013, using partition pruning to scan only that day."""
    return count_delays_by_origin(
        write_partitioned_by_day(Lake.scratch(spark), read_flights(spark, data_dir)),
        REPORT_DAY,
    )


def flights_zorder_cluster(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (*DAY_COLUMNS, "depdelay"),
) -> DataFrame:
    """Z-order flights by `columns` (date and delay by default) for data skipping, and return each row with its file."""
    table = write_flights(
        Lake.scratch(spark), read_flights(spark, data_dir), partition_by=()
    )
    cluster(table, columns, MIN_CLUSTERED_FILES)
    return read_with_data_file(table)


def flights_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark five queries on four layouts, returning counts and timings to help choose a layout."""
    return benchmark_layouts(
        spark, write_layouts(Lake.scratch(spark), read_flights(spark, data_dir))
    )
