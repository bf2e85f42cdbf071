"""The flight schema and the filter predicates shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.sources.datasets import read_dataset

# Flight CSV schema. Scheduled times are strings to preserve leading zeros, as in 0837.
CSV_COLUMNS = """
    flight_year int, flight_month int, dayofmonth int, dayofweek int, carrier string,
    crsdeptime string, depdelay int, depdel15 int, crsarrtime string, arrdelay int, arrdel15 int, canceled smallint,
    originairportcode string, originairportname string, originlatitude float, originlongitude float,
    destairportcode string, destairportname string, destlatitude float, destlongitude float
"""

DAY_COLUMNS = ("flight_year", "flight_month", "dayofmonth")

DELAYED = "depdelay >= 15"
REPORT_DAY = "flight_year = 2013 AND flight_month = 7 AND dayofmonth = 7"
SUMMER = "flight_year = 2013 AND flight_month IN (6, 7)"


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "flight_delays")
