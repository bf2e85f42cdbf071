"""Tests for the flight and weather jobs: output tables, reports, reruns and recovery after interruption."""

import logging

import pytest
from pyspark.sql import functions as F

from tarnhouse.plans.flights import bronze, gold, layouts, upkeep
from tarnhouse.plans.flights.carriers import write_flights
from tarnhouse.plans.flights.columns import read_flights
from tarnhouse.plans.flights.reports import flights_profile_approx
from tarnhouse.plans.weather.layers import read_weather, write_typed_weather
from tarnhouse.sources.csv_files import write_csv
from tests.building import (
    remove_last_commit,
    make_df,
    write_parquet_file,
    write_text_file,
)
from tests.comparing import assert_same_rows, collect_rows

WEATHER_SCHEMA = """
    airportcode string, obs_month int, obs_day int, obs_time int,
    windspeed string, sealevelpressure string, hourlyprecip string
"""
FLIGHT_CSV_LINE = (
    '2013,7,7,7,OO,0837,15,1,1000,3,0,0,ODD,"Odd, North",1.5,2.5,SJU,San Juan,3,4'
)
GOLD_ROW = ("ODD", 7, 7, 8, 7, "OO", "SJU", 1, 0.0, None, 0.5)
LAYER_COUNTS = {
    "flights_bronze": 4,
    "flights_silver": 3,
    "weather_bronze": 1,
    "weather_silver": 1,
    "flights_weather_gold": 2,
}


@pytest.fixture
def inputs(tmp_path):
    lines = [
        "header",
        FLIGHT_CSV_LINE,
        FLIGHT_CSV_LINE,
        "",
        FLIGHT_CSV_LINE.replace("0837", "8:37"),
        FLIGHT_CSV_LINE.replace("0837", "900"),
    ]
    weather_path = write_parquet_file(
        tmp_path / "weather",
        "readings",
        WEATHER_SCHEMA,
        [("ODD", 7, 7, 856, None, None, "0.5")],
    )
    return write_text_file(tmp_path / "csv", "first.csv", *lines), weather_path


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    "failing_step", ["store_silver_flights", "store_silver_weather", "export_gold"]
)
def test_interrupted_job_resumes_after_completed_layers(
    lake, inputs, monkeypatch, failing_step
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, failing_step, stop)
        gold.run_flight_job(lake, *inputs)
    monkeypatch.setattr(gold, "load_flight_files", stop)
    assert gold.run_flight_job(lake, *inputs) == LAYER_COUNTS
    assert_same_rows(lake.table(gold.GOLD_EXPORT), [GOLD_ROW] * 2)


def test_interrupted_job_restarts_when_input_changes(
    lake, inputs, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "export_gold", stop)
        gold.run_flight_job(lake, *inputs)
    write_text_file(tmp_path / "csv", "second.csv", "header", FLIGHT_CSV_LINE)
    for _ in range(2):
        gold.run_flight_job(lake, *inputs)
        assert_same_rows(lake.table(gold.GOLD_EXPORT), [GOLD_ROW] * 3)


def test_silver_reports_dropped_row_count(spark, lake, odd_dir, caplog):
    flights = read_flights(spark, odd_dir)
    with caplog.at_level(logging.INFO, "tarnhouse"):
        counts = gold.store_silver_flights(lake, flights)
    assert (
        counts.bronze == flights.count()
        and counts.silver == lake.table(gold.FLIGHTS_SILVER).count()
    )
    assert counts.dropped == counts.bronze - counts.silver > 0
    assert f"{counts.dropped} dropped" in caplog.text


def test_external_text_table_reads_files_in_place_and_keeps_them_on_drop(
    spark, lake, tmp_path
):
    csv_dir = write_text_file(
        tmp_path / "csv",
        "a.csv",
        "carrier,depdel15",
        "OO,1",
        "OO,01",
        "OO, 1",
        "OO,",
        "OO",
    )
    assert_same_rows(
        bronze.count_raw_labels(lake, csv_dir),
        [("1", 1), ("01", 1), (" 1", 1), (None, 2)],
    )
    spark.sql(f"DROP TABLE {lake.qualified('flights_text')}")
    assert (tmp_path / "csv" / "a.csv").exists()


def test_bronze_table_name_is_derived_from_export_file_name(lake, tmp_path):
    write_text_file(tmp_path, "Airport Codes.csv", "id,code", "1,ODD", "2,")
    for _ in range(2):
        report = bronze.load_exports(lake, [str(tmp_path / "Airport Codes.csv")])
        assert_same_rows(
            report,
            [
                ("airport_codes", "id", "int", 2, 0),
                ("airport_codes", "code", "string", 2, 1),
            ],
        )
    assert lake.is_registered("airport_codes_bronze")


def test_typed_weather_overwrites_managed_table_with_uniform_ingestion_metadata(
    spark, lake, odd_dir
):
    readings = read_weather(spark, odd_dir)
    write_typed_weather(lake, readings)
    [ingestion_summary] = (
        write_typed_weather(lake, readings)
        .groupBy("ingestion_time", "ingested_by")
        .count()
        .dropna()
        .collect()
    )
    assert ingestion_summary["count"] == readings.count()
    assert (
        spark.catalog.getTable(lake.qualified("weather_bronze_typed")).tableType
        == "MANAGED"
    )


def test_zordered_files_cover_narrow_range_of_each_clustering_column(spark, medium_dir):
    flights = layouts.flights_zorder_cluster(spark, medium_dir).toArrow().to_pandas()
    flights_by_file = flights.groupby("data_file")
    assert (
        len(flights_by_file) >= 64
        and flights_by_file.size().max() <= 2 * flights_by_file.size().mean()
    )
    for column in ("flight_month", "dayofmonth", "depdelay"):
        values = flights[column].dropna()
        coverage = flights_by_file[column].agg(
            lambda file_values, values=values: values.between(
                file_values.min(), file_values.max()
            ).mean()
        )
        assert coverage.mean() < 0.7, column


def test_approximate_flight_profile_is_close_to_exact_statistics(spark, medium_dir):
    flights = read_flights(spark, medium_dir).toArrow().to_pydict()
    profile = flights_profile_approx(spark, medium_dir).collect()
    assert [stats.column_name for stats in profile] == list(flights)
    for stats in profile:
        values = sorted(
            value for value in flights[stats.column_name] if value is not None
        )
        assert stats.row_count - stats.null_count == len(values)
        assert stats.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)
        if not isinstance(values[0], str):
            assert (stats.min_value, stats.max_value) == (values[0], values[-1])
            for percentile, quartile in (
                (25, stats.q25),
                (50, stats.q50),
                (75, stats.q75),
            ):
                assert (
                    quartile
                    in values[
                        len(values)
                        * (percentile - 1)
                        // 100 : len(values)
                        * (percentile + 1)
                        // 100
                    ]
                )


def test_reports_reason_for_each_rejected_batch(spark, lake):
    flights = make_df(spark, "carrier string", [("OO",)])
    batches = [
        flights.withColumn("gate", F.lit(1)),
        flights.withColumn("carrier", F.lit(1)),
        flights,
    ]
    assert_same_rows(
        upkeep.append_matching_batches(write_flights(lake, flights), batches),
        [
            (1, False, "gate", "extra_column", 1),
            (2, False, "carrier", "type_mismatch", 1),
            (3, True, None, None, 2),
        ],
    )


def test_csv_and_parquet_weather_produce_same_gold_rows(spark, lake, odd_dir, tmp_path):
    flights_path = str(tmp_path / "flights")
    weather_path = str(tmp_path / "weather")
    write_csv(read_flights(spark, odd_dir), flights_path)
    write_csv(read_weather(spark, odd_dir), weather_path)
    # The CSV reader parses empty strings as null, so do the same for the Parquet input.
    read_weather(spark, odd_dir).replace("", None).write.parquet(
        str(tmp_path / "parquet")
    )
    counts = gold.run_flight_job(lake, flights_path, str(tmp_path / "parquet"))
    rows_from_parquet = collect_rows(lake.table(gold.GOLD_EXPORT))
    assert gold.run_flight_job(lake, flights_path, weather_path, "csv") == counts
    assert_same_rows(lake.table(gold.GOLD_EXPORT), rows_from_parquet)
    assert lake.table("weather_bronze").dtypes == read_weather(spark, odd_dir).dtypes


def test_backlog_ingestion_limits_batch_size_and_recovers_from_crash(lake, tmp_path):
    for name in "abcd":
        csv_dir = write_text_file(
            tmp_path / "csv", f"{name}.csv", "header", FLIGHT_CSV_LINE
        )
    file_size = len(f"header\n{FLIGHT_CSV_LINE}")
    assert_same_rows(
        bronze.ingest_backlog(lake, csv_dir, 2 * file_size).drop("source_file"),
        [(file_size, 1, 1), (file_size, 1, 2)] * 2,
    )
    remove_last_commit(lake.progress(bronze.STREAMED_FLIGHTS))
    write_text_file(tmp_path / "csv", "e.csv", "header")
    assert_same_rows(
        bronze.ingest_backlog(lake, csv_dir).where("batch_no > 2"), [("e.csv", 6, 0, 3)]
    )
    assert_same_rows(
        lake.table(bronze.STREAMED_FLIGHTS).select("crsdeptime"), [("0837",)] * 4
    )
