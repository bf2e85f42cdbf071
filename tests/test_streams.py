"""Test that streams neither lose nor duplicate rows when stopped, resumed or replayed."""

import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tarnhouse.plans.devices.readings import (
    get_ingested_files,
    update_mean_heartrates,
    update_recording_counts,
)
from tarnhouse.plans.flights.carriers import (
    delete_carrier,
    rename_carrier,
    write_flights,
    restore_before_version,
)
from tarnhouse.plans.flights.columns import read_flights
from tarnhouse.plans.flights.messaging import (
    RECEIVED_TABLE,
    TOPIC,
    flights_stream_to_messages,
    round_trip_flights,
)
from tarnhouse.plans.flights.upkeep import DELIVERED_TABLE, deliver_changes
from tarnhouse.plans.weather.layers import WEATHER_BRONZE
from tarnhouse.plans.weather.streams import (
    COPY_TABLE,
    COUNTS_TABLE,
    start_weather_copy,
    update_airport_counts,
    update_weather_copy,
)
from tarnhouse.sources.datasets import stream_dataset
from tarnhouse.streaming import topics
from tarnhouse.tables.maintenance import compact
from tests.building import (
    remove_last_commit,
    make_df,
    write_parquet_file,
    write_text_file,
)
from tests.comparing import assert_same_rows


def test_weather_copy_resumes_from_checkpoint_across_triggers_and_crashes(spark, lake):
    lake.save(spark.range(0, 6, 1, 3), WEATHER_BRONZE)
    update_weather_copy(lake, batch_limit=2)
    remove_last_commit(lake.progress(COPY_TABLE))
    query = start_weather_copy(lake, "100 milliseconds")
    try:
        lake.append(spark.range(2), WEATHER_BRONZE)
        query.processAllAvailable()
    finally:
        query.stop()
    lake.append(spark.range(1), WEATHER_BRONZE)
    assert_same_rows(update_weather_copy(lake), list(zip([*range(6), 0, 1, 0])))


@pytest.mark.parametrize("batch_limit", [1, "600b"])
def test_running_counts_overwrite_table_after_each_rate_limited_batch(
    spark, lake, tmp_path, batch_limit
):
    def run_stream():
        return update_airport_counts(
            lake, stream_dataset(spark, str(tmp_path), "readings", batch_limit)
        )

    for file_name in ("first", "second"):
        write_parquet_file(
            tmp_path / "readings.parquet",
            file_name,
            "displayairportname string",
            zip(["A", None]),
        )
    assert_same_rows(run_stream(), [("A", 2), (None, 2)])
    assert_same_rows(lake.versioned(COUNTS_TABLE).read(1), [("A", 1), (None, 1)])
    remove_last_commit(lake.progress(COUNTS_TABLE))
    write_parquet_file(
        tmp_path / "readings.parquet",
        "third",
        "displayairportname string",
        zip(["A", "a"]),
    )
    assert_same_rows(run_stream(), [("A", 3), (None, 2), ("a", 1)])


def test_round_trip_recovers_from_producer_and_consumer_crashes(spark, lake, tmp_path):
    rows = [(' "é", ', -0.25), (None, None), (None, None), ("", float("inf"))]
    for file_count in (1, 2):
        write_parquet_file(
            tmp_path / "flights.parquet",
            str(file_count),
            "name string, latitude double",
            rows,
        )
        assert_same_rows(
            round_trip_flights(lake, stream_dataset(spark, str(tmp_path), "flights")),
            rows * file_count,
        )
        remove_last_commit(lake.progress(TOPIC))
        remove_last_commit(lake.progress(RECEIVED_TABLE))


def test_round_trip_writes_incrementally_without_exposing_failed_batch(
    spark, lake, tmp_path
):
    rows = list(zip(range(300)))
    write_parquet_file(tmp_path / "flights.parquet", "only", "number int", rows)
    flights_stream = stream_dataset(spark, str(tmp_path), "flights")
    with pytest.raises(StreamingQueryException):
        round_trip_flights(
            lake, flights_stream.filter("assert_true(number < 299) IS NULL")
        )
    # A task that buffered all its messages first would have failed before creating any partition directory.
    assert len(list((tmp_path / "lake" / TOPIC).glob("topic_partition=*"))) == 15
    assert topics.read_topic(spark, lake.path(TOPIC)).isEmpty()
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_same_rows(round_trip_flights(lake, flights_stream), rows)


def test_flight_messages_omit_null_fields_and_are_evenly_partitioned(spark, small_dir):
    messages = flights_stream_to_messages(spark, small_dir).collect()
    flights = [row.asDict() for row in read_flights(spark, small_dir).collect()]
    expected = Counter(
        frozenset(entry for entry in flight.items() if entry[1] is not None)
        for flight in flights
    )
    assert (
        Counter(frozenset(json.loads(message.body).items()) for message in messages)
        == expected
    )
    partition_sizes = Counter(message.topic_partition for message in messages)
    assert (
        set(partition_sizes) == set(range(15))
        and max(partition_sizes.values()) - min(partition_sizes.values()) <= 1
    )


def test_stream_delivers_changes_across_table_rewrites(spark, lake):
    table = write_flights(
        lake, make_df(spark, "carrier string", zip(["OO", "WN", "MQ"])).coalesce(1)
    )
    delete_carrier(table, "MQ")
    expected = [("OO", 1), ("WN", 1)]
    assert_same_rows(deliver_changes(lake, table), expected)

    rename_carrier(table, "OO", "OO-01")
    table.append(make_df(spark, "carrier string", [("US",)]))
    expected += [("OO-01", 2), ("US", 3)]
    assert_same_rows(deliver_changes(lake, table), expected)

    remove_last_commit(lake.progress(DELIVERED_TABLE))
    restore_before_version(table, delete_carrier(table, "OO-01"))
    compact(table.append(make_df(spark, "carrier string", [("WN",)])))
    assert_same_rows(deliver_changes(lake, table), [*expected, ("OO-01", 5), ("WN", 6)])


@pytest.mark.parametrize(
    ("update", "expected"),
    [
        (update_recording_counts, [(1, 4), (2, 1), (None, 2)]),
        (update_mean_heartrates, [(1, 43.0), (2, None), (None, 55.0)]),
    ],
)
def test_device_aggregates_process_each_file_once_across_runs(
    lake, tmp_path, update, expected
):
    # The malformed records are synthetic.
    landing_dir = tmp_path / "landing"
    first_lines = [
        '{"device_id":1,"heartrate":60}',
        '{"device_id":1,"heartrate":"9"}',
        '{"device_id":2}',
        '{"device_id":2',
    ]
    second_lines = [
        '{"device_id":1,"heartrate":70.0}',
        '{"device_id":1,"heartrate":-1}',
        " ",
    ]
    second_lines += [
        '{"device_id":"1","heartrate":50}',
        '{"device_id":1.5,"heartrate":60}',
    ]
    update(lake, write_text_file(landing_dir, "1.json", *first_lines))
    update(lake, write_text_file(landing_dir, "2.json", *second_lines))
    assert_same_rows(update(lake, str(landing_dir)), expected)
    if update is update_recording_counts:
        assert_same_rows(
            get_ingested_files(lake).dropna().drop("ingested_at"),
            [("1.json", 3, 1), ("2.json", 4, 0)],
        )
