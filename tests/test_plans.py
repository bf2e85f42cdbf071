"""Physical plan tests for performance at scale: pruning, partial aggregation, broadcast joins and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tarnhouse.operators import joins, sampling
from tarnhouse.operators.joins import lookup_join, matched_rows, unmatched_rows
from tarnhouse.plans.feeds.customer_history import customers_as_of
from tarnhouse.plans.flights import reports
from tarnhouse.plans.flights.departure_hours import departure_hour_row_function
from tarnhouse.plans.flights.gold import GOLD_COLUMNS, join_departure_weather
from tarnhouse.plans.flights.layouts import flights_pruned_day_delays
from tarnhouse.plans.shop import baskets, sales
from tarnhouse.plans.weather.layers import MEASURES
from tests.building import get_final_plan
from tests.comparing import assert_same_rows


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which one third of the rows have key 0."""
    return spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(reports.summer_delays_by_origin(spark, small_dir))
    assert (
        "ReadSchema: struct<flight_year:int,flight_month:int,depdelay:int,originairportname:string>"
        in plan
    )
    assert (
        "In(flight_month, [6,7])" in plan and "GreaterThanOrEqual(depdelay,15)" in plan
    )


def test_day_report_lists_one_partition_directory(spark, small_dir):
    assert "InMemoryFileIndex(1 paths)" in get_final_plan(
        flights_pruned_day_delays(spark, small_dir)
    )


def test_top_delay_airports_avoids_global_sort(spark, small_dir):
    plan = get_final_plan(reports.top_delay_airports(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_customers_as_of_uses_partial_aggregation_and_one_shuffle(spark, small_dir):
    plan = get_final_plan(customers_as_of(spark, small_dir))
    assert (
        "partial_max_by" in plan
        and "Window" not in plan
        and plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (baskets.city_basket_revenues, 0),
        (baskets.multi_item_basket_lines, 0),
        (baskets.standard_items_converted, 0),
        (baskets.user_cart_collections, 1),
        (sales.sales_item_pivot, 1),
    ],
)
def test_messages_are_parsed_once_and_never_shuffled_raw(
    spark, medium_dir, query, shuffles
):
    plan = get_final_plan(query(spark, medium_dir))
    assert plan.count("from_json(") == 1 and "Python" not in plan
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


def test_lookup_join_broadcasts_below_threshold_and_salts_above(
    spark, hot_rows, without_adaptive_help, monkeypatch
):
    lookup_df = spark.range(100).toDF("key")
    assert "BroadcastHashJoin" in get_final_plan(
        lookup_join(hot_rows, lookup_df, ["key"], "left")
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    shuffled_df = lookup_join(hot_rows, lookup_df, ["key"], "left")
    assert (
        "Broadcast" not in get_final_plan(shuffled_df)
        and largest_task_share(shuffled_df) < 0.1
    )


def test_anti_join_with_small_left_side_avoids_shuffling_large_table(
    spark, hot_rows, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    unmatched_df = unmatched_rows(spark.range(5).toDF("key"), hot_rows, ["key"])
    assert unmatched_df.collect() == [(3,)]
    pre_shuffle_plan = re.split(r"\bExchange ", get_final_plan(unmatched_df))[-1]
    assert (
        "BroadcastHashJoin" in pre_shuffle_plan
        and "Range (0, 30000" in pre_shuffle_plan
    )


@pytest.mark.parametrize(
    ("join", "probed_keys"),
    [(matched_rows, "key >= 0"), (unmatched_rows, "key > 29000")],
)
def test_semi_and_anti_joins_distribute_hot_key_across_partitions(
    hot_rows, without_adaptive_help, join, probed_keys
):
    assert (
        largest_task_share(join(hot_rows, hot_rows.filter(probed_keys), ["key"])) < 0.1
    )


def test_salted_join_splits_hot_key_when_key_types_differ(
    spark, hot_rows, without_adaptive_help
):
    joined_df = joins.salted_join(
        hot_rows, spark.range(30_000).selectExpr("int(id) AS key"), ["key"]
    )
    assert joined_df.count() == 30_000 and largest_task_share(joined_df) < 0.1


def test_scalar_udf_uses_arrow(spark, small_dir):
    plan = get_final_plan(departure_hour_row_function(spark, small_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_null_join_keys_do_not_cause_partition_skew(hot_rows, without_adaptive_help):
    null_key_df = unmatched_rows(
        hot_rows.withColumn("key", F.nullifzero("key")), hot_rows, ["key"]
    )
    assert null_key_df.count() == 10_000 and largest_task_share(null_key_df) < 0.15


@pytest.mark.parametrize("crowded_side", ["flights", "weather"])
def test_gold_join_distributes_skewed_hour_across_partitions(
    spark, hot_rows, without_adaptive_help, crowded_side
):
    key_dfs = {
        "flights": spark.range(30_000).toDF("key"),
        "weather": spark.range(30_000).toDF("key"),
    }
    key_dfs[crowded_side] = hot_rows.drop("id")
    flights_df = key_dfs["flights"].select(
        [F.col("key").alias(name) for name in GOLD_COLUMNS if name not in MEASURES]
    )
    weather_columns = ("airportcode", "obs_month", "obs_day", "obs_hour", *MEASURES)
    weather_df = key_dfs["weather"].select(
        [F.col("key").alias(name) for name in weather_columns]
    )
    gold_df = join_departure_weather(flights_df, weather_df)
    assert gold_df.count() == 30_000 and largest_task_share(gold_df) < 0.15


def test_write_uses_multiple_files_for_skewed_partition_and_one_for_typical_partition(
    lake, hot_rows, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24k",
        }
    )
    saved_df = lake.save(
        hot_rows.withColumn("key", F.col("key") % 30), "skewed", ["key"]
    )
    file_counts = dict(
        saved_df.groupBy("key").agg(F.count_distinct("_metadata.file_path")).collect()
    )
    assert file_counts.pop(0) > 2
    assert sorted(file_counts.values())[len(file_counts) // 2] == 1


def test_random_split_avoids_skew_and_depends_only_on_value_and_duplicate_index(
    hot_rows, monkeypatch
):
    monkeypatch.setattr(sampling, "ROWS_PER_TASK", 1000, raising=False)
    weights = {"train": 7, "test": 3}
    split_df = sampling.random_split(hot_rows.select("key"), weights, 1)
    assert largest_task_share(split_df) < 0.15
    keyed_df = hot_rows.withColumn(
        sampling.SAMPLING_KEY, F.expr("xxhash64(key, if(key = 0, id div 3, 0L))")
    )
    assert_same_rows(
        split_df, keyed_df.select("key", sampling.assign_split(weights, 1))
    )


@pytest.mark.parametrize("flight_count", [20_000, 60_000])
def test_gold_join_partition_size_stays_bounded_as_inputs_grow(
    spark, monkeypatch, flight_count
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_JOIN_TASK", 2000)
    hours = flight_count // 4
    flight_columns = [name for name in GOLD_COLUMNS if name not in MEASURES]
    weather_columns = ("airportcode", "obs_month", "obs_day", "obs_hour", *MEASURES)
    flights_df = spark.range(0, flight_count, 1, 2).select(
        [(F.col("id") % hours).alias(name) for name in flight_columns]
    )
    weather_df = spark.range(hours).select(
        [F.col("id").alias(name) for name in weather_columns]
    )
    gold_df = join_departure_weather(flights_df, weather_df)
    partition_sizes = [
        size for _, size in gold_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == flight_count and max(partition_sizes) < 2000
    assert not re.search("Broadcast|Sort", get_final_plan(gold_df))
