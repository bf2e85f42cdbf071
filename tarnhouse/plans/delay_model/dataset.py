"""The delay model's dataset: gold flights, class-balanced and split into train and test sets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.operators.sampling import (
    SAMPLING_KEY,
    uniform_draw,
    in_sample,
    random_split,
    assign_split,
    with_sampling_key,
)
from tarnhouse.plans.flights.columns import read_flights
from tarnhouse.plans.flights.gold import clean_flights, join_departure_weather
from tarnhouse.plans.weather.layers import MEASURES, clean_weather, read_weather
from tarnhouse.tables import Lake

log = logging.getLogger(__name__)

MODEL_ROWS = "delay_model_rows"

LABEL = "depdel15"
CATEGORIES = ("originairportcode", "carrier", "destairportcode")
NUMBERS = ("flight_month", "dayofmonth", "crsdephour", "dayofweek", *MEASURES)

# About 20% of flights are delayed; downsampling on-time flights to 30% roughly balances the classes.
SAMPLE_FRACTIONS = {0: 0.3, 1: 1.0}
SAMPLE_SEED = 36
SPLIT_WEIGHTS = {"train": 0.7, "test": 0.3}
SPLIT_SEED = 100
FOLDS = 3


def build_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold rows directly from the flight and weather datasets."""
    flights_df = read_flights(spark, data_dir)
    weather_df = read_weather(spark, data_dir)
    return join_departure_weather(clean_flights(flights_df), clean_weather(weather_df))


def balance_classes(lake: Lake, gold_df: DataFrame) -> DataFrame:
    """Keep all delayed flights and downsample on-time flights, logging row counts per label before and after."""
    flagged_df = (
        with_sampling_key(gold_df)
        .withColumn("kept", in_sample(LABEL, SAMPLE_FRACTIONS, SAMPLE_SEED))
        .drop(SAMPLING_KEY)
    )
    flagged_df = lake.save(flagged_df, "delay_sample")
    label = F.when(
        F.col(LABEL).isin(*SAMPLE_FRACTIONS), F.col(LABEL).cast("string")
    ).otherwise("other")
    for counts in (
        flagged_df.groupBy(label).agg(row_count("before"), F.count_if("kept")).collect()
    ):
        log.info("label %s: %d rows before sampling, %d after", *counts)
    return flagged_df.filter("kept").drop("kept")


def store_model_rows(lake: Lake, gold_df: DataFrame) -> DataFrame:
    """Save the gold rows with a 0/1 label and all weather measurements, adding `split` and cross-validation `fold`.

    `split` is `train` or `test` for rows in the balanced sample, and `unused` otherwise.
    """
    valid_df = with_sampling_key(
        gold_df.filter(F.col(LABEL).isin(0, 1)).dropna(subset=MEASURES)
    )
    split = F.when(
        in_sample(LABEL, SAMPLE_FRACTIONS, SAMPLE_SEED),
        assign_split(SPLIT_WEIGHTS, SPLIT_SEED),
    )
    fold = F.floor(uniform_draw("fold", SPLIT_SEED) * FOLDS)
    dataset_df = valid_df.withColumns(
        {"split": split.otherwise("unused"), "fold": fold}
    )
    return lake.save(dataset_df.drop(SAMPLING_KEY), MODEL_ROWS)


def delay_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of the gold rows: all delayed flights and 30% of on-time flights."""
    return balance_classes(Lake.scratch(spark), build_gold_rows(spark, data_dir))


def delay_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gold rows, deterministically assigned to `train` (70%) or `test` (30%)."""
    return random_split(build_gold_rows(spark, data_dir), SPLIT_WEIGHTS, SPLIT_SEED)
