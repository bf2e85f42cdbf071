"""Tests for column expressions: parsing malformed strings, date and time boundaries, and UDFs."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, ShortType

from tarnhouse.functions.numbers import parse_measurement, parse_plain_number
from tarnhouse.functions.times import hour_of, timestamp_literal, utc_date_sql
from tarnhouse.functions.user_defined import (
    define_batch_function,
    define_row_function,
    define_sql_function,
)
from tests.building import make_df


def values(spark, type_name, inputs, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {type_name}", zip(inputs))
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            IntegerType(),
            {
                "007": 7,
                " -7 ": -7,
                "7.5": None,
                "7\n": None,
                "2147483648": None,
                "": None,
                None: None,
            },
        ),
        (ShortType(), {"32767": 32767, "32768": None}),
        (
            FloatType(),
            {
                "0.5": 0.5,
                "7": 7.0,
                "NaN": None,
                "1e3": None,
                "7d": None,
                "0.03s": None,
                "9" * 50: None,
            },
        ),
    ],
)
def test_parse_plain_number_returns_null_for_malformed_or_out_of_range_values(
    spark, configure, ansi, data_type, expected
):
    configure({"spark.sql.ansi.enabled": ansi})
    assert values(
        spark, "string", expected, parse_plain_number(F.col("x"), data_type)
    ) == list(expected.values())


def test_parse_measurement_matches_markers_exactly(spark):
    precipitation = parse_measurement(F.col("x"), {"T": 0.25}, missing=0)
    assert values(spark, "string", ["T", " T", "t", None, "", " 2"], precipitation) == [
        0.25,
        None,
        None,
        0,
        None,
        2,
    ]


def test_hours_are_rounded_down(spark):
    assert values(spark, "int", [837, 59, 2400, -1, None], hour_of("x")) == [
        8,
        0,
        24,
        -1,
        None,
    ]


def test_utc_date_handles_day_boundaries_with_microsecond_precision(spark):
    dates = values(
        spark,
        "bigint",
        [-1, 0, 86_399_999_999, 86_400_000_000, None],
        F.expr(utc_date_sql("x")),
    )
    assert dates == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        None,
    ]


def test_timestamp_literal_respects_input_time_zone(spark):
    assert values(
        spark,
        "int",
        [0],
        F.unix_seconds(timestamp_literal(datetime(2021, 1, 1, tzinfo=UTC))),
    ) == [1609459200]


def test_sql_function_can_be_redefined(spark):
    define_sql_function(spark, "scaled", "n INT", "INT", "n * 2")
    define_sql_function(spark, "scaled", "n INT", "INT", "n * 3")
    assert values(spark, "int", [2, None], F.expr("scaled(x)")) == [6, None]


@pytest.mark.parametrize("define", [define_row_function, define_batch_function])
def test_python_udf_skips_nulls_and_is_registered_in_sql(spark, configure, define):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    successor_udf = define(spark, "successor", lambda x: x + 1, "int")
    inputs = [1, None, None, None, -5]
    expected = [2, None, None, None, -4]
    assert values(spark, "int", inputs, successor_udf("x")) == expected
    assert values(spark, "int", inputs, F.expr("successor(x)")) == expected
