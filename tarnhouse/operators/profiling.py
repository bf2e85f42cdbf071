"""Column profiling. Each profile scans the table once and returns one row per column."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from tarnhouse.functions.columns import column, row_count
from tarnhouse.session import create_small_df

# Distinct counts are exact up to 2^14 values, with about 0.8% error beyond that. Quantile rank error is about 0.3%.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 1000

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

ColumnMetrics = Callable[[StructField], Mapping[str, Column]]


def null_counts(rows: DataFrame) -> DataFrame:
    """Return the data type, row count and null count of each column."""
    return _aggregate_per_column(
        rows,
        lambda field: {
            "data_type": F.lit(field.dataType.simpleString()),
            **_counts(field),
        },
    )


def exact_profile(rows: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts for all columns, plus min, max, mean and stddev for numeric ones.

    Columns are unpivoted, partially aggregated and shuffled by value, so no single task processes a whole column.
    """

    def to_value_struct(field: StructField) -> Column:
        value = column(field.name)
        type_name = _lossless_type(field)
        values_by_type = {
            "bigint": F.lit(None),
            "string": F.lit(None),
            "double": _as_number(field),
            type_name: value,
        }
        return F.when(
            value.isNotNull(),
            F.struct(
                *[expr.cast(name).alias(name) for name, expr in values_by_type.items()]
            ),
        )

    value_structs = rows.select(
        [to_value_struct(field).alias(field.name) for field in rows.schema]
    )
    statistics = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": F.avg,
        "stddev_value": F.stddev_samp,
    }
    grouped = value_structs.unpivot([], None, "column_name", "cell").groupBy(
        "column_name"
    )
    profiles = grouped.agg(
        F.count_if(F.isnull("cell")).alias("null_count"),
        (100.0 * F.count_if(F.isnull("cell")) / F.count("*")).alias("null_percent"),
        F.count_distinct("cell").alias("distinct_count"),
        *[
            statistic("cell.double").alias(name)
            for name, statistic in statistics.items()
        ],
    )
    # Return one row per column even when the input is empty.
    column_names_df = create_small_df(
        rows.sparkSession, [(name,) for name in rows.columns], "column_name string"
    )
    return column_names_df.join(profiles, "column_name", "left").fillna(
        0, ["null_count", "distinct_count"]
    )


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Compute exact counts, min and max, plus approximate distinct counts and quartiles from fixed-size sketches."""

    def build_metrics(field: StructField) -> dict[str, Column]:
        value = column(field.name).cast(_lossless_type(field))
        numeric_value = _as_number(field)
        distinct_estimate = F.theta_sketch_estimate(
            F.theta_sketch_agg(value, _DISTINCT_SKETCH_BITS)
        )
        # Sketches ignore empty strings and NaN. Count the former separately; map NaN to infinity, as both sort last.
        if _lossless_type(field) == "string":
            distinct_estimate += F.least(F.count_if(value == ""), F.lit(1))
        return {
            **_counts(field),
            "distinct_estimate": distinct_estimate,
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
            "ranks": F.kll_sketch_agg_double(
                F.nanvl(numeric_value, F.lit(math.inf)), _QUANTILE_SKETCH_SIZE
            ),
        }

    def estimate_quantile(probability: float) -> Column:
        estimate = F.kll_sketch_get_quantile_double("ranks", F.lit(probability))
        return F.when(
            F.isnotnull("max_value"),
            F.when(estimate < math.inf, estimate).otherwise(F.col("max_value")),
        )

    sketches = _aggregate_per_column(rows, build_metrics)
    quartiles = [
        estimate_quantile(probability).alias(name)
        for name, probability in _QUARTILES.items()
    ]
    return sketches.select(
        *sketches.drop("max_value", "ranks").columns, *quartiles, "max_value"
    )


def value_counts(
    rows: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    count_col: str,
) -> DataFrame:
    """Count the occurrences of each value, including null, in each of `columns`, which must have the same type."""
    return (
        rows.unpivot([], list(columns), name_col, value_col)
        .groupBy(name_col, value_col)
        .agg(row_count(count_col))
    )


def _counts(field: StructField) -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "null_count": F.count("*") - F.count(column(field.name)),
    }


def _as_number(field: StructField) -> Column:
    return (
        column(field.name) if isinstance(field.dataType, NumericType) else F.lit(None)
    ).cast("double")


def _lossless_type(field: StructField) -> str:
    """Return the cast type (`bigint`, `double` or `string`) that preserves the column's distinct values."""
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    return "double" if isinstance(field.dataType, (FloatType, DoubleType)) else "string"


def _aggregate_per_column(rows: DataFrame, build_metrics: ColumnMetrics) -> DataFrame:
    def to_metrics_struct(field: StructField) -> Column:
        metrics = {"column_name": F.lit(field.name), **build_metrics(field)}
        return F.struct(*[value.alias(name) for name, value in metrics.items()])

    return rows.agg(
        F.array(*map(to_metrics_struct, rows.schema)).alias("lines")
    ).select(F.inline("lines"))
