"""Repartitioning and clustering for writes, so that downstream queries scan fewer files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from tarnhouse.functions.columns import column, quoted

# Rank bits per column beyond what the file count requires, in case other columns have low cardinality.
_EXTRA_BITS = 4


def repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Skewed partitions are split across tasks."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def repartition_by_z_order(
    df: DataFrame, columns: Sequence[str], num_files: int, row_id: Column
) -> DataFrame:
    """Range-partition into `num_files` roughly equal partitions along a Z-order curve over `columns`.

    Each column is mapped to its quantile rank, so skewed, sparse and string columns carry equal weight. Rank
    resolution grows with the file count. Rows with the same Z-value are ordered by their original values, with ties
    broken by `row_id`, a deterministic number that is unique per row and so splits runs of duplicates.
    """
    if not 0 < len(columns) < 64:
        raise ValueError("cluster by 1 to 63 columns")
    num_bits = min(
        math.ceil(math.log2(num_files) / len(columns)) + _EXTRA_BITS, 63 // len(columns)
    )
    rank_cols = [f"_rank_{axis}" for axis in range(len(columns))]
    ranked = df.withColumn("_tiebreak", F.xxhash64(row_id))
    for name, rank_col in zip(columns, rank_cols):
        ranked = _with_rank(
            ranked, name, _quantiles(df, name, 2**num_bits), num_bits, rank_col
        )
    z_value_sql = " + ".join(
        f"shiftleft(bigint(bit_get({rank_col}, {bit})), {bit * len(rank_cols) + axis})"
        for axis, rank_col in enumerate(rank_cols)
        for bit in range(num_bits)
    )
    z_value_df = ranked.withColumn("_place", F.expr(z_value_sql)).drop(*rank_cols)
    sort_cols = ["_place", *map(column, columns)]
    clustered = z_value_df.repartitionByRange(
        num_files, *sort_cols, "_tiebreak"
    ).sortWithinPartitions(*sort_cols)
    return clustered.drop("_place", "_tiebreak")


def _quantiles(df: DataFrame, value_col: str, num_quantiles: int) -> Column:
    """Return an ascending array of up to `num_quantiles` boundaries that split the column into equal-sized buckets."""
    values = df.select(column(value_col).alias("value")).dropna()
    if isinstance(values.schema[0].dataType, (NumericType, DateType, TimestampType)):
        probabilities = F.expr(
            f"cast(split('{' '.join(str(rank / num_quantiles) for rank in range(num_quantiles))}', ' ') AS array<double>)"
        )
        return values.select(
            F.approx_percentile("value", probabilities, 4 * num_quantiles)
        ).scalar()
    # Spark percentiles need numeric or temporal values, so use range partitioning to find boundaries for other types.
    ranges = values.repartitionByRange(num_quantiles, "value").groupBy(
        F.spark_partition_id()
    )
    return (
        ranges.agg(F.min("value").alias("value"))
        .select(F.sort_array(F.collect_list("value")))
        .scalar()
    )


def _with_rank(
    df: DataFrame, value_col: str, boundaries: Column, num_bits: int, rank_col: str
) -> DataFrame:
    """Add `rank_col`: the index of the last boundary at or below the value, scaled to `num_bits` bits. Nulls get 0.

    The binary search is unrolled into one projection per bit, which keeps it eligible for code generation.
    """
    df = df.withColumns({"_borders": boundaries, rank_col: F.lit(0)})
    for stride in (1 << bit for bit in reversed(range(num_bits))):
        increment_sql = f"if({quoted(value_col)} >= get(_borders, {rank_col} + {stride}), {stride}, 0)"
        df = df.withColumn(rank_col, F.col(rank_col) + F.expr(increment_sql))
    return df.withColumn(
        rank_col, F.expr(f"{rank_col} * {2**num_bits}L div greatest(size(_borders), 1)")
    ).drop("_borders")
