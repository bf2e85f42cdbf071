"""Deterministic random samples and splits that depend only on the data and the seed.

Spark's `sample` and `randomSplit` depend on row order, so repartitioning or a task retry after executor loss changes
the result. Here each row gets a sampling key hashed from its values and its index among duplicate rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import column, row_count
from tarnhouse.intermediates import persisted
from tarnhouse.operators.skew import SAMPLE_SHARE, HotKeys, sample_key_hashes
from tarnhouse.session import get_shuffle_partitions

SAMPLING_KEY = "_ticket"
ROWS_PER_TASK = 500_000
_HOT_ROW_THRESHOLD = 64


def with_sampling_key(
    df: DataFrame, chunk_threshold: int = _HOT_ROW_THRESHOLD
) -> DataFrame:
    """Add the `SAMPLING_KEY` column, from which any number of independent random draws can be derived.

    Duplicate rows are counted and then exploded back out. A hot row with n > `chunk_threshold` copies is exploded in
    sqrt(n) chunks of sqrt(n) rows, distributed across the cluster. The input is scanned eagerly to plan the
    partitioning, and again to compute the result.
    """
    num_copies = F.col("_copies")
    chunk_start = F.col("_first")
    chunk_size = F.col("_chunk")
    cols = [column(name) for name in df.columns]
    regular_df, hot_df = (
        subset_df.groupBy(*cols).agg(row_count("_copies"))
        for subset_df in _split_hot_rows(df)
    )
    regular_df = regular_df.withColumns({"_chunk": num_copies, "_first": F.lit(0)})
    hot_df = hot_df.withColumn(
        "_chunk",
        F.when(num_copies > chunk_threshold, F.ceil(F.sqrt(num_copies))).otherwise(
            num_copies
        ),
    )
    hot_df = hot_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), num_copies - 1, chunk_size))
    )
    chunks_df = regular_df.unionByName(
        hot_df.repartition(get_shuffle_partitions(df.sparkSession), *cols, chunk_start)
    )
    indexed_df = chunks_df.withColumn(
        "_copy",
        F.explode(
            F.sequence(chunk_start, F.least(chunk_start + chunk_size, num_copies) - 1)
        ),
    )
    return indexed_df.select(*cols, F.xxhash64(*cols, "_copy").alias(SAMPLING_KEY))


def uniform_draw(purpose: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) per sampling key. Draws for different purposes or seeds are independent."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(purpose), F.lit(seed), SAMPLING_KEY), 11
    ) / float(1 << 53)


def in_sample(label_col: str, fractions: Mapping[object, float], seed: int) -> Column:
    """Return a stratified sampling predicate using per-label `fractions`. Unlisted labels are never sampled."""
    probability = F.lit(0.0)
    for label, fraction in fractions.items():
        probability = F.when(column(label_col).eqNullSafe(label), fraction).otherwise(
            probability
        )
    return uniform_draw("sample", seed) < probability


def assign_split(weights: Mapping[str, float], seed: int) -> Column:
    """Choose a split name from `weights` with probability proportional to its weight."""
    total_weight = sum(weights.values())
    draw = uniform_draw("split", seed)
    upper_bounds = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *[F.when(draw < bound / total_weight, name) for name, bound in upper_bounds]
    )


def random_split(
    df: DataFrame, weights: Mapping[str, float], seed: int, output_col: str = "split"
) -> DataFrame:
    """Add `output_col` with the name of the split assigned to each row."""
    return (
        with_sampling_key(df)
        .withColumn(output_col, assign_split(weights, seed))
        .drop(SAMPLING_KEY)
    )


def _split_hot_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return regular rows, hash-partitioned to at most about `ROWS_PER_TASK` per task, and hot rows, unshuffled.

    Most rows are unique, so aggregating them before a shuffle would hold a whole input split in memory, uncompressed.
    Hot rows have few distinct values and would overload one task if shuffled first. The sample only affects where a
    row is counted.
    """
    cols = [column(name) for name in df.columns]
    with persisted(sample_key_hashes(df, cols)) as sample_df:
        num_partitions = max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(sample_df.count() / SAMPLE_SHARE / ROWS_PER_TASK),
        )
        is_hot = HotKeys.of_sample(sample_df, cols, num_partitions).is_hot()
    return df.filter(~is_hot).repartition(num_partitions, *cols), df.filter(is_hot)
