"""Joins and set comparisons that handle key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import all_not_null, column
from tarnhouse.operators.skew import HotKeys
from tarnhouse.session import is_auto_broadcast, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 100_000
ROWS_PER_JOIN_TASK = 1_000_000

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    like_left: DataFrame | None = None,
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, salting hot keys to spread them across tasks.

    Each row of a hot key gets a salt, and matching rows on the other side are replicated for every salt value. This
    covers hot keys in `left`, and also in `right` for inner joins. Unlike adaptive query execution, it does not depend
    on session configuration or on how well the skewed rows compress. Broadcast and streaming joins are not salted.

    Hot key detection is eager. If `left` is expensive, pass a cheaper DataFrame with the same keys as `like_left`.
    """
    is_inner, join_keys = how == "inner", list(keys)
    if (
        left.isStreaming
        or is_auto_broadcast(right)
        or (is_inner and is_auto_broadcast(left))
    ):
        return left.join(right, join_keys, how)

    left, right, salt_cols = _salt_hot_keys(
        left, right, keys, how, get_shuffle_partitions(left.sparkSession), like_left
    )
    return left.join(right, join_keys + salt_cols, how).drop(*salt_cols)


def size_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join two growing tables like `salted_join`, planning from eager row counts. `right` should be the smaller one.

    Spark plans by compressed size, so it may broadcast millions of rows through the driver or sort them in one task.
    This join broadcasts only at low row counts, and otherwise repartitions to at most about `ROWS_PER_JOIN_TASK` rows
    per task. Each task holds its partition of `right` in memory, so `right` should have no hot keys in non-inner joins.
    """
    right_count = right.count()
    if right_count <= BROADCAST_LIMIT_ROWS and is_auto_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)

    num_partitions = max(
        get_shuffle_partitions(left.sparkSession),
        math.ceil((left.count() + right_count) / ROWS_PER_JOIN_TASK),
    )
    left, right, salt_cols = _salt_hot_keys(left, right, keys, how, num_partitions)
    partition_cols = [*_coerce_join_keys(left, right, keys), *salt_cols]
    left = left.repartition(num_partitions, *partition_cols)
    right = right.repartition(num_partitions, *partition_cols)
    return left.join(right.hint("shuffle_hash"), [*keys, *salt_cols], how).drop(
        *salt_cols
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join a lookup table by broadcast if it fits the size limit, falling back to a salted join."""
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the uncompressed size of `rows` is within the broadcast limit."""
    size_bytes = rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def matched_rows(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in `other` (left semi join). Null keys never match."""
    return salted_join(
        rows, _deduplicate_join_keys(rows, other, keys), keys, "left_semi"
    ).select(rows.columns)


def unmatched_rows(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other` (left anti join), including all rows with a null key."""
    return salted_join(
        rows, _deduplicate_join_keys(rows, other, keys), keys, "left_anti"
    ).select(rows.columns)


def key_grid(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join two dimensions to produce every key combination for a dense report.

    The Cartesian product is intentional. `small_df` is broadcast if it fits the size limit.
    """
    return large_df.crossJoin(
        F.broadcast(small_df)
        if fits_broadcast(small_df)
        else small_df.hint("shuffle_replicate_nl")
    )


def compare_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the null-safe `union`, `minus` and `intersect` of two DataFrames, labelled by `set_name`.

    All three are computed with one scan of each side and one shuffle.
    """
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    membership = combined.groupBy(*left.columns).agg(
        F.max("_left").alias("_in_left"), F.min("_left").alias("_only_left")
    )
    left_set_name = F.when(F.col("_only_left"), "minus").when(
        F.col("_in_left"), "intersect"
    )
    return membership.select(
        F.explode(F.array_compact(F.array(F.lit("union"), left_set_name))).alias(
            "set_name"
        ),
        *left.columns,
    )


def _salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    num_partitions: int,
    like_left: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the keys that would overload a partition, and return both sides and the salt column names."""
    join_keys = _coerce_join_keys(left, right, keys)
    salt_cols = []
    left_hot_keys = HotKeys.find(
        left if like_left is None else like_left, join_keys, num_partitions
    )
    right_hot_keys = (
        HotKeys.find(right, join_keys, num_partitions)
        if how == "inner"
        else HotKeys(join_keys, {})
    )
    if left_hot_keys.lanes:
        left, right = _with_salt(left, right, left_hot_keys, "_left_lane")
        salt_cols.append("_left_lane")
    if right_hot_keys.lanes:
        right, left = _with_salt(right, left, right_hot_keys, "_right_lane")
        salt_cols.append("_right_lane")
    return left, right, salt_cols


def _coerce_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to their common type so that equal values hash identically on both sides."""
    return [
        column(key.name).cast(key.dataType)
        for key in left.select(*keys).union(right.select(*keys)).schema
    ]


def _with_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, hot_keys: HotKeys, name: str
) -> tuple[DataFrame, DataFrame]:
    return skewed_df.withColumn(
        name, hot_keys.one_lane(skewed_df)
    ), replicated_df.withColumn(name, hot_keys.every_lane())


def _deduplicate_join_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null keys of `other`, so that its hot keys cannot skew the join.

    Spark cannot broadcast the left side of a semi or anti join. If that side is the small one, its keys pre-filter
    the large `other` map-side, so only matching keys are shuffled.
    """
    left_keys = rows.select(*keys)
    right_keys = other.select(*keys).filter(all_not_null(keys))
    if is_auto_broadcast(left_keys) and not is_auto_broadcast(right_keys):
        right_keys = right_keys.join(left_keys, list(keys), "left_semi")
    return right_keys.distinct()
