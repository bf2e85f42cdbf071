"""Distributed prefix sums and ROC AUC that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tarnhouse.intermediates import checkpoint_to_storage
from tarnhouse.session import create_small_df


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows with the same non-null `group_col`.

    Rows are range-partitioned, then each partition is summed independently and offset by the preceding partitions'
    totals. The partitions are checkpointed because range boundaries are sampled, and both reads must see the same ones.
    """
    partitioned_df = df.repartitionByRange(F.col(group_col), *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned_df = checkpoint_to_storage(
        partitioned_df.withColumn("_value", value.cast("bigint"))
    )

    def sum_preceding(window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    totals_df = partitioned_df.groupBy(group_col, "_slice").agg(
        F.sum("_value").alias("_value")
    )
    offsets_df = totals_df.select(
        group_col,
        "_slice",
        sum_preceding(Window.partitionBy(group_col).orderBy("_slice")).alias("_offset"),
    )
    local_sums_df = partitioned_df.withColumn(
        output_col,
        sum_preceding(Window.partitionBy(group_col, "_slice").orderBy(*order_by)),
    )
    global_sums_df = local_sums_df.join(offsets_df, [group_col, "_slice"]).withColumn(
        output_col, F.col(output_col) + F.col("_offset")
    )
    return global_sums_df.select(*df.columns, output_col)


def compute_roc_auc(
    df: DataFrame, label_col: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC of each named score against a 0/1 label, ignoring other labels and null scores.

    AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties counting as half. It is
    null if either class is empty.
    """
    score_cols = [score.cast("double").alias(name) for name, score in scores.items()]
    unpivoted_df = df.filter(F.col(label_col).isin(0, 1)).unpivot(
        [label_col], score_cols, "score_name", "score"
    )
    score_counts = unpivoted_df.filter(F.isnotnull("score")).groupBy(
        "score_name", "score"
    )
    is_positive = F.col(label_col) == 1
    score_counts = score_counts.agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    names_df = create_small_df(
        df.sparkSession, [(name,) for name in scores], "score_name string"
    )
    return names_df.join(
        roc_auc_from_counts(score_counts, "score_name"), "score_name", "left"
    ).fillna(0, ["positives", "negatives"])


def roc_auc_from_counts(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute ROC AUC per group from the `positives` and `negatives` counts at each distinct `score`.

    Pairs are counted without being materialized.
    """
    ranked_df = with_exclusive_prefix_sum(
        counts_df, group_col, [F.asc("score")], F.col("negatives"), "below"
    )
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("below") + F.col("negatives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return ranked_df.groupBy(group_col).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(concordant_pairs, total_pairs).alias("auc"),
    )
