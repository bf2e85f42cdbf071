"""Cross-validation over tree depths and bin counts, reusing one fit for all depths.

Trees grow level by level, so a shallow tree is a truncated deep tree. Only the deepest tree is fitted for each fold and
bin count. A single pass counts the rows in its leaves, and every shallower tree is evaluated from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.intermediates import checkpoint_to_storage, persisted
from tarnhouse.operators.encoding import TargetEncoder
from tarnhouse.operators.ranking import roc_auc_from_counts
from tarnhouse.plans.delay_model.dataset import CATEGORIES, FOLDS, LABEL
from tarnhouse.plans.delay_model.model import TreeParams, fit_bin_edges
from tarnhouse.plans.delay_model.trial_trees import CandidateTrees
from tarnhouse.session import run_concurrently, create_small_df


def cross_validate(
    training: DataFrame, depths: Sequence[int], bin_counts: Sequence[int]
) -> dict[TreeParams, float | None]:
    """Return the mean held-out ROC AUC of each parameter combination, using the `fold` column of `training`.

    A fold whose held-out rows are missing a class has no AUC and is excluded from the mean.
    """
    fold_jobs = [
        partial(_held_out_scores, training, fold, depths, bin_counts)
        for fold in range(FOLDS)
    ]
    counts_df = reduce(
        DataFrame.unionByName, run_concurrently(training.sparkSession, fold_jobs)
    )
    mean_auc_df = (
        roc_auc_from_counts(counts_df, "trial")
        .groupBy("trial.max_depth", "trial.max_bins")
        .avg("auc")
    )
    auc_by_params = {
        TreeParams(depth, bins): auc for depth, bins, auc in mean_auc_df.collect()
    }
    return {
        TreeParams(depth, bins): auc_by_params.get((depth, bins))
        for depth in depths
        for bins in bin_counts
    }


def _held_out_scores(
    training: DataFrame, fold: int, depths: Sequence[int], bin_counts: Sequence[int]
) -> DataFrame:
    """Fit on the other folds, then count delayed and on-time flights in `fold` per parameter combination and score."""
    spark = training.sparkSession
    df = training.withColumn("held_out", F.col("fold") == fold)
    encoder = TargetEncoder.learn(df.filter("NOT held_out"), CATEGORIES, LABEL)
    trees = CandidateTrees(
        fit_bin_edges(df.filter("NOT held_out"), encoder, bin_counts)
    )
    with persisted(trees.binned(encoder.encode(df))) as binned_df:
        trees.grow(binned_df, max(depths))
        leaf_ancestors = [
            (node.max_bins, leaf_id, depth, node.lineage[: depth + 1][-1])
            for leaf_id, node in enumerate(trees.nodes)
            if node.feature is None
            for depth in depths
        ]
        leaf_ancestors = create_small_df(
            spark, leaf_ancestors, "max_bins int, leaf int, max_depth int, node int"
        )
        leaf_counts_df = trees.leaf_counts(binned_df).join(leaf_ancestors, "leaf")
        delayed_count = F.sum("late_in_training")
        on_time_count = F.sum("punctual_in_training")
        node_scores_df = leaf_counts_df.groupBy("max_depth", "max_bins", "node").agg(
            (delayed_count / (delayed_count + on_time_count)).alias("score"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
        score_groups = node_scores_df.groupBy(
            F.struct(F.lit(fold).alias("fold"), "max_depth", "max_bins").alias("trial"),
            "score",
        )
        return checkpoint_to_storage(
            score_groups.agg(
                F.sum("positives").alias("positives"),
                F.sum("negatives").alias("negatives"),
            )
        )
