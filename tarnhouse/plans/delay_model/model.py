"""The delay model: a target encoder, bin edges and a decision tree that are fitted, saved and loaded together."""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import all_not_null
from tarnhouse.intermediates import persisted
from tarnhouse.operators.encoding import TargetEncoder
from tarnhouse.plans.delay_model.dataset import CATEGORIES, LABEL, NUMBERS, SPLIT_SEED
from tarnhouse.tables import Lake

# Categories share a bin only if their label rates differ by less than this. Caps the bin count at any cardinality.
_RATE_RESOLUTION = 1 / 4096

# Maps each feature to the ascending lower bounds of its bins, excluding the first bin.
BinEdges = Mapping[str, Sequence[float]]


class TreeParams(NamedTuple):
    max_depth: int
    max_bins: int = 32


def fit_bin_edges(
    train_df: DataFrame, encoder: TargetEncoder, bin_counts: Sequence[int]
) -> dict[int, BinEdges]:
    """Compute edges for each bin count. The count caps numeric quantile bins; categories are binned by label rate."""
    rate_buckets = (
        encoder.rates.groupBy("feature")
        .agg(F.collect_set(F.floor(F.col("rate") / _RATE_RESOLUTION)))
        .collect()
    )
    rate_bounds = {
        f"{name}_rate": [bucket * _RATE_RESOLUTION for bucket in buckets]
        for name, buckets in rate_buckets
    }
    probabilities = sorted(
        {i / num_bins for num_bins in bin_counts for i in range(num_bins)}
    )
    probabilities_sql = ", ".join(f"{probability}d" for probability in probabilities)
    quantile_row = train_df.selectExpr(
        *(
            f"approx_percentile(double({name}), array({probabilities_sql}))"
            for name in NUMBERS
        )
    ).first()
    feature_quantiles = {
        name: dict(zip(probabilities, values or [0.0] * len(probabilities)))
        for name, values in zip(NUMBERS, quantile_row)
    }

    def compute_edges(num_bins: int) -> BinEdges:
        numeric_bounds = {
            name: [quantiles[i / num_bins] for i in range(num_bins)]
            for name, quantiles in feature_quantiles.items()
        }
        lower_bounds = dict.fromkeys(encoder.outputs, ()) | rate_bounds | numeric_bounds
        return {name: sorted(set(values))[1:] for name, values in lower_bounds.items()}

    return {num_bins: compute_edges(num_bins) for num_bins in bin_counts}


def cut_points(edges: Sequence[float]) -> Sequence[float]:
    """Return `edges`, or a sentinel split point if there are none, because Spark requires at least two bins."""
    return edges or [sys.float_info.max]


def with_features(encoded_df: DataFrame, bin_edges: BinEdges) -> DataFrame:
    """Add a `features` vector of bin indices, with NaN for missing numeric values. Categories are marked as nominal."""
    splits = [[-math.inf, *cut_points(edges), math.inf] for edges in bin_edges.values()]
    bin_cols = [f"{name}_bin" for name in bin_edges]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(bin_edges),
        outputCols=bin_cols,
        handleInvalid="keep",
    )
    annotated_cols = []
    for name, edges in bin_edges.items():
        ml_attr = (
            {"type": "numeric"}
            if name in NUMBERS
            else {"type": "nominal", "num_vals": len(edges) + 1}
        )
        annotated_cols.append(
            F.col(f"{name}_bin").alias(f"{name}_bin", metadata={"ml_attr": ml_attr})
        )
    assembler = VectorAssembler(
        inputCols=bin_cols, outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(
        bucketizer.transform(encoded_df).select(*encoded_df.columns, *annotated_cols)
    ).drop(*bin_cols)


def fit_tree(
    train_df: DataFrame, bin_edges: BinEdges, max_depth: int
) -> DecisionTreeRegressionModel:
    """Fit a regression tree on encoded rows to predict the fraction of delayed flights in each leaf.

    On a 0/1 label, a regression tree makes the same splits as a Gini classifier. Spark's classifier would then merge
    sibling leaves that predict the same class, losing the difference between their probabilities.
    """
    max_bins = max(map(len, bin_edges.values())) + 2
    regressor = DecisionTreeRegressor(
        labelCol=LABEL, maxDepth=max_depth, maxBins=max_bins, seed=SPLIT_SEED
    )
    return regressor.setPredictionCol("late_share").fit(
        with_features(train_df, bin_edges)
    )


@dataclass(frozen=True)
class DelayModel:
    encodings: TargetEncoder
    borders: BinEdges
    tree: DecisionTreeRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame, params: TreeParams) -> DelayModel:
        """Fit the encoder, bin edges and tree using only `train_df`."""
        encoder = TargetEncoder.learn(train_df, CATEGORIES, LABEL)
        [bin_edges] = fit_bin_edges(train_df, encoder, [params.max_bins]).values()
        with persisted(
            encoder.encode(train_df).select(*bin_edges, LABEL)
        ) as encoded_df:
            return cls(
                encoder, bin_edges, fit_tree(encoded_df, bin_edges, params.max_depth)
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the delay `probability` and a 0/1 `prediction`. Both are null if any numeric feature is missing."""
        scored_df = self.tree.transform(
            with_features(self.encodings.encode(df), self.borders)
        )
        scored_df = scored_df.select(
            *df.columns,
            F.when(all_not_null(NUMBERS), F.col("late_share")).alias("probability"),
        )
        return scored_df.withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )

    def save(self, lake: Lake, name: str) -> None:
        """Save the model as `name`, replacing the previous version only after all artifacts are written."""
        version_id = uuid.uuid4().hex
        self.encodings.rates.write.parquet(f"{lake.path(name)}/{version_id}/rates")
        self.tree.save(f"{lake.path(name)}/{version_id}/tree")
        lake.journal(name).add(
            {
                "folder": version_id,
                "overall_rate": self.encodings.overall,
                "borders": self.borders,
            }
        )

    @classmethod
    def is_saved(cls, lake: Lake, name: str) -> bool:
        return len(lake.journal(name)) > 0

    @classmethod
    def load(cls, lake: Lake, name: str) -> DelayModel:
        """Load the latest model saved as `name`."""
        metadata = lake.journal(name).latest()
        if metadata is None:
            raise FileNotFoundError(f"there is no model at {lake.path(name)}")
        model_dir = f"{lake.path(name)}/{metadata['folder']}"
        encoder = TargetEncoder(
            CATEGORIES,
            lake.spark.read.parquet(f"{model_dir}/rates"),
            metadata["overall_rate"],
        )
        return cls(
            encoder,
            metadata["borders"],
            DecisionTreeRegressionModel.load(f"{model_dir}/tree"),
        )
