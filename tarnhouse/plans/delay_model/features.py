"""Delay features: category indexing, model-agnostic vector assembly and univariate evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.encoding import build_category_index, with_sparse_vectors
from tarnhouse.operators.ranking import compute_roc_auc
from tarnhouse.plans.delay_model.dataset import (
    CATEGORIES,
    LABEL,
    NUMBERS,
    build_gold_rows,
)
from tarnhouse.plans.weather.layers import MEASURES
from tarnhouse.tables import Lake


def delay_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature and the label by descending frequency."""
    return build_category_index(build_gold_rows(spark, data_dir), (*CATEGORIES, LABEL))


def delay_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows with all weather measurements, adding a sparse vector of one-hot and numeric features."""
    complete_df = Lake.scratch(spark).save(
        build_gold_rows(spark, data_dir).dropna(subset=MEASURES), "complete_gold"
    )
    return with_sparse_vectors(complete_df, CATEGORIES, NUMBERS)


def delay_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of the departure hour and each weather measurement; 0.5 is chance level."""
    return compute_roc_auc(
        build_gold_rows(spark, data_dir),
        LABEL,
        {name: F.col(name) for name in ("crsdephour", *MEASURES)},
    )
