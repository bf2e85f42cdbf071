"""Tests for the delay model: sampling, leaf probabilities, held-out accuracy and model persistence."""

import logging
import math
from itertools import product
from statistics import mean
from unittest.mock import create_autospec

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tarnhouse.plans.delay_model import training
from tarnhouse.plans.delay_model.cross_validation import cross_validate
from tarnhouse.plans.delay_model.dataset import (
    CATEGORIES,
    FOLDS,
    NUMBERS,
    delay_stratified_sample,
    delay_train_test_split,
    build_gold_rows,
    store_model_rows,
)
from tarnhouse.plans.delay_model.features import delay_feature_vectors, delay_roc_area
from tarnhouse.plans.delay_model.model import DelayModel, TreeParams, with_features
from tarnhouse.plans.delay_model.trial_trees import CandidateTrees
from tarnhouse.sources.datasets import dataset_path, read_dataset
from tarnhouse.tables import Lake
from tests.comparing import assert_same_rows


def area_under_roc(scored_df):
    """Compute ROC AUC by comparing the scores of every pair of delayed and on-time flights."""
    pdf = scored_df.select("depdel15", "probability").dropna().toArrow().to_pandas()
    delayed, on_time = (
        pdf.probability[pdf.depdel15 == label].to_numpy() for label in (1, 0)
    )
    return mean(
        float((score > on_time).mean() + (score == on_time).mean() / 2)
        for score in delayed
    )


def is_within_sampling_tolerance(sample_count, total_count, fraction):
    return abs(sample_count - fraction * total_count) <= 3 * math.sqrt(total_count)


@pytest.fixture(scope="module")
def gold(spark, medium_dir):
    return Lake.scratch(spark).save(build_gold_rows(spark, medium_dir), "gold")


@pytest.fixture(scope="module")
def tuned(spark, gold):
    lake = Lake.scratch(spark)
    return lake, training.tune(lake, gold).collect()


def test_stratified_sample_keeps_delayed_flights_and_downsamples_on_time_flights(
    spark, odd_dir, caplog
):
    gold = build_gold_rows(spark, odd_dir)
    with caplog.at_level(logging.INFO, "tarnhouse"):
        sample_df = delay_stratified_sample(spark, odd_dir)
    before, after = (
        dict(df.groupBy("depdel15").count().collect()) for df in (gold, sample_df)
    )
    assert set(after) == {0, 1} < set(before)
    assert after[1] == before[1] and is_within_sampling_tolerance(
        after[0], before[0], 0.3
    )
    assert f"label 0: {before[0]} rows before sampling, {after[0]} after" in caplog.text
    assert sample_df.exceptAll(gold).isEmpty()
    assert_same_rows(delay_stratified_sample(spark, odd_dir), sample_df)


def test_train_test_split_assigns_all_rows_with_same_ratio_per_label(spark, odd_dir):
    split_df = delay_train_test_split(spark, odd_dir)
    assert_same_rows(split_df.drop("split"), build_gold_rows(spark, odd_dir))
    for _, train_count, total_count in (
        split_df.groupBy("depdel15")
        .agg(F.count_if(F.col("split") == "train"), F.count("*"))
        .collect()
    ):
        assert is_within_sampling_tolerance(train_count, total_count, 0.7)


def test_feature_vectors_match_mllib_encoders(spark, small_dir):
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORIES] for suffix in ("index", "block")
    )
    stages = [
        StringIndexer(inputCols=list(CATEGORIES), outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(inputCols=[*one_hot_cols, *NUMBERS], outputCol="expected"),
    ]
    features_df = delay_feature_vectors(spark, small_dir)
    for row in (
        Pipeline(stages=stages).fit(features_df).transform(features_df).collect()
    ):
        assert SparseVector(row.vector_size, row.positions, row.weights) == row.expected


def test_single_predictor_auc_matches_mllib_evaluator(spark, small_dir):
    gold = build_gold_rows(spark, small_dir)
    evaluator = BinaryClassificationEvaluator(
        labelCol="depdel15", rawPredictionCol="score", numBins=0
    )
    for row in delay_roc_area(spark, small_dir).collect():
        scored_df = gold.select(
            "depdel15", F.col(row.score_name).cast("double").alias("score")
        ).dropna()
        assert row.auc == pytest.approx(evaluator.evaluate(scored_df))


def test_baseline_probability_equals_training_delay_rate_per_leaf(lake, gold):
    scored_df = training.train_baseline(lake, gold)
    assert_same_rows(
        scored_df.select(gold.columns), gold.dropna().where("depdel15 IN (0, 1)")
    )
    leaves = (
        scored_df.where("split = 'train'")
        .groupBy("probability", "prediction")
        .avg("depdel15")
        .collect()
    )
    assert 2 < len(leaves) <= 8
    for probability, prediction, delay_rate in leaves:
        assert probability == pytest.approx(delay_rate) and prediction == (
            probability > 0.5
        )
    [run] = training.list_runs(lake)
    assert run["test_auc"] == pytest.approx(
        area_under_roc(scored_df.where("split = 'test'"))
    )
    assert run["test_auc"] >= 0.6
    input_df = scored_df.drop("probability", "prediction")
    assert_same_rows(
        DelayModel.load(lake, training.BASELINE_MODEL).score(input_df), scored_df
    )


def test_categorical_features_are_unordered_and_not_limited_by_max_bins(spark):
    """Alternating airports are delayed on Mondays, although the overall delay rate rises linearly with airport ID."""
    df = spark.range(8000).selectExpr("id % 8 AS airport", "id div 8 AS flight")
    label_expr = "int(if(flight < 100, airport % 2 = 1, flight < 700 + 20 * airport - 100 * (airport % 2))) AS depdel15"
    constant_cols = {
        **dict.fromkeys(CATEGORIES, F.lit("x")),
        **dict.fromkeys(NUMBERS, F.lit(0)),
    }
    varying_cols = {
        "originairportcode": F.expr("string(airport)"),
        "dayofweek": F.expr("if(flight < 100, 1, 2)"),
    }
    df = df.withColumns(constant_cols | varying_cols).selectExpr("*", label_expr)
    scored_df = DelayModel.fit(df, TreeParams(max_depth=3, max_bins=20)).score(df)
    assert scored_df.where("dayofweek = 1 AND probability != depdel15").isEmpty()
    assert (
        len(
            DelayModel.fit(df, TreeParams(max_depth=1, max_bins=2)).borders[
                "originairportcode_rate"
            ]
        )
        == 7
    )


def test_cross_validation_matches_separate_fits_per_fold_and_params(
    spark, lake, small_dir
):
    df = store_model_rows(lake, build_gold_rows(spark, small_dir))
    auc_by_params = cross_validate(df, depths=(1, 5), bin_counts=(4, 20))

    def compute_held_out_auc(params, fold):
        model = DelayModel.fit(df.where(F.col("fold") != fold), params)
        return area_under_roc(model.score(df.where(F.col("fold") == fold)))

    for params in (TreeParams(1, 4), TreeParams(5, 20)):
        assert auc_by_params[params] == pytest.approx(
            mean(compute_held_out_auc(params, fold) for fold in range(FOLDS))
        )


def test_candidate_trees_share_data_passes_and_match_leaves_of_separate_fits(
    spark, lake, small_dir, monkeypatch
):
    df = store_model_rows(lake, build_gold_rows(spark, small_dir)).withColumn(
        "held_out", F.lit(False)
    )
    models = {bins: DelayModel.fit(df, TreeParams(10, bins)) for bins in (7, 80)}
    trees = CandidateTrees({bins: model.borders for bins, model in models.items()})
    binned_df = lake.save(trees.binned(models[7].encodings.encode(df)), "binned")
    map_in_arrow_spy = create_autospec(
        type(binned_df).mapInArrow, side_effect=type(binned_df).mapInArrow
    )
    monkeypatch.setattr(type(binned_df), "mapInArrow", map_in_arrow_spy)
    trees.grow(binned_df, 10)
    assert map_in_arrow_spy.call_count == 10
    leaves = (
        trees.leaf_counts(binned_df)
        .select("leaf", "punctual_in_training", "late_in_training")
        .collect()
    )
    for bins, model in models.items():
        predictions_df = model.tree.setLeafCol("leaf").transform(
            with_features(model.encodings.encode(df), model.borders)
        )
        expected = (
            predictions_df.groupBy("leaf")
            .agg(F.sum(1 - F.col("depdel15")), F.sum("depdel15"))
            .drop("leaf")
        )
        assert_same_rows(
            [
                tuple(counts)
                for leaf, *counts in leaves
                if trees.nodes[leaf].max_bins == bins
            ],
            expected,
        )


def test_tuning_reports_full_grid_and_evaluates_only_best_model_on_test_set(tuned):
    lake, report = tuned
    assert [row[:2] for row in report] == list(product((1, 2, 6, 10), (20, 40, 80)))
    best = min(report, key=lambda row: (-row.cv_auc, row.max_depth, row.max_bins))
    assert best.is_best and min(best.cv_auc, best.test_auc, best.full_auc) >= 0.6
    assert {row[3:] for row in report if row != best} == {(False, None, None)}
    assert training.list_runs(lake)[0]["max_depth"] == best.max_depth


def test_scoring_uses_saved_model_and_skips_only_rows_with_missing_measurements(
    tuned, gold
):
    lake, report = tuned
    scored_df = training.score_flights(lake, gold)
    assert [run["job"] for run in training.list_runs(lake)] == ["tune", "score"]
    assert_same_rows(scored_df.select(gold.columns), gold)
    assert_same_rows(
        scored_df.dropna(subset=["probability"]).select(gold.columns), gold.dropna()
    )
    [auc_before_save] = [row.full_auc for row in report if row.is_best]
    assert area_under_roc(scored_df) == pytest.approx(auc_before_save)
    assert training.list_runs(lake)[-1]["full_auc"] == pytest.approx(auc_before_save)


def test_unseen_airports_and_carriers_are_scored(tuned, gold):
    unseen_df = gold.dropna().withColumns(
        {"originairportcode": F.lit("NEW"), "carrier": F.lit("")}
    )
    scored_df = DelayModel.load(tuned[0], training.BEST_MODEL).score(unseen_df)
    assert scored_df.where("probability BETWEEN 0 AND 1").count() == unseen_df.count()


def test_scoring_runs_tuning_when_no_saved_model_exists(spark, odd_dir):
    scored_df = training.delay_batch_scoring(spark, odd_dir)
    assert_same_rows(
        scored_df.drop("probability", "prediction"), build_gold_rows(spark, odd_dir)
    )


def test_empty_training_set_and_missing_model_raise_errors(lake, gold):
    with pytest.raises(ValueError, match="no labelled rows"):
        training.train_baseline(lake, gold.limit(0))
    with pytest.raises(FileNotFoundError):
        DelayModel.load(lake, training.BEST_MODEL)


def test_queries_return_no_scores_and_null_auc_for_empty_input(
    spark, small_dir, tmp_path
):
    for name in ("flight_delays", "airport_weather"):
        read_dataset(spark, small_dir, name).limit(0).write.parquet(
            dataset_path(str(tmp_path), name)
        )
    for query in (training.delay_tree_train, training.delay_batch_scoring):
        scored_df = query(spark, str(tmp_path))
        assert scored_df.isEmpty() and scored_df.dtypes[-2:] == [
            ("probability", "double"),
            ("prediction", "int"),
        ]
    report = training.delay_tree_tuning(spark, str(tmp_path)).collect()
    assert [row[2:] for row in report] == [(None, True, None, None)] + [
        (None, False, None, None)
    ] * 11
