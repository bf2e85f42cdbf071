"""Training, tuning and batch scoring. Every run records its parameters and metrics in the lake."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.encoding import EmptyTrainingSetError
from tarnhouse.operators.ranking import compute_roc_auc
from tarnhouse.plans.delay_model.cross_validation import cross_validate
from tarnhouse.plans.delay_model.dataset import (
    LABEL,
    MODEL_ROWS,
    build_gold_rows,
    store_model_rows,
)
from tarnhouse.plans.delay_model.model import DelayModel, TreeParams
from tarnhouse.plans.flights.gold import GOLD_EXPORT, run_flight_job
from tarnhouse.session import create_small_df
from tarnhouse.tables import Lake

log = logging.getLogger(__name__)

BASELINE_MODEL = "delay_model_baseline"
BEST_MODEL = "delay_model_best"

# Baseline hyperparameters and the search grid of depths and bin counts.
BASELINE_PARAMS = TreeParams(max_depth=3)
DEPTHS = (1, 2, 6, 10)
BIN_COUNTS = (20, 40, 80)

_RUNS = "delay_model_runs"
_TUNING_REPORT_SCHEMA = "max_depth int, max_bins int, cv_auc double, is_best boolean, test_auc double, full_auc double"


def list_runs(lake: Lake) -> list[dict]:
    """Return the parameters and metrics of all training, tuning and scoring runs, oldest first."""
    runs = lake.journal(_RUNS)
    return [runs.read(index) for index in range(len(runs))]


def train_baseline(
    lake: Lake, gold: DataFrame, setting: TreeParams = BASELINE_PARAMS
) -> DataFrame:
    """Fit and save the baseline tree, record its test ROC AUC, and return the full scored dataset."""
    dataset_df = store_model_rows(lake, gold).drop("fold")
    model = DelayModel.fit(dataset_df.filter("split = 'train'"), setting)
    model.save(lake, BASELINE_MODEL)
    scored_df = lake.save(model.score(dataset_df), "delay_baseline_scores")
    _record_run(
        lake,
        "train",
        **setting._asdict(),
        **_auc_by_subset(scored_df, test_auc=F.col("split") == "test"),
    )
    return scored_df


def tune(
    lake: Lake,
    gold: DataFrame,
    depths: Sequence[int] = DEPTHS,
    bin_counts: Sequence[int] = BIN_COUNTS,
) -> DataFrame:
    """Run a grid search on the training set only, refit and save the best model, and return a report of all trials.

    Ties are broken by lowest depth, then fewest bins.
    """
    dataset_df = store_model_rows(lake, gold)
    train_df = dataset_df.filter("split = 'train'")
    cv_aucs = cross_validate(train_df, depths, bin_counts)
    best_params = _select_best_params(cv_aucs)

    model = DelayModel.fit(train_df, best_params)
    model.save(lake, BEST_MODEL)
    metrics = _auc_by_subset(
        model.score(dataset_df), test_auc=F.col("split") == "test", full_auc=F.lit(True)
    )
    trials = [{**params._asdict(), "cv_auc": auc} for params, auc in cv_aucs.items()]
    _record_run(lake, "tune", **best_params._asdict(), **metrics, trials=trials)
    return _tuning_report(lake.spark, cv_aucs, **metrics)


def score_flights(lake: Lake, gold: DataFrame) -> DataFrame:
    """Overwrite the scores table using the saved best model, running tuning first if none exists."""
    if not DelayModel.is_saved(lake, BEST_MODEL):
        tune(lake, gold)
    scored_df = lake.save(DelayModel.load(lake, BEST_MODEL).score(gold), "delay_scores")
    _record_run(lake, "score", **_auc_by_subset(scored_df, full_auc=F.lit(True)))
    return scored_df


def run_delay_job(
    spark: SparkSession, flight_dir: str, weather_dir: str, output_dir: str
) -> DataFrame:
    """Run the end-to-end pipeline from flight and weather CSV files to a saved model, using a lake in `output_dir`.

    Return the gold rows with the model's scores, which are null if the training set is empty.
    """
    lake = Lake(spark, output_dir)
    run_flight_job(lake, flight_dir, weather_dir, weather_format="csv")
    gold = lake.table(GOLD_EXPORT)
    try:
        tune(lake, gold)
    except EmptyTrainingSetError:
        return _with_null_predictions(gold)
    return score_flights(lake, gold)


def delay_tree_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset row with its split and a depth-3 tree's prediction (null if the training set is empty)."""
    lake = Lake.scratch(spark)
    try:
        return train_baseline(lake, build_gold_rows(spark, data_dir))
    except EmptyTrainingSetError:
        return _with_null_predictions(lake.table(MODEL_ROWS).drop("fold"))


def delay_tree_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cross-validated ROC AUC of twelve parameter combinations, and the test AUC of the best one.

    All AUC values are null if there are too few rows to train on.
    """
    try:
        return tune(Lake.scratch(spark), build_gold_rows(spark, data_dir))
    except EmptyTrainingSetError:
        return _tuning_report(
            spark,
            {TreeParams(depth, bins): None for depth in DEPTHS for bins in BIN_COUNTS},
        )


def delay_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gold row with the best model loaded from storage. Scores are null if no model can be trained."""
    gold = build_gold_rows(spark, data_dir)
    try:
        return score_flights(Lake.scratch(spark), gold)
    except EmptyTrainingSetError:
        return _with_null_predictions(gold)


def _select_best_params(cv_aucs: Mapping[TreeParams, float | None]) -> TreeParams:
    return max(sorted(cv_aucs), key=lambda setting: cv_aucs[setting] or 0)


def _tuning_report(
    spark: SparkSession,
    cv_aucs: Mapping[TreeParams, float | None],
    test_auc: float | None = None,
    full_auc: float | None = None,
) -> DataFrame:
    best_result = {_select_best_params(cv_aucs): (True, test_auc, full_auc)}
    report_rows = [
        (*params, auc, *best_result.get(params, (False, None, None)))
        for params, auc in cv_aucs.items()
    ]
    return create_small_df(spark, report_rows, _TUNING_REPORT_SCHEMA)


def _with_null_predictions(df: DataFrame) -> DataFrame:
    log.warning("delay model: there are no rows to train on, so nothing is scored")
    return df.withColumns(
        {
            "probability": F.lit(None).cast("double"),
            "prediction": F.lit(None).cast("int"),
        }
    )


def _auc_by_subset(scored_df: DataFrame, **subsets: Column) -> dict[str, float | None]:
    """Compute the ROC AUC of `probability` for each named subset of rows."""
    scores = {
        name: F.when(condition, F.col("probability"))
        for name, condition in subsets.items()
    }
    return dict(
        compute_roc_auc(scored_df, LABEL, scores).select("score_name", "auc").collect()
    )


def _record_run(lake: Lake, job: str, **run_data) -> None:
    lake.journal(_RUNS).add(
        {"job": job, "at": datetime.now(UTC).isoformat(), **run_data}
    )
    log.info("delay model, %s: %s", job, run_data)
