"""Event logging and reporting for scheduled feed updates."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.session import create_small_df
from tarnhouse.sources.datasets import read_dataset
from tarnhouse.tables import Lake
from tarnhouse.tables.lake import Batch

UPDATE_LOG = "update_log"

_LOG_COLUMNS = """
    event_id bigint, event_time timestamp, event_type string,
    origin struct<update_id:string,flow_name:string>, severity string, message string
"""


class LoggedUpdate:
    """Context manager that buffers one update's events and writes them to the log table on exit, even on failure."""

    def __init__(self, lake: Lake):
        lake.declare(UPDATE_LOG, _LOG_COLUMNS)
        self._lake = lake
        self._update_id = str(uuid.uuid4())
        self._events: list[tuple] = []

    def __enter__(self) -> LoggedUpdate:
        self._note("create_update", None, "started")
        return self

    def __exit__(self, _type, error: BaseException | None, _traceback) -> None:
        self._note("update_progress", None, error or "completed")
        indexed = enumerate(self._events, self._lake.table(UPDATE_LOG).count())
        events = create_small_df(
            self._lake.spark,
            [(event_id, *event) for event_id, event in indexed],
            _LOG_COLUMNS,
        )
        self._lake.append_batch(
            events.coalesce(1), UPDATE_LOG, Batch(self._update_id, 0)
        )

    @contextmanager
    def flow(self, name: str) -> Iterator[None]:
        """Log the start and outcome of one flow within the update."""
        self._note("flow_progress", name, "started")
        try:
            yield
        except Exception as error:
            self._note("flow_progress", name, error)
            raise
        self._note("flow_progress", name, "completed")

    def _note(
        self, event_type: str, flow_name: str | None, outcome: str | BaseException
    ) -> None:
        origin = {"update_id": self._update_id, "flow_name": flow_name}
        severity = "INFO" if isinstance(outcome, str) else "ERROR"
        self._events.append(
            (datetime.now(UTC), event_type, origin, severity, str(outcome))
        )


def get_latest_update_events(log_df: DataFrame) -> DataFrame:
    """Return all events of the most recently created update, breaking ties by the highest event ID."""
    events = _get_update_events(log_df)
    create_events = events.filter(F.col("event_type") == "create_update")
    latest_update_id = create_events.select(
        F.max_by("update_id", F.struct("event_time", "event_id"))
    ).scalar()
    return events.filter(F.col("update_id") == latest_update_id)


def summarise_updates(log_df: DataFrame) -> DataFrame:
    """Return one row per update with its start and end times and its event, flow and error counts."""
    by_update = _get_update_events(log_df).groupBy("update_id")
    return by_update.agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        row_count("log_events"),
        F.count_distinct("flow_name").alias("flows"),
        F.count_if(F.col("severity") == "ERROR").alias("errors"),
    )


def latest_update_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events logged by the most recent feed update. Start here when debugging a failed update."""
    return get_latest_update_events(read_dataset(spark, data_dir, UPDATE_LOG))


def update_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed update history, with one row per update."""
    return summarise_updates(read_dataset(spark, data_dir, UPDATE_LOG))


def _get_update_events(log_df: DataFrame) -> DataFrame:
    events = log_df.select(
        "event_id",
        "event_time",
        "event_type",
        "origin.update_id",
        "origin.flow_name",
        "severity",
        "message",
    )
    return events.filter(F.isnotnull("update_id"))
