"""Event tables with insert-only merges, a generated date column and check constraints."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.times import utc_date_sql
from tarnhouse.intermediates import staged
from tarnhouse.operators.quality import (
    RuleViolation,
    audit_constraints,
    satisfies_constraints,
)
from tarnhouse.plans.shop.events import (
    PARTITION_OFFSET_COLUMNS,
    parse_events,
    read_messages,
)
from tarnhouse.plans.shop.loading import CUTOFF_TIMESTAMP, sent_before
from tarnhouse.tables import Lake, VersionedTable
from tarnhouse.tables.changes import insert_unmatched

log = logging.getLogger(__name__)

EVENT_DATE = utc_date_sql("event_timestamp")

INITIAL_EVENT_COLUMNS = "user_id string, device string, event_name string, traffic_source string, event_timestamp bigint, event_date date"

CONSTRAINTS = {
    "date_validation": "event_date >= DATE '2020-01-01'",
    "user_id_not_null": "user_id IS NOT NULL",
}


def event_table(lake: Lake) -> VersionedTable:
    """Get or create the events table. `event_date` is a generated column, so mismatched values are rejected."""
    return lake.versioned("events").create_if_absent(
        INITIAL_EVENT_COLUMNS, generated={"event_date": EVENT_DATE}
    )


def merge_events(lake: Lake, messages: DataFrame) -> DataFrame:
    """Run an insert-only merge on user ID and event timestamp, evolving the schema to include new fields."""
    table = event_table(lake)
    with staged(parse_events(messages).drop(*PARTITION_OFFSET_COLUMNS)) as events:
        insert_unmatched(
            table, events, ["user_id", "event_timestamp"], merge_schema=True
        )
    return table.read()


def constrained_visits_table(lake: Lake) -> VersionedTable:
    """Return the table populated by `load_and_validate_visits`. Writes that violate `CONSTRAINTS` fail."""
    return lake.versioned("visits_clean")


def load_and_validate_visits(lake: Lake, messages: DataFrame) -> DataFrame:
    """Store the user and date of every event, then copy the valid rows to a table that enforces the constraints.

    Returns the violation count for each constraint across all stored visits.
    """
    events = parse_events(messages, "user_id", "event_timestamp")
    visits_table = lake.versioned("visits").replace(
        events.select("user_id", F.expr(EVENT_DATE).alias("event_date"))
    )
    for name, condition in CONSTRAINTS.items():
        try:
            visits_table.add_constraints({name: condition})
        except RuleViolation as exc:
            log.warning("%s stays off for the table of all visits: %s", name, exc)
    constrained_visits_table(lake).replace(
        visits_table.read().filter(satisfies_constraints(CONSTRAINTS))
    ).add_constraints(CONSTRAINTS)
    return audit_constraints(visits_table.read(), CONSTRAINTS)


def events_merge_generated_date(
    spark: SparkSession, data_dir: str, moment: datetime = CUTOFF_TIMESTAMP
) -> DataFrame:
    """Load events sent before `moment`, merge the full topic skipping existing events, and return the table."""
    lake = Lake.scratch(spark)
    messages = read_messages(spark, data_dir)
    initial_columns = event_table(lake).version().schema.names
    merge_events(lake, messages.filter(sent_before(moment)))
    return merge_events(lake, messages).select(
        *initial_columns, "user_first_touch_timestamp"
    )
