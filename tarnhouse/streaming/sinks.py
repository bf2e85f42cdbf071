"""Streaming sinks for appends, overwrites, data quality validation and change data capture (CDC)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.operators.change_capture import ChangeFeed
from tarnhouse.operators.joins import matched_rows
from tarnhouse.operators.quality import (
    Rule,
    passes_rules,
    rule_metrics,
    drop_failed_units,
)
from tarnhouse.streaming.runs import configure_writer, await_queries, for_each_batch
from tarnhouse.tables import KeyedTable, Lake, VersionedTable
from tarnhouse.tables.lake import Batch


def stream_to_table(
    stream: DataFrame, lake: Lake, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table in the catalog, with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", lake.path(name))
    return configure_writer(writer, lake.progress(name), interval).toTable(
        lake.qualified(name)
    )


def drain_to_table(stream: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Append all of the stream's available data to a catalog table, and return the table."""
    await_queries(stream_to_table(stream, lake, name))
    lake.spark.catalog.refreshTable(lake.qualified(name))
    return lake.table(name)


def write_aggregate_stream(
    aggregate_df: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the table with the complete result of a streaming aggregation after each micro-batch."""
    table.create_if_absent(aggregate_df.schema)
    return for_each_batch(
        aggregate_df,
        lambda batch_df, _: table.overwrite(batch_df),
        checkpoint_dir,
        interval,
        "complete",
    )


def validate_stream(
    stream: DataFrame, rules: Sequence[Rule], lake: Lake, metrics_table: str
) -> DataFrame:
    """Write rule metrics per `source_file` to `metrics_table`, and return the stream of valid rows.

    A file that violates a fail rule is excluded entirely; other files are unaffected. Metrics are computed for all
    pending rows before any row is emitted, so batch boundaries within a file do not matter. The source must not receive
    new data between this call and the draining of its result, which holds for a bronze table written by the same job.
    """

    def write_metrics(batch_df: DataFrame, batch: Batch) -> None:
        lake.append_batch(
            rule_metrics(batch_df, rules, ["source_file"]), metrics_table, batch
        )

    lake.declare(metrics_table, rule_metrics(stream, rules, ["source_file"]).schema)
    await_queries(for_each_batch(stream, write_metrics, lake.progress(metrics_table)))
    valid_df = stream.filter(passes_rules(rules, "drop"))
    if all(rule.action != "fail" for rule in rules):
        return valid_df
    return drop_failed_units(valid_df, lake.table(metrics_table), "source_file")


def current_table(feed: ChangeFeed, lake: Lake, name: str) -> KeyedTable:
    """Return the current-state table maintained by `apply_changes`."""
    return KeyedTable(lake, name, feed.keys, feed.sequence, hidden=feed.sequence[1:])


def apply_changes(
    changes: DataFrame,
    feed: ChangeFeed,
    lake: Lake,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply CDC events to the table `name` as SCD Type 1. Each micro-batch writes only its latest change per key.

    Deleted keys are kept as tombstones. A late-arriving older change can neither overwrite a newer one nor restore a
    deleted key, and replaying a batch is idempotent.
    """
    table = current_table(feed, lake, name).create_if_absent(feed.marked(changes))
    return for_each_batch(
        feed.marked(changes),
        lambda batch_df, _: table.add(batch_df),
        lake.progress(name),
        interval,
    )


def apply_changes_scd2(
    changes: DataFrame,
    feed: ChangeFeed,
    lake: Lake,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply CDC events to the table `name` as SCD Type 2. Each version is valid over [`valid_from`, `valid_to`).

    A micro-batch writes its own validity periods and any existing ones it shortens. A period's `valid_to` can only
    decrease, so the minimum stored value is correct even if changes arrive out of order or more than once.
    """
    periods = feed.open_periods(changes)
    tiebreakers = feed.sequence[1:]
    table = KeyedTable(
        lake,
        name,
        (*feed.keys, "valid_from"),
        tiebreakers,
        hidden=tiebreakers,
        smallest=["valid_to"],
    )

    def apply_batch(batch_df: DataFrame, _: Batch) -> None:
        existing_periods = table.states(
            matched_rows(table.changes.read(), batch_df, feed.keys)
        )
        table.add(feed.closed_periods(batch_df, existing_periods))

    table.create_if_absent(periods)
    return for_each_batch(periods, apply_batch, lake.progress(name), interval)
