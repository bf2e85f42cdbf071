"""Command-line interface with one subcommand per scheduled job or table maintenance operation."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tarnhouse.plans.delay_model import training
from tarnhouse.plans.devices.readings import (
    get_ingested_files,
    update_mean_heartrates,
    update_recording_counts,
)
from tarnhouse.plans.feeds.bronze import load_json_files
from tarnhouse.plans.feeds.definitions import STATUS_TIMESTAMP_THRESHOLD
from tarnhouse.plans.feeds.gold import run_feed_update, get_table_counts
from tarnhouse.plans.feeds.run_log import (
    UPDATE_LOG,
    get_latest_update_events,
    summarise_updates,
)
from tarnhouse.plans.flights.bronze import (
    BACKLOG_BATCH_BYTES,
    ingest_backlog,
    load_exports,
)
from tarnhouse.plans.flights.gold import GOLD_EXPORT, run_flight_job
from tarnhouse.plans.shop.loading import load_new_files
from tarnhouse.plans.shop.sales import write_sales
from tarnhouse.session import build_session
from tarnhouse.sources.datasets import BYTES_PER_BATCH
from tarnhouse.streaming.ingest import FORMATS, ingest_files
from tarnhouse.streaming.runs import await_queries
from tarnhouse.tables import Lake, maintenance

Job = Callable[[Lake, argparse.Namespace], object]

_MAX_DISPLAY_ROWS = 50
_MODEL_STEPS = {
    "train": training.train_baseline,
    "tune": training.tune,
    "score": training.score_flights,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarnhouse").setLevel(logging.INFO)
    spark = build_session(
        f"tarnhouse {options.command}", options.cores, dict(options.conf)
    )
    result = options.job(Lake(spark, options.lake, options.schema), options)
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarnhouse", description="Lakehouse jobs on PySpark."
    )
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--schema",
        help="the catalog schema of the tables; by default one named after the folder",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the submitted master",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting as name=value",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("bronze", _bronze).add_argument("csv_paths", nargs="+")
    add_command("ingest", _ingest, "folder", "table").add_argument(
        "--format", choices=FORMATS, required=True
    )
    add_command("backlog", _backlog, "csv_folder").add_argument(
        "--batch-bytes", type=int, default=BACKLOG_BATCH_BYTES
    )
    flights_parser = add_command("flights", _flights, "csv_folder", "weather_path")
    flights_parser.add_argument(
        "--weather-format", choices=("parquet", "csv"), default="parquet"
    )
    add_command("delays", _delays, "csv_folder", "weather_folder")
    add_command("model", _model).add_argument("step", choices=_MODEL_STEPS)
    add_command("model-runs", _model_runs)
    feeds_parser = add_command("feeds", _feeds, "landing")
    feeds_parser.add_argument(
        "--status-threshold", type=int, default=STATUS_TIMESTAMP_THRESHOLD
    )
    feeds_parser.add_argument(
        "--batch-size",
        default=BYTES_PER_BATCH,
        help="the most input in one batch, such as 512m",
    )
    add_command("updates", _updates).add_argument(
        "--latest", action="store_true", help="show the events of the last one"
    )
    add_command("sales", _sales, "message_folder", "prices_path")
    add_command("devices", _devices, "landing")
    add_command("sql", _sql, "query")
    add_command("history", _history, "table")
    add_command("details", _details, "table")
    add_command("restore", _restore, "table").add_argument("version", type=int)
    add_command("compact", _compact, "table").add_argument(
        "--cluster-by", nargs="+", metavar="COLUMN"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _bronze(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Load CSV exports into bronze tables with inferred types."""
    return load_exports(lake, options.csv_paths)


def _ingest(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Ingest new files from a directory into a table, with schema evolution for new columns."""
    await_queries(ingest_files(lake, options.folder, options.format, options.table))
    return lake.table(options.table)


def _backlog(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Ingest the backlog of flight CSV files in size-limited batches."""
    return ingest_backlog(lake, options.csv_folder, options.batch_bytes).orderBy(
        "batch_no", ascending=False
    )


def _flights(lake: Lake, options: argparse.Namespace) -> dict[str, int]:
    """Process flight CSV files and weather readings through bronze and silver into the gold export."""
    return run_flight_job(
        lake, options.csv_folder, options.weather_path, options.weather_format
    )


def _delays(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Run the end-to-end pipeline from flight and weather CSV files to a tuned model and scored flights."""
    return training.run_delay_job(
        lake.spark, options.csv_folder, options.weather_folder, options.lake
    )


def _model(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Train, tune or apply the delay model on the gold export."""
    return _MODEL_STEPS[options.step](lake, lake.table(GOLD_EXPORT))


def _model_runs(lake: Lake, options: argparse.Namespace) -> str:
    """Show the parameters and metrics of all model runs, one JSON line per run."""
    return "\n".join(map(json.dumps, training.list_runs(lake)))


def _feeds(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Update all feed tables from new JSON files in the customers, orders and statuses subdirectories."""
    loader = partial(
        load_json_files, lake, options.landing, batch_limit=options.batch_size
    )
    run_feed_update(lake, loader, options.status_threshold)
    return get_table_counts(lake)


def _updates(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Show the run history of the feed updates."""
    log_df = lake.table(UPDATE_LOG)
    if options.latest:
        return get_latest_update_events(log_df).orderBy("event_id")
    return summarise_updates(log_df).orderBy("started_at", ascending=False)


def _sales(lake: Lake, options: argparse.Namespace) -> dict[str, int]:
    """Load new Parquet files of shop messages and rebuild the enriched sales table."""
    messages_df = load_new_files(lake, options.message_folder)
    sales_df = write_sales(
        lake, messages_df, lake.spark.read.parquet(options.prices_path)
    )
    return {"messages": messages_df.count(), "sales": sales_df.count()}


def _devices(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Ingest new heart-rate files and update each device's recording count and mean heart rate."""
    update_recording_counts(lake, options.landing)
    update_mean_heartrates(lake, options.landing)
    return get_ingested_files(lake).orderBy("ingested_at", ascending=False)


def _sql(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Run a SQL query, resolving {name} placeholders to lake tables."""
    return lake.sql(options.query)


def _history(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Show the latest versions of a table."""
    return (
        lake.versioned(options.table)
        .history()
        .orderBy("table_version", ascending=False)
    )


def _details(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Show the number and size of a table's files."""
    return maintenance.get_storage_stats(lake.versioned(options.table))


def _restore(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Restore a table to an earlier version."""
    lake.versioned(options.table).restore(options.version)
    return _history(lake, options)


def _compact(
    lake: Lake, options: argparse.Namespace
) -> DataFrame | maintenance.CompactionResult:
    """Compact a table's small files, or rewrite the whole table in Z-order."""
    table = lake.versioned(options.table)
    if not options.cluster_by:
        return maintenance.compact(table)
    maintenance.cluster(table, options.cluster_by)
    return maintenance.get_storage_stats(table)
