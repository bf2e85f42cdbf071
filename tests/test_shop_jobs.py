"""Test shop message ingestion, event schemas and table constraints."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tarnhouse.operators.quality import RuleViolation
from tarnhouse.operators.schemas import SchemaMismatch
from tarnhouse.plans.shop import event_tables, events, expected_sql, loading
from tarnhouse.sources.datasets import dataset_path
from tarnhouse.sources.json_text import parse_strictly
from tests.building import make_df, write_parquet_file
from tests.comparing import assert_matches_sql, assert_same_rows


def test_replace_accepts_any_schema_and_overwrite_enforces_table_schema(
    spark, lake, odd_dir
):
    messages_path = dataset_path(odd_dir, "shop_messages")
    prices_path = dataset_path(odd_dir, "item_prices")
    with pytest.raises(FileNotFoundError):
        loading.overwrite_messages(lake, messages_path)
    loading.replace_messages(lake, prices_path)
    loading.replace_messages(lake, messages_path)
    loading.overwrite_messages(lake, messages_path)
    with pytest.raises(SchemaMismatch):
        loading.overwrite_messages(lake, prices_path)
    assert_same_rows(
        loading.message_table(lake).read(), events.read_messages(spark, odd_dir)
    )


def test_append_does_not_deduplicate_messages(spark, lake):
    messages_df = make_df(
        spark,
        loading.MESSAGE_COLUMNS,
        [(None, b"abc", 0, 0, None), (None, None, 0, 1, None)],
    )
    loading.append_messages(lake, messages_df)
    assert_same_rows(
        loading.count_copies_by_offset(loading.append_messages(lake, messages_df)),
        [(0, 0, 2, 6), (0, 1, 2, 0)],
    )


def test_incremental_load_ingests_each_file_once(lake, tmp_path):
    for offset in (1, None, 3):
        if offset:
            write_parquet_file(
                tmp_path / "in",
                str(offset),
                loading.MESSAGE_COLUMNS,
                [(None, None, 0, offset, None)],
            )
        loaded_df = loading.load_new_files(lake, str(tmp_path / "in"))
    assert_same_rows(loaded_df.select("msg_offset", "load_run"), [(1, 1), (3, 3)])


def test_event_table_evolves_schema_and_rejects_inconsistent_event_date(
    spark, lake, small_dir
):
    events_df = event_tables.merge_events(lake, events.read_messages(spark, small_dir))
    assert set(events_df.columns) == {*events.EVENT_FIELDS, "event_date"}
    with pytest.raises(RuleViolation, match="event_date"):
        event_tables.event_table(lake).append(
            events_df.withColumn("event_date", F.date_add("event_date", 1))
        )


def test_constraints_are_enforced_on_clean_visits_and_cannot_be_added_to_raw_visits(
    spark, lake, odd_dir
):
    audit_df = event_tables.load_and_validate_visits(
        lake, events.read_messages(spark, odd_dir)
    )
    assert_matches_sql(audit_df, expected_sql.CONSTRAINT_OUTCOMES, odd_dir)
    assert lake.versioned("visits").version().constraints == {}
    clean_table = event_tables.constrained_visits_table(lake)
    for constraint, visit in {
        "date_validation": ("u", date(2019, 12, 31)),
        "user_id_not_null": (None, None),
    }.items():
        with pytest.raises(RuleViolation, match=constraint):
            clean_table.append(
                make_df(spark, "user_id string, event_date date", [visit])
            )
    assert clean_table.read().count() == audit_df.first().clean_rows


def test_inferred_and_declared_schemas_parse_same_values(spark, lake, small_dir):
    messages_df = events.read_messages(spark, small_dir)
    events.infer_event_schema(lake, messages_df)
    parsed_df = parse_strictly(
        messages_df,
        F.col("msg_value").cast("string"),
        events.load_inferred_event_schema(lake),
        "event",
    )
    fields = (
        "event.user_id",
        "event.geo.city",
        "event.items.item_id",
        "event.items.price_in_usd",
    )
    assert_same_rows(
        parsed_df.select(*fields), events.with_event(messages_df).select(*fields)
    )


def test_example_and_declared_schemas_give_same_types_and_null_counts(spark, odd_dir):
    column_stats = {
        row.column_name: row[1:]
        for row in events.messages_example_schema(spark, odd_dir).collect()
    }
    flat_events = events.messages_flat_events(spark, odd_dir).toArrow()
    for column in ("user_id", "device", "event_timestamp"):
        assert column_stats[column] == (
            events.EVENT_FIELDS[column],
            len(flat_events),
            flat_events[column].null_count,
        )
    assert column_stats["items"][0].startswith("array<struct<")
