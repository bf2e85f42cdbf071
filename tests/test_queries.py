"""Tests that compare every query expressible in SQL with its DuckDB reference query, on edge-case datasets."""

import pytest

from tarnhouse.operators import joins, skew
from tarnhouse.plans.delay_model import expected_sql as model_sql
from tarnhouse.plans.delay_model import features
from tarnhouse.plans.devices import expected_sql as devices_sql
from tarnhouse.plans.devices import rescue
from tarnhouse.plans.feeds import audits as feed_audits
from tarnhouse.plans.feeds import customer_history, run_log, silver, titles
from tarnhouse.plans.feeds import expected_sql as feeds_sql
from tarnhouse.plans.feeds import gold as feed_gold
from tarnhouse.plans.flights import (
    carriers,
    departure_hours,
    gold,
    layouts,
    messaging,
    reports,
    upkeep,
)
from tarnhouse.plans.flights import expected_sql as flights_sql
from tarnhouse.plans.shop import baskets, event_tables, events, loading, sales
from tarnhouse.plans.shop import expected_sql as shop_sql
from tarnhouse.plans.weather import audits as weather_audits
from tarnhouse.plans.weather import expected_sql as weather_sql
from tarnhouse.plans.weather import layers, streams
from tests.comparing import assert_matches_sql, collect_rows, run_sql

EXPECTED_SQL = {
    gold.flights_silver: flights_sql.COMPLETE_FLIGHTS,
    gold.flights_weather_gold: flights_sql.FLIGHTS_WITH_WEATHER,
    reports.flights_per_month: flights_sql.FLIGHTS_PER_MONTH,
    reports.busiest_airport_months: flights_sql.FLIGHTS_PER_AIRPORT_AND_MONTH,
    reports.top_delay_airports: flights_sql.TEN_MOST_DELAYED_AIRPORTS,
    reports.delayed_routes: flights_sql.DELAYS_PER_ROUTE,
    reports.airport_delay_stats: flights_sql.DELAY_RANGE_PER_AIRPORT,
    reports.late_departures_by_origin: flights_sql.ALL_DELAYS,
    reports.summer_delays_by_origin: flights_sql.SUMMER_DELAYS,
    reports.delay_label_audit: flights_sql.LABEL_SHARES,
    reports.flights_with_airport_entry: flights_sql.FLIGHTS_WITH_AIRPORTS,
    reports.airports_with_departures: flights_sql.DEPARTURES_PER_LISTED_AIRPORT,
    reports.airport_hour_coverage: flights_sql.HOURLY_COVERAGE,
    reports.carrier_airport_month_grid: flights_sql.CARRIER_AIRPORT_MONTHS,
    departure_hours.departure_hour_row_function: flights_sql.DEPARTURE_HOURS,
    departure_hours.departure_hour_batch_function: flights_sql.DEPARTURE_HOURS,
    layouts.flights_bronze_partitioned: flights_sql.DELAY_PER_DAY,
    layouts.flights_partition_overwrite: flights_sql.DAYS_AFTER_JULY_CORRECTION,
    layouts.flights_pruned_day_delays: flights_sql.ONE_DAY_DELAYS,
    layouts.flights_zorder_cluster: flights_sql.ALL_FLIGHTS,
    layouts.flights_layout_comparison: flights_sql.QUERY_COUNTS_PER_LAYOUT,
    carriers.flights_update_carriers: flights_sql.RENAMED_CARRIERS,
    carriers.flights_time_travel: flights_sql.CARRIERS_PER_VERSION,
    carriers.flights_table_history: flights_sql.VERSION_HISTORY,
    carriers.flights_clone_and_delete: flights_sql.CARRIERS_IN_SOURCE_AND_COPY,
    upkeep.flights_add_column: flights_sql.FLIGHTS_WITH_EMPTY_COLUMN,
    messaging.flights_message_relay: flights_sql.ALL_FLIGHTS,
    layers.weather_bronze_typed: weather_sql.TYPED_READINGS,
    layers.weather_silver: weather_sql.CLEAN_READINGS,
    weather_audits.weather_value_audit: weather_sql.RAW_MEASURE_VALUES,
    weather_audits.weather_profile_exact: weather_sql.COLUMN_PROFILES,
    streams.weather_stream_airport_counts: weather_sql.READINGS_PER_AIRPORT,
    features.delay_category_index: model_sql.CATEGORY_INDEXES,
    features.delay_feature_vectors: model_sql.FEATURE_VECTORS,
    features.delay_roc_area: model_sql.SINGLE_PREDICTOR_AUCS,
    silver.customers_bronze_clean: feeds_sql.VALID_CHANGES,
    silver.customers_validity_history: feeds_sql.CUSTOMER_PERIODS,
    silver.customers_silver_cdc: feeds_sql.CURRENT_CUSTOMERS,
    silver.orders_silver: feeds_sql.VALID_ORDERS,
    silver.status_silver: feeds_sql.RECENT_STATUSES,
    feed_gold.customer_counts_by_state: feeds_sql.CUSTOMERS_PER_STATE,
    feed_gold.orders_by_date: feeds_sql.ORDERS_PER_DAY,
    feed_gold.subscribed_order_emails: feeds_sql.SUBSCRIBED_ORDERS,
    feed_gold.email_updates: feeds_sql.STATUS_EMAILS,
    feed_audits.feed_expectation_metrics: feeds_sql.RULE_METRICS,
    feed_audits.feed_update_gate: feeds_sql.FILE_AUDIT_RESULTS,
    feed_audits.changes_of_ordering_customers: feeds_sql.CHANGES_OF_BUYERS,
    feed_audits.orders_without_status: feeds_sql.ORDERS_WITHOUT_STATUS,
    feed_audits.customer_id_sets: feeds_sql.CUSTOMER_ID_SETS,
    customer_history.customers_cdc_backfill: feeds_sql.CUSTOMER_SNAPSHOT,
    customer_history.customers_merge_upsert: feeds_sql.MERGED_CUSTOMERS,
    customer_history.customers_as_of: feeds_sql.PAST_CUSTOMERS,
    customer_history.customers_restore_changes: feeds_sql.ROLLBACK_ACTIONS,
    titles.customer_titles_sql_function: feeds_sql.TITLED_NAMES,
    run_log.latest_update_events: feeds_sql.LATEST_UPDATE_EVENTS,
    run_log.update_run_history: feeds_sql.UPDATE_SUMMARIES,
    events.messages_json_paths: shop_sql.FIELDS_BY_PATH,
    events.messages_schema_discovery: shop_sql.FIELD_COUNTS,
    events.messages_flat_events: shop_sql.FLAT_EVENTS,
    sales.sales_enriched: shop_sql.PRICED_LINES,
    sales.sales_item_pivot: shop_sql.QUANTITIES_BY_ITEM,
    event_tables.events_merge_generated_date: shop_sql.MERGED_EVENTS,
    baskets.city_basket_revenues: shop_sql.FARGO_REVENUES,
    baskets.largest_basket_per_device: shop_sql.LARGEST_BASKETS,
    baskets.multi_item_basket_lines: shop_sql.LINES_OF_LARGER_BASKETS,
    baskets.user_cart_collections: shop_sql.USER_ARRAY_AGGREGATES,
    baskets.event_name_set: shop_sql.EVENT_NAMES,
    baskets.distinct_basket_lines: shop_sql.DISTINCT_LINES,
    baskets.standard_items_converted: shop_sql.STANDARD_LINES_IN_SHEKELS,
    baskets.baskets_with_premium_item: shop_sql.PREMIUM_BASKETS,
    loading.messages_insert_only_merge: shop_sql.MESSAGES_WITH_NEW_KEYS,
    loading.messages_stream_to_table: shop_sql.MESSAGES_PER_PARTITION,
    rescue.device_rescued_data: devices_sql.READINGS_WITH_RESCUED_KEYS,
}

# Timings, user names, file names and JSON formatting are covered by the job-specific tests.
EXCLUDED_COLUMNS = (
    "data_file",
    "seconds",
    "committed_at",
    "ingestion_time",
    "ingested_by",
    "updated_at",
    "rescued_data",
)

LARGE_JOIN_QUERIES = [
    gold.flights_weather_gold,
    feed_gold.email_updates,
    feed_audits.changes_of_ordering_customers,
    feed_audits.orders_without_status,
    customer_history.customers_merge_upsert,
    event_tables.events_merge_generated_date,
    loading.messages_insert_only_merge,
    reports.flights_with_airport_entry,
    sales.sales_enriched,
    features.delay_feature_vectors,
]

SORT_COLUMNS = {
    reports.flights_per_month: "flights",
    reports.busiest_airport_months: "flights",
    reports.top_delay_airports: "origin_airport",
    reports.delayed_routes: "delay_count",
    reports.airport_delay_stats: "max_delay",
    reports.late_departures_by_origin: "origin",
    reports.summer_delays_by_origin: "origin",
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, odd_dir, query):
    assert_matches_sql(
        query(spark, odd_dir), EXPECTED_SQL[query], odd_dir, ignoring=EXCLUDED_COLUMNS
    )


@pytest.mark.parametrize("query", LARGE_JOIN_QUERIES)
def test_query_matches_reference_sql_with_salted_shuffle_joins(
    spark, odd_dir, without_adaptive_help, monkeypatch, query
):
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_matches_sql(query(spark, odd_dir), EXPECTED_SQL[query], odd_dir)


@pytest.mark.parametrize("query", SORT_COLUMNS)
def test_report_sort_order_matches_reference_sql(spark, odd_dir, query):
    columns, expected = run_sql(EXPECTED_SQL[query], odd_dir)
    sort_index = columns.index(SORT_COLUMNS[query])
    assert [row[sort_index] for row in collect_rows(query(spark, odd_dir))] == [
        row[sort_index] for row in expected
    ]
