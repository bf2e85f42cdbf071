"""Tests for incremental feed updates across multiple runs. All customers and addresses are synthetic."""

import json
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql import functions as F

from tarnhouse.operators.schemas import to_schema_ddl
from tarnhouse.plans.feeds import expected_sql, gold, run_log, silver
from tarnhouse.plans.feeds.audits import publish_accepted_files
from tarnhouse.plans.feeds.bronze import (
    feed_table_histories,
    load_dataset,
    load_json_files,
)
from tarnhouse.plans.feeds.customer_history import (
    CUTOFF_EPOCH_SECONDS,
    merge_changes,
    roll_back,
    write_customers,
)
from tarnhouse.plans.feeds.definitions import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEEDS,
    ORDERS,
    STATUSES,
)
from tarnhouse.plans.feeds.gold import run_feed_update
from tests.building import remove_last_commit, write_parquet_file, write_text_file
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql


def make_customer_change(
    customer_id, operation, timestamp, name="Ada", email="ada@example.org"
):
    return (customer_id, name, email, "1 Way", "Elm", "QQ", "007", operation, timestamp)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds one file of records to a feed and returns the feed as a stream."""

    def add_file(feed, name, *records):
        schema = to_schema_ddl(
            {**feed.columns, "source_file": "string", "record_no": "bigint"}
        )
        rows = [
            (*record, name, record_no) for record_no, record in enumerate(records, 1)
        ]
        write_parquet_file(tmp_path / f"{feed.dataset}.parquet", name, schema, rows)
        return feed.stream(spark, str(tmp_path))

    return add_file


def test_late_changes_do_not_overwrite_newer_records_or_undo_deletes(lake, deliver):
    def ingest_and_get_names(file_name, *changes):
        customers = silver.update_customers(
            lake, deliver(CUSTOMERS, file_name, *changes)
        )
        return dict(collect_rows(customers.select("customer_id", "customer_name")))

    assert ingest_and_get_names(
        "b", make_customer_change(1, "NEW", 10), make_customer_change(2, "DELETE", 10)
    ) == {1: "Ada"}
    late_changes = [
        make_customer_change(1, "UPDATE", 10, "Tied"),
        make_customer_change(2, "NEW", 9),
        make_customer_change(3, "UPDATE", 1),
    ]
    assert ingest_and_get_names("a", *late_changes) == {1: "Ada", 3: "Ada"}
    remove_last_commit(lake.progress(silver.CUSTOMERS_CLEAN))
    remove_last_commit(lake.progress(silver.CUSTOMERS_SILVER))
    assert ingest_and_get_names(
        "c",
        make_customer_change(1, "DELETE", 10),
        make_customer_change(2, "NEW", 11, "Back"),
    ) == {2: "Back", 3: "Ada"}
    assert lake.table(silver.CUSTOMERS_CLEAN).count() == 7


def test_change_batch_is_appended_without_rewriting_existing_files(
    spark, lake, deliver
):
    silver.update_customers(
        lake,
        deliver(
            CUSTOMERS,
            "a",
            *(make_customer_change(key, "NEW", 1) for key in range(20_000)),
        ),
    )
    changes_table = lake.versioned(f"{silver.CUSTOMERS_SILVER}_changes")
    files_before = set(changes_table.read().inputFiles())
    changes = deliver(
        CUSTOMERS,
        "b",
        *(
            make_customer_change(key, "UPDATE", 2, "Bo")
            for key in range(0, 20_000, 100)
        ),
    )
    name_counts = (
        silver.update_customers(lake, changes).groupBy("customer_name").count()
    )
    assert_same_rows(name_counts, [("Ada", 19_800), ("Bo", 200)])
    assert changes_table.version().rows_inserted == 200 and files_before < set(
        changes_table.read().inputFiles()
    )


def test_late_change_shortens_enclosing_validity_interval(lake, deliver):
    def ingest_and_get_intervals(file_name, *changes):
        history = silver.update_customer_history(
            lake, deliver(CUSTOMERS, file_name, *changes)
        )
        return sorted(
            collect_rows(history.select("valid_from", "valid_to", "customer_name"))
        )

    initial_changes = [
        make_customer_change(1, "NEW", 10),
        make_customer_change(1, "DELETE", 10**6),
        make_customer_change(1, "NEW", 10**7, "Back"),
        make_customer_change(2, "NEW", 5),
    ]
    assert ingest_and_get_intervals("b", *initial_changes) == [
        (5, None, "Ada"),
        (10, 10**6, "Ada"),
        (10**7, None, "Back"),
    ]
    remove_last_commit(lake.progress(silver.CUSTOMERS_HISTORY))
    late_changes = [
        make_customer_change(1, "UPDATE", 20, "Late"),
        make_customer_change(1, "UPDATE", 10, "Loses"),
        make_customer_change(2, "DELETE", 6),
    ]
    assert ingest_and_get_intervals("a", *late_changes) == [
        (5, 6, "Ada"),
        (10, 20, "Ada"),
        (20, 10**6, "Late"),
        (10**7, None, "Back"),
    ]
    tied_changes = [
        make_customer_change(1, "UPDATE", 10, "Wins"),
        make_customer_change(1, "DELETE", 10**7),
    ]
    assert ingest_and_get_intervals("c", *tied_changes) == [
        (5, 6, "Ada"),
        (10, 20, "Wins"),
        (20, 10**6, "Late"),
    ]


@pytest.mark.parametrize("orders_per_lane", [2, gold.ORDERS_PER_LANE])
def test_subscribed_orders_view_reflects_silver_updates(
    spark, lake, deliver, monkeypatch, orders_per_lane
):
    monkeypatch.setattr(gold, "ORDERS_PER_LANE", orders_per_lane)
    silver.update_customers(
        lake,
        deliver(
            CUSTOMERS, "a", make_customer_change(1, "NEW", 1, email="old@example.org")
        ),
    )
    silver.update_orders(lake, deliver(ORDERS, "a", (0, 1, CUTOFF_EPOCH_SECONDS, "Y")))
    assert_same_rows(
        gold.create_subscribed_orders_view(lake), [(1, 0, "old@example.org")]
    )
    silver.update_customers(
        lake,
        deliver(
            CUSTOMERS,
            "b",
            make_customer_change(1, "UPDATE", 2, email="new@example.org"),
        ),
    )
    silver.update_orders(
        lake,
        deliver(
            ORDERS,
            "b",
            *((order_id, 1, CUTOFF_EPOCH_SECONDS, "Y") for order_id in range(1, 9)),
        ),
    )
    view_df = spark.sql(f"SELECT * FROM {lake.schema}.subscribed_order_emails")
    assert_same_rows(
        view_df, [(1, order_id, "new@example.org") for order_id in range(9)]
    )


def test_entire_file_is_rejected_when_records_span_micro_batches(spark, lake, tmp_path):
    schema = to_schema_ddl(
        {**ORDERS.columns, "source_file": "string", "record_no": "bigint"}
    )
    rows = [
        (1, 1, CUTOFF_EPOCH_SECONDS, "Y", "torn", 1),
        (2, 1, CUTOFF_EPOCH_SECONDS, "Y", "good", 1),
        (3, 1, 0, "Y", "torn", 2),
    ]
    for row in rows:
        write_parquet_file(tmp_path / "order_feed.parquet", str(row[0]), schema, [row])
    orders = silver.update_orders(
        lake, load_dataset(lake, str(tmp_path), ORDERS, batch_limit="1b")
    )
    assert_same_rows(orders.select("order_id"), [(2,)])
    assert (lake.root / f"{silver.ORDERS_SILVER}.progress").count("commits/[0-9]") == 3


def test_customer_reaches_silver_after_record_with_many_unknown_fields(lake, tmp_path):
    customer = {
        "customer_id": 1,
        "email": "ada@example.org",
        "operation": "NEW",
        "change_timestamp": 1,
    }
    for name, record in {
        "1.json": {f"stray{i}": 1 for i in range(1000)},
        "2.json": customer,
    }.items():
        write_text_file(tmp_path / "customers", name, json.dumps([record]))
        customers = silver.update_customers(
            lake, load_json_files(lake, str(tmp_path), CUSTOMERS)
        )
    for df in (customers, lake.table(CUSTOMERS.bronze_table)):
        assert_same_rows(
            df.select("customer_id", "email").dropna(), [(1, "ada@example.org")]
        )


def test_logs_rejected_file_and_records_metrics_for_each_rule(lake, deliver, caplog):
    deliver(
        CUSTOMERS,
        "bad",
        make_customer_change(1, "NEW", 1),
        make_customer_change(None, "NEW", 1),
    )
    changes = deliver(
        CUSTOMERS,
        "good",
        make_customer_change(2, "NEW", 1, name=None),
        make_customer_change(3, "NEW", 1, email="nobody"),
    )
    assert_same_rows(
        silver.validate_customers(lake, changes).select("customer_id"), [(2,)]
    )
    assert (
        "valid_id is broken by 1 rows; refused so far: 1, the last being bad"
        in caplog.text
    )
    assert_same_rows(
        lake.table(silver.rule_metrics_table(CUSTOMERS))
        .filter("failed > 0")
        .drop("passed"),
        [
            ("bad", "valid_id", "fail", 1),
            ("good", "valid_name", "warn", 1),
            ("good", "valid_email", "drop", 1),
        ],
    )


def test_crash_between_metrics_and_data_writes_causes_no_loss_or_duplicates(
    lake, deliver, monkeypatch
):
    deliver(ORDERS, "bad", (1, 1, 0, "Y"), (2, 1, CUTOFF_EPOCH_SECONDS, "Y"))
    orders = deliver(ORDERS, "good", (3, 1, CUTOFF_EPOCH_SECONDS, "Y"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(silver, "drain_to_table", None)
        silver.update_orders(lake, orders)
    assert_same_rows(silver.update_orders(lake, orders).select("order_id"), [(3,)])
    assert lake.table(silver.rule_metrics_table(ORDERS)).count() == 2


def test_status_threshold_is_configurable_and_dropped_rows_are_counted(lake, deliver):
    statuses = deliver(
        STATUSES, "a", (1, 5, "old"), (1, 6, "new"), (1, None, "undated")
    )
    assert_same_rows(
        silver.update_statuses(lake, statuses, threshold=5), [(1, 6, "new")]
    )
    assert_same_rows(
        lake.table(silver.rule_metrics_table(STATUSES)).select("passed", "failed"),
        [(1, 2)],
    )


def test_out_of_order_json_files_produce_same_tables_as_single_update(
    spark, lake, odd_dir, tmp_path
):
    records_by_file = defaultdict(list)
    for feed in FEEDS:
        for row in (
            feed.read(spark, odd_dir).orderBy("source_file", "record_no").collect()
        ):
            records_by_file[feed.name, row.source_file].append(
                {column: row[column] for column in feed.columns}
            )
    for batch in (list(records_by_file)[1::2], list(records_by_file)[::2], []):
        for feed_name, name in batch:
            write_text_file(
                tmp_path / feed_name, name, json.dumps(records_by_file[feed_name, name])
            )
        emails = run_feed_update(lake, partial(load_json_files, lake, str(tmp_path)))

    for feed in FEEDS:
        assert_same_rows(
            feed.records(lake.table(feed.bronze_table)), feed.read(spark, odd_dir)
        )
    assert_matches_sql(emails, expected_sql.STATUS_EMAILS, odd_dir)
    assert_matches_sql(
        lake.versioned("orders_by_date").read(), expected_sql.ORDERS_PER_DAY, odd_dir
    )
    counts = lake.versioned("customer_counts_by_state").read()
    assert_matches_sql(
        counts, expected_sql.CUSTOMERS_PER_STATE, odd_dir, ignoring=("updated_at",)
    )
    assert counts.select("updated_at").dropna().distinct().count() == 1


def test_failed_update_is_logged_and_next_update_recovers(lake, small_dir):
    def load_all_but_orders(feed):
        if feed is ORDERS:
            raise OSError("the orders are out of reach")
        return load_dataset(lake, small_dir, feed)

    with pytest.raises(OSError):
        run_feed_update(lake, load_all_but_orders)
    errors = run_log.get_latest_update_events(lake.table(run_log.UPDATE_LOG)).filter(
        "severity = 'ERROR'"
    )
    assert (
        dict(collect_rows(errors.select("flow_name", "message")))["orders"]
        == "the orders are out of reach"
    )

    emails = run_feed_update(lake, partial(load_dataset, lake, small_dir))
    assert_matches_sql(emails, expected_sql.STATUS_EMAILS, small_dir)
    updates = run_log.summarise_updates(lake.table(run_log.UPDATE_LOG)).orderBy(
        "started_at"
    )
    assert collect_rows(updates.select("flows", "errors")) == [(3, 2), (4, 0)]


def test_latest_history_entries_match_table_row_counts(spark, small_dir):
    row_counts = (
        feed_table_histories(spark, small_dir)
        .groupBy("table_name")
        .agg(F.max_by("table_rows", "ingested_at"))
    )
    assert_same_rows(
        row_counts,
        [
            (feed.bronze_table, len(run_sql(f"FROM {feed.dataset}", small_dir)[1]))
            for feed in FEEDS
        ],
    )


def test_audit_publishes_accepted_files_and_reports_violated_rules(
    spark, lake, odd_dir
):
    audit_df = publish_accepted_files(lake, ORDERS, ORDERS.read(spark, odd_dir))
    assert_same_rows(
        audit_df.select("accepted", "broken_rules").distinct(),
        [(True, []), (False, ["valid_date"])],
    )
    published_counts = (
        lake.versioned("orders_accepted").read().groupBy("source_file").count()
    )
    assert_same_rows(
        published_counts, audit_df.filter("accepted").select("source_file", "records")
    )


def test_merge_changes_is_idempotent(spark, lake, odd_dir):
    changes = CUSTOMERS.read(spark, odd_dir)
    is_before_cutoff = F.col("change_timestamp") < CUTOFF_EPOCH_SECONDS
    customers = write_customers(lake, changes.filter(is_before_cutoff))
    merge_changes(customers, changes.filter(~is_before_cutoff))
    rows_after_first_merge = collect_rows(customers.read().drop("last_action"))
    merge_changes(customers, changes.filter(~is_before_cutoff))
    assert_same_rows(customers.read().drop("last_action"), rows_after_first_merge)


def test_rollback_restores_earlier_state_and_preserves_history(spark, lake, odd_dir):
    changes = CUSTOMERS.read(spark, odd_dir)
    history = lake.versioned("history").replace(changes)
    actions = roll_back(history, CUTOFF_EPOCH_SECONDS)
    current_df = CUSTOMER_CHANGES.present(CUSTOMER_CHANGES.states(history.read()))
    snapshot_df = CUSTOMER_CHANGES.as_of(changes, CUTOFF_EPOCH_SECONDS)
    assert_same_rows(
        current_df.drop("change_timestamp"), snapshot_df.drop("change_timestamp")
    )
    assert history.read().count() == changes.count() + actions.count()
    assert roll_back(history, CUTOFF_EPOCH_SECONDS).isEmpty()
