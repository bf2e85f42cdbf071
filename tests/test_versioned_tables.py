"""Test versioned tables for atomic commits, time travel and minimal file rewrites."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarnhouse.operators.quality import RuleViolation
from tarnhouse.operators.schemas import SchemaMismatch
from tarnhouse.tables import KeyedTable, VersionedTable
from tarnhouse.tables.changes import (
    AmbiguousMergeError,
    MergeClauses,
    delete,
    insert_unmatched,
    merge,
    update,
)
from tarnhouse.tables.maintenance import cluster, compact, copy_table, get_storage_stats
from tarnhouse.tables.versioned import CHANGE_TYPE_COLUMN, KEPT
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "key int, value string"
ROWS = [(1, "a"), (2, "b"), (None, "c")]
MERGE_CONDITIONS = {
    "delete_when": "source.value = 'drop'",
    "update_when": "source.value != target.value",
    "insert_when": "source.value != 'drop'",
}


def make_merge_clauses():
    conditions = {
        name: F.expr(condition) for name, condition in MERGE_CONDITIONS.items()
    }
    return MergeClauses(
        **conditions, update_values={"value": F.concat("target.value", "source.value")}
    )


def get_input_files(table):
    return set(table.read().inputFiles())


@pytest.fixture
def table(spark, lake):
    return lake.versioned("things").replace(make_df(spark, SCHEMA, ROWS).coalesce(1))


def test_all_versions_are_readable_after_reopening_table(spark, table):
    update(table, F.col("key") == 1, {"value": F.upper("value")})
    delete(table, F.col("key") < 2)
    table.restore(1)
    reopened_table = VersionedTable(spark, table.path)
    updated_rows = [(1, "A"), *ROWS[1:]]
    for version, expected in enumerate([ROWS, updated_rows, ROWS[1:], updated_rows]):
        assert_same_rows(reopened_table.read(version), expected)
    history = collect_rows(reopened_table.history().orderBy("table_version"))
    assert [commit[1:6] for commit in history] == [
        ("create", 3, 0, 0, 3),
        ("update", 0, 1, 0, 3),
        ("delete", 0, 0, 1, 2),
        ("restore", 1, 0, 0, 3),
    ]
    assert [commit[6] for commit in history] == sorted(commit[6] for commit in history)


def test_missing_table_or_version_raises(lake, table):
    with pytest.raises(ValueError, match="versions 0 to 0"):
        table.read(1)
    with pytest.raises(FileNotFoundError):
        lake.versioned("absent").overwrite(table.read())


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('boom'), 'x') AS value"
    )
    for write in (table.append, table.overwrite, table.replace):
        with pytest.raises(PySparkException, match="boom"):
            write(failing_df)
    assert table.version().version == 0 and table.data.count("*/*.parquet") == 1
    assert_same_rows(table.read(), ROWS)


def test_commit_from_stale_version_is_rejected(spark, table):
    stale_version = table.version()
    delete(VersionedTable(spark, table.path), F.col("key") == 1)
    with pytest.raises(FileExistsError):
        table.rewrite(
            stale_version,
            "compact",
            stale_version.folders,
            table.read(0).withColumn(CHANGE_TYPE_COLUMN, F.lit(KEPT)),
        )
    assert_same_rows(table.read(), ROWS[1:])


def test_sql_reads_latest_version_after_each_commit(spark, lake, table):
    operations = [
        lambda: table.append(
            make_df(spark, f"{SCHEMA}, extra int", [(9, "z", 1)]), merge_schema=True
        ),
        lambda: update(table, F.col("key") == 9, {"value": F.lit("y")}),
        lambda: delete(table, F.lit(True)),
        lambda: table.restore(0),
        lambda: table.replace(make_df(spark, SCHEMA, ROWS), partition_by=["key"]),
    ]
    for operation in operations:
        operation()
        assert_same_rows(spark.sql(f"SELECT * FROM {lake.schema}.things"), table.read())


def test_schema_evolution_requires_merge_schema(spark, table):
    extra_column_df = make_df(spark, "extra int, value string, key int", [(7, "z", 9)])
    for write in (table.append, table.overwrite):
        with pytest.raises(SchemaMismatch, match="extra"):
            write(extra_column_df)
    with pytest.raises(SchemaMismatch, match="type_mismatch"):
        table.append(extra_column_df.withColumn("key", F.lit("9")), merge_schema=True)
    table.append(extra_column_df, merge_schema=True).append(
        make_df(spark, "flag boolean", []), merge_schema=True
    )
    assert table.read().columns == ["key", "value", "extra", "flag"]
    assert_same_rows(
        table.read(), [(*row, None, None) for row in ROWS] + [(9, "z", 7, None)]
    )
    assert table.restore(0).read().columns == ["key", "value"]


def test_constraints_are_enforced_on_existing_rows_and_later_writes(spark, table):
    with pytest.raises(RuleViolation) as exc_info:
        table.add_constraints({"has_key": "key IS NOT NULL"})
    assert exc_info.value.violations == {"has_key": 1}
    table.add_constraints({"positive": "key > 0"})
    invalid_df = make_df(spark, SCHEMA, [(5, "good"), (0, "bad")])
    for write in (table.append, table.overwrite, lambda df: merge(table, df, ["key"])):
        with pytest.raises(RuleViolation, match="positive"):
            write(invalid_df)
    with pytest.raises(RuleViolation, match="positive"):
        update(table, F.col("key") == 1, {"key": F.lit(-1)})
    assert_same_rows(table.read(), ROWS)


def test_generated_column_is_computed_on_write_and_rejects_inconsistent_values(
    spark, lake
):
    table = lake.versioned("numbers").create_if_absent(
        "n int, twice int", generated={"twice": "2 * n"}
    )
    table.append(make_df(spark, "n int", zip([1, None])).coalesce(1)).append(
        make_df(spark, "n int, twice int", [(2, 4)])
    )
    with pytest.raises(RuleViolation, match="twice"):
        table.append(make_df(spark, "n int, twice int", [(3, None)]))
    update(table, F.col("n") == 1, {"n": F.lit(5)})
    merge(table, make_df(spark, "n int", [(6,)]), ["n"])
    assert_same_rows(table.read(), [(5, 10), (None, None), (2, 4), (6, 12)])


def test_dml_rewrites_only_affected_files(spark, table):
    original_files = get_input_files(table)
    table.append(make_df(spark, SCHEMA, [(7, "x"), (8, "y"), (9, "z")]).coalesce(1))
    update(table, F.col("key") == 7, {"value": F.lit("updated")})
    delete(table, F.col("key") == 8)
    source_df = make_df(spark, SCHEMA, [(1, "a"), (9, "merged")])
    merge(table, source_df, ["key"], MergeClauses(update_when=F.col("source.key") > 1))
    assert original_files < get_input_files(table)
    assert_same_rows(table.read(), [*ROWS, (7, "updated"), (9, "merged")])


def test_update_rewrites_only_affected_partition(spark, lake):
    table = lake.versioned("parted").replace(
        make_df(spark, SCHEMA, ROWS), partition_by=["key"]
    )
    original_files = get_input_files(table)
    update(table, F.col("key") == 1, {"key": F.lit(5)})
    assert (
        len(original_files) == 3 and len(original_files - get_input_files(table)) == 1
    )
    assert_same_rows(table.new_rows(1), [(5, "a")])


def test_dml_matching_no_rows_still_commits_version(table):
    original_files = get_input_files(table)
    assert update(table, F.col("key") == 99, {"value": F.lit("x")}).rows_updated == 0
    assert delete(table, F.col("key") == 99).version == 2
    assert get_input_files(table) == original_files


def test_insert_only_merge_inserts_duplicate_new_keys_and_null_keys(spark, table):
    source_rows = [(1, "known"), (3, "new"), (3, "new"), (None, "c")]
    assert (
        insert_unmatched(
            table, make_df(spark, SCHEMA, source_rows), ["key"]
        ).rows_inserted
        == 3
    )
    assert_same_rows(table.read(), ROWS + source_rows[1:])


def test_merge_matches_row_by_row_reference_implementation(spark, lake):
    choice = random.Random(4).choice
    target_rows = [(choice([None, *range(30)]), "old") for _ in range(60)]
    source_by_key = {
        key: choice(["drop", "set", None]) for key in (None, *range(10, 45))
    }
    actions = [
        source_by_key.get(key) if key is not None else None for key, _ in target_rows
    ]
    retained_rows = [
        (key, value + (action or ""))
        for (key, value), action in zip(target_rows, actions)
        if action != "drop"
    ]
    target_keys = {key for key, _ in target_rows} - {None}
    inserted_rows = [
        (key, value)
        for key, value in source_by_key.items()
        if key not in target_keys and value == "set"
    ]

    table = lake.versioned("merged").replace(make_df(spark, SCHEMA, target_rows))
    version = merge(
        table,
        make_df(spark, SCHEMA, source_by_key.items()),
        ["key"],
        make_merge_clauses(),
    )
    assert_same_rows(table.read(), retained_rows + inserted_rows)
    assert (version.rows_updated, version.rows_deleted) == (
        actions.count("set"),
        actions.count("drop"),
    )
    assert (version.rows_inserted, version.table_rows) == (
        len(inserted_rows),
        len(retained_rows + inserted_rows),
    )


def test_merge_rejects_duplicate_source_keys_only_when_matched(spark, table):
    with pytest.raises(AmbiguousMergeError, match="'key': 1"):
        merge(table, make_df(spark, SCHEMA, [(1, "x"), (1, "y"), (5, "z")]), ["key"])
    unmatched_rows = [(5, "x"), (5, "y"), (None, "x"), (None, "y")]
    merge(table, make_df(spark, SCHEMA, unmatched_rows), ["key"])
    assert_same_rows(table.read(), ROWS + unmatched_rows)


def test_compaction_merges_small_files_and_skips_well_sized_files(spark, lake):
    table = lake.versioned("numbers").replace(spark.range(60).coalesce(1))
    well_sized_files = get_input_files(table)
    table.append(spark.range(60, 200, 1, 20)).append(spark.range(200, 350).coalesce(1))
    file_counts = compact(table, rows_per_file=100)
    stats = get_storage_stats(table).first()
    assert file_counts == (22, stats.data_files) and stats.data_files <= 8
    assert stats.largest_file_rows <= 100 and well_sized_files < get_input_files(table)
    assert_same_rows(table.read(), spark.range(350))


def test_clustering_balances_file_sizes_for_skewed_keys(spark, lake):
    skewed_df = spark.range(4000).selectExpr(
        "if(id < 3000, 'hot', nullif(string(id % 50), '0')) AS label", "0 AS constant"
    )
    table = lake.versioned("labels").replace(skewed_df)
    cluster(table, ["label", "constant"], min_files=8)
    assert len(get_input_files(table)) == 8
    assert get_storage_stats(table).first().largest_file_rows < 1000
    assert_same_rows(table.read(), skewed_df)


def test_copied_table_is_independent_of_source_files(spark, lake, table):
    target_table = lake.versioned("copy").replace(spark.range(3))
    copied_table = copy_table(
        table.add_constraints({"positive": "key > 0"}), target_table
    )
    delete(table, F.lit(True))
    assert not any(
        table.path.removeprefix("file:") in url for url in get_input_files(copied_table)
    )
    assert_same_rows(copied_table.read(), ROWS)
    assert copied_table.version().constraints == {"positive": "key > 0"}
    assert table.read().isEmpty()


@pytest.mark.parametrize("key", ["id * id", "concat('https://example.com/', id)"])
def test_clustered_files_have_non_overlapping_key_ranges(spark, lake, key):
    table = lake.versioned("keys").replace(
        spark.range(30_000).selectExpr(f"{key} AS key")
    )
    cluster(table, ["key"], min_files=256)
    file_stats_df = (
        table.read().groupBy("_metadata.file_name").agg(F.min("key"), F.max("key"))
    )
    key_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert len(key_ranges) == 256 and all(
        lower[1] < upper[0] for lower, upper in zip(key_ranges, key_ranges[1:])
    )


def test_small_merge_into_keyed_table_writes_only_changed_rows(spark, lake):
    initial_df = spark.range(200_000).selectExpr("int(id) AS key", "'old' AS value")
    table = KeyedTable(lake, "keyed", ["key"]).replace(initial_df)
    original_files = get_input_files(table.changes)
    source_rows = [
        (key, "drop" if key % 2000 else "set") for key in range(0, 202_000, 1000)
    ]
    table.merge(
        make_df(spark, SCHEMA, [*source_rows, (1, "old")]), make_merge_clauses()
    )
    assert (
        original_files < get_input_files(table.changes)
        and table.changes.version().rows_inserted == 201
    )
    for df in (table.read(), spark.table(f"{lake.schema}.keyed")):
        assert_same_rows(
            df.groupBy("value").count(), [("old", 199_800), ("oldset", 100), ("set", 1)]
        )
    with pytest.raises(AmbiguousMergeError):
        table.merge(make_df(spark, SCHEMA, [(1, "x"), (1, "y")]))


def test_keyed_table_is_compacted_when_changes_outnumber_rows(spark, lake):
    table = KeyedTable(lake, "keyed", ["key"]).replace(make_df(spark, SCHEMA, ROWS[:2]))
    for value in ("drop", "back", "again"):
        table.merge(make_df(spark, SCHEMA, [(1, value)]), make_merge_clauses())
    assert table.changes.version().table_rows == 2
    assert_same_rows(table.read(), [(1, "backagain"), (2, "b")])
