"""Tests for catalog tables, the shared directory and job journals."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tarnhouse.operators.schemas import SchemaMismatch
from tarnhouse.session import SHARED_DIR_CONFIG_KEY, get_shared_dir, run_concurrently
from tarnhouse.sources.locations import Location, ScopedDirectoryManager
from tarnhouse.tables import Lake
from tarnhouse.tables.lake import Batch
from tests.building import make_df, write_text_file
from tests.comparing import assert_same_rows

SCHEMA = "value string, day int"
ROWS = [("a", 1), ("b", 2), ("c", None)]


def get_input_files(df):
    return {Path(url.removeprefix("file://")) for url in df.inputFiles()}


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "Upper"])
def test_table_name_validation_prevents_path_traversal(lake, name):
    with pytest.raises(ValueError, match="not a table name"):
        lake.path(name)


def test_save_overwrites_table_and_append_adds_rows(spark, lake):
    lake.save(spark.range(5), "things")
    lake.save(make_df(spark, SCHEMA, ROWS), "things")
    lake.append(make_df(spark, "day int, value string", [(1, "a")]), "things")
    with pytest.raises(SchemaMismatch):
        lake.append(spark.range(1), "things")
    assert_same_rows(
        spark.sql(f"SELECT * FROM {lake.schema}.things"), [*ROWS, ("a", 1)]
    )


def test_dropped_external_table_is_recovered_from_data_files(spark, lake):
    lake.save(make_df(spark, SCHEMA, ROWS), "things", ["day"])
    spark.sql(f"DROP TABLE {lake.qualified('things')}")
    assert_same_rows(lake.table("things"), ROWS)


def test_sql_resolves_all_table_types_without_catalog_entries(spark, lake):
    df = make_df(spark, SCHEMA, ROWS)
    lake.save(df, "plain")
    lake.save_csv(df, "export")
    lake.versioned("changing").replace(df)
    lake.append_batch(df, "growing", Batch("stream", 0))
    lake.view("both", "TABLE {changing} UNION ALL TABLE {growing}")
    reopened_lake = Lake(spark, lake.root.path, f"{lake.schema}_reopened")
    assert_same_rows(
        reopened_lake.sql(
            "TABLE {plain} UNION ALL TABLE {export} UNION ALL TABLE {both}"
        ),
        ROWS * 4,
    )


def test_append_batch_is_idempotent_per_stream(spark, lake):
    lake.append_batch(make_df(spark, SCHEMA, ROWS), "things", Batch("one", 0))
    assert_same_rows(
        lake.append_batch(
            make_df(spark, SCHEMA, [("x", 9)]), "things", Batch("one", 0)
        ),
        ROWS,
    )
    lake.append_batch(
        make_df(spark, "day int, extra int", [(7, 8)]), "things", Batch("other", 0)
    )
    with pytest.raises(SchemaMismatch, match="type_mismatch"):
        lake.append_batch(
            make_df(spark, "day string", [("7",)]), "things", Batch("other", 1)
        )
    assert_same_rows(
        spark.table(f"{lake.schema}.things"),
        [*((*row, None) for row in ROWS), (None, 7, 8)],
    )


def test_dropping_managed_table_deletes_data_files(spark, lake):
    lake.save_managed(spark.range(5), "things")
    saved_df = lake.save_managed(make_df(spark, SCHEMA, ROWS), "things")
    assert_same_rows(saved_df, ROWS)
    with pytest.raises(ValueError, match="managed"):
        lake.register("things", lake.path("elsewhere"))
    files = get_input_files(saved_df)
    spark.sql(f"DROP TABLE {lake.qualified('things')}")
    assert not any(file.exists() for file in files)


def test_partition_overwrite_preserves_files_in_other_partitions(spark, lake):
    original_files = get_input_files(
        lake.save(make_df(spark, SCHEMA, ROWS), "days", ["day"])
    )
    unaffected_files = {file for file in original_files if file.parent.name != "day=1"}
    for _ in range(2):
        saved_df = lake.overwrite_partitions(
            make_df(spark, SCHEMA, [("x", 1), ("y", 3)]), "days"
        )
        assert_same_rows(saved_df, [("x", 1), ("y", 3), *ROWS[1:]])
    assert len(unaffected_files) == 2 and unaffected_files < get_input_files(saved_df)


def test_journal_entries_are_immutable_and_visible_across_instances(lake):
    journal = lake.journal("job")
    other_journal = lake.journal("job")
    assert journal.latest() is None
    assert [
        journal.add({"n": 0}),
        other_journal.add({"n": 1}),
        journal.add({"n": 2}),
    ] == [0, 1, 2]
    with pytest.raises(FileExistsError):
        other_journal.add({"n": "late"}, 2)
    assert other_journal.latest() == {"n": 2}


def test_directory_manager_removes_only_directories_it_allocated(spark, tmp_path):
    manager = ScopedDirectoryManager(Location(spark, str(tmp_path)))
    owned_dir = manager.new()
    write_text_file(tmp_path / owned_dir, "file")
    write_text_file(tmp_path / "foreign", "file")
    assert not any(
        map(
            manager.remove,
            ["foreign", "", f"{owned_dir}/..", f"{owned_dir}/../foreign"],
        )
    )
    assert manager.remove(owned_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_scratch_lakes_are_isolated_under_shared_dir(spark):
    first = Lake.scratch(spark)
    second = Lake.scratch(spark)
    assert first.root.path != second.root.path and first.schema != second.schema
    assert first.root.parent.path == Location(spark, get_shared_dir(spark)).path


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={SHARED_DIR_CONFIG_KEY: "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, [lambda: 1, spark.range(2).count]) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
