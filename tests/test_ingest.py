"""Tests for incremental file ingestion. The corrupted files are synthetic test data."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarnhouse.operators.schemas import TooManyColumns
from tarnhouse.sources import json_arrays
from tarnhouse.streaming.ingest import copy_new_files, ingest_files
from tarnhouse.streaming.runs import await_queries
from tarnhouse.tables.json_records import MAX_COLUMNS
from tests.building import (
    make_corrupted_copies,
    remove_last_commit,
    try_parse_json,
    write_parquet_file,
    write_text_file,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def run(lake, landing):
    def run_ingest(file_format, **options):
        await_queries(
            ingest_files(lake, str(landing), file_format, "things", **options)
        )
        return lake.spark.sql(f"SELECT * FROM {lake.schema}.things")

    return run_ingest


def ledger(lake):
    return lake.table("things_ledger").drop("ingested_at")


@pytest.mark.parametrize("batch_limit", [1, 10])
def test_json_ingest_evolves_schema_and_loads_each_file_once(
    lake, landing, run, batch_limit
):
    write_text_file(
        landing, "1.json", '{"n":1,"label":null}', '{"n":1,"label":null}', "", "{cut"
    )
    assert "label" not in run("json").columns
    write_text_file(landing, "2.json", '{"n":2,"label":"x"}')
    write_text_file(landing, "3 %20+.json", '{"rate":1}', '{"rate":1.5}')
    for _ in range(2):
        ingested_df = run("json", batch_limit=batch_limit).select("n", "label", "rate")
        assert ingested_df.dtypes == [
            ("n", "bigint"),
            ("label", "string"),
            ("rate", "double"),
        ]
        assert_same_rows(
            ingested_df,
            [
                *[(1, None, None)] * 2,
                (2, "x", None),
                (None, None, 1.0),
                (None, None, 1.5),
            ],
        )
        assert_same_rows(
            ledger(lake), [("1.json", 2, 1), ("2.json", 1, 0), ("3 %20+.json", 2, 0)]
        )


def test_batch_replay_after_crash_is_idempotent(lake, landing, run):
    write_text_file(landing, "1.json", '{"n":1}')
    run("json")
    remove_last_commit(lake.progress("things"))
    write_text_file(landing, "2.json", '{"n":2}')
    assert_same_rows(run("json").select("n"), [(1,), (2,)])
    assert_same_rows(ledger(lake), [("1.json", 1, 0), ("2.json", 1, 0)])


@pytest.mark.parametrize("batch_limit", [1, 10])
def test_inferred_schema_is_independent_of_batching(landing, run, batch_limit):
    write_text_file(landing, "1.json", '{"temp":36,"mode":1}')
    write_text_file(
        landing,
        "2.json",
        '{"temp":36.6,"skin-temp":31,"mode":"a"}',
        json.dumps({"mode": "b", "{a.`b'}\\": True}),
    )
    ingested_df = run("json", batch_limit=batch_limit).drop(
        "source_file", "record_no", "ingested_at"
    )
    expected_types = {
        "mode": "string",
        "skin-temp": "bigint",
        "temp": "double",
        "{a.`b'}\\": "boolean",
    }
    assert dict(ingested_df.dtypes[1:]) == expected_types
    expected = [
        ('{"mode":1}', None, None, 36.0, None),
        (None, "a", 31, 36.6, None),
        (None, "b", None, None, True),
    ]
    assert_same_rows(ingested_df, expected)


def test_ingest_raises_when_column_limit_is_exceeded(landing, run):
    write_text_file(
        landing, "1.json", json.dumps({f"k{i}": 1 for i in range(MAX_COLUMNS + 1)})
    )
    with pytest.raises(StreamingQueryException, match=TooManyColumns.__name__):
        run("json")


@pytest.mark.parametrize("batch_limit", [1, 10])
@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_csv_and_parquet_schemas_merge_by_column_name(
    lake, landing, run, file_format, batch_limit
):
    def write_landing_file(name, **row):
        if file_format == "csv":
            write_text_file(
                landing, f"{name}.csv", ",".join(row), ",".join(row.values())
            )
        else:
            write_parquet_file(
                landing,
                name,
                ", ".join(f"{column} string" for column in row),
                [tuple(row.values())],
            )

    write_landing_file("first", a="007", b=" x")
    assert_same_rows(
        run(file_format).drop("ingested_at"), [(f"first.{file_format}", "007", " x")]
    )
    remove_last_commit(lake.progress("things"))
    write_landing_file("second [2]", c="3", a="1")
    write_landing_file("third", b="2", d="4")
    for _ in range(2):
        ingested_df = run(file_format, batch_limit=batch_limit).select(*"abcd")
        assert_same_rows(
            ingested_df,
            [("007", " x", None, None), ("1", None, "3", None), (None, "2", None, "4")],
        )


def test_rescues_type_mismatches_and_invalid_column_names(landing, run):
    invalid_record = {
        "n": "seven",
        "N": 7,
        "": 1,
        "source_file": "forged",
        "${env:HOME}": 3,
    }
    write_text_file(
        landing, "1.json", *['{"n":1,"rate":2}'] * 2, json.dumps(invalid_record)
    )
    ingested_df = run("json", type_hints={"rate": "double"})
    assert set(ingested_df.dtypes[4:]) == {("n", "bigint"), ("rate", "double")}
    [(source_file, rescued_data)] = collect_rows(
        ingested_df.select("source_file", "rescued_data").dropna()
    )
    assert source_file == "1.json" and json.loads(rescued_data) == invalid_record


@pytest.mark.parametrize("layout", [{"separators": (",", ":")}, {"indent": 2}])
def test_json_array_is_read_in_parallel_and_numbered_in_order(
    landing, run, configure, monkeypatch, layout
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    monkeypatch.setattr(
        json_arrays, "_rejoined", lambda *_: pytest.fail("flat records were shuffled")
    )
    write_text_file(
        landing,
        "long.json",
        json.dumps([{"n": n, "zip": "007"} for n in range(1, 301)], **layout),
    )
    ingested_df = run("json_array")
    assert len(ingested_df.inputFiles()) > 10
    assert_same_rows(
        ingested_df.select("record_no", "n", "zip"),
        [(n, n, "007") for n in range(1, 301)],
    )


def test_nested_json_array_records_are_reassembled_across_partitions(
    landing, run, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    records = [
        {"lines": [{"q": n}, {"q": {"r": 0}, "s": 1}], "n": n, "s": '},{"\\' * (n % 3)}
        for n in range(1, 101)
    ]
    write_text_file(landing, "nested.json", json.dumps(records))
    ingested_df = (
        run("json_array")
        .orderBy("record_no")
        .select("record_no", F.to_json(F.struct("lines", "n", "s")))
    )
    assert [
        (record_no, json.loads(text)) for record_no, text in collect_rows(ingested_df)
    ] == list(enumerate(records, 1))


def test_unsplittable_json_arrays_are_parsed_correctly(lake, landing, run):
    files = {
        "plain.json": ('[{"n":1},{"n":2}]', [1, 2], 0),
        "in [string].json": ('[{"n":1,"s":"},{"},{"n":2}]', [1, 2], 0),
        "nested.json": ('[{"in":[{"n":8},{"n":9},{"n":7}],"n":1},{"n":2}]', [1, 2], 0),
        "spaced.json": ('[{"n":1} , {"n":2}]', [1, 2], 0),
        "mixed.json": ('[{"n":1},null,{"n":3},"{}"]', [1, 3], 2),
        "cut.json": ('[{"n":1},{"n":2', [], 1),
        "unopened.json": ('{"n":1},{"n":2}]', [], 1),
        "reopened.json": ('[{"n":1},[{"n":2}]', [], 1),
        "reclosed.json": ('[{"n":1}]},{"n":2}]', [], 1),
    }
    for name, (text, _, _) in files.items():
        write_text_file(landing, name, text)
    write_text_file(landing, "empty.json", "[]")
    expected = [(name, n, n) for name, (_, values, _) in files.items() for n in values]
    assert_same_rows(
        run("json_array").select("source_file", "record_no", "n"), expected
    )
    assert_same_rows(
        ledger(lake),
        [
            (name, len(values), corrupt_count)
            for name, (_, values, corrupt_count) in files.items()
        ],
    )


def test_corrupted_json_array_ingest_matches_python_parser(
    lake, landing, run, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "40"})
    expected = []
    for file_no, text in enumerate(
        make_corrupted_copies(
            '[{"a":1},{"b":"x"}, {"c":[2]},{},{"d":"long enough"}]', 150
        )
    ):
        write_text_file(landing, f"{file_no}.json", text)
        elements = try_parse_json(text)
        for record_no, element in enumerate(
            elements if isinstance(elements, list) else [], 1
        ):
            expected += (
                [(f"{file_no}.json", record_no)] if isinstance(element, dict) else []
            )
    assert_same_rows(run("json_array").select("source_file", "record_no"), expected)


def test_rejects_unsupported_file_format(run):
    with pytest.raises(ValueError, match="json_array"):
        run("xml")


def test_copy_skips_processed_files_and_keeps_duplicate_rows(lake, landing):
    lake.declare("things", "n int, run int")
    for run_no, name in enumerate(["a", "b", None]):
        if name:
            write_parquet_file(landing, name, "n int", [(1,), (1,)])
        await_queries(
            copy_new_files(lake, str(landing), "things", stamps={"run": F.lit(run_no)})
        )
    assert_same_rows(lake.table("things"), [(1, 0), (1, 0), (1, 1), (1, 1)])


def test_csv_copy_with_processing_time_trigger_adds_generated_columns(lake, landing):
    lake.declare("things", "n int, twice int")
    source_dir = write_text_file(landing, "a.csv", "n", "1", "2")
    options = {"header": "true"}
    query = copy_new_files(
        lake,
        source_dir,
        "things",
        "csv",
        {"twice": F.expr("2 * n")},
        options,
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(lake.table("things"), [(1, 2), (2, 4)])
