"""Tests for strict JSON parsing, rescued data and schema inference. The corrupted messages are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tarnhouse.operators.json_discovery import discover_fields, infer_merged_schema
from tarnhouse.operators.schemas import as_schema
from tarnhouse.plans.devices.rescue import parse_and_rescue
from tarnhouse.sources.json_text import extract_strings, parse_strictly
from tests.building import (
    make_corrupted_copies,
    get_final_plan,
    make_df,
    try_parse_json,
)
from tests.comparing import assert_same_rows, collect_rows

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"n":1}]',
    '{"n":1',
    '{"n":1,}',
    '{"n":1}}',
    '{"n":1} x',
    '{"n":1},{"n":2}',
    '{"n":1}],"other":[{}',
    '{"n":1}],"complete":true}',
    '{"n":"x"} x',
    "{'n':1}",
    '{"n":01}',
    '{"n":NaN}',
    '{"skipped":[1,,2],"n":1}',
    '{"s":"raw\nbreak"}',
]


def make_text_df(spark, values):
    return make_df(spark, "text string", zip(values))


def test_invalid_json_objects_parse_to_null(spark):
    parsed_df = parse_strictly(
        make_text_df(spark, INVALID_JSON_OBJECTS),
        F.col("text"),
        as_schema("n bigint, s string"),
        "parsed",
    )
    assert collect_rows(parsed_df.filter("parsed IS NOT NULL")) == []
    assert discover_fields(
        make_text_df(spark, INVALID_JSON_OBJECTS), F.col("text")
    ).isEmpty()


@pytest.mark.parametrize(
    "schema",
    ["struct<n:bigint,list:array<struct<rate:double>>>", "map<string,variant>"],
)
def test_corrupted_json_validation_matches_python_parser(spark, schema):
    corrupted = make_corrupted_copies(
        '{"n":-12,"s":"a\\u00e9\\n","list":[{"rate":1.5e3},{}],"in":{"is":true,"no":null}}',
        3000,
    )
    parsed_df = parse_strictly(
        make_text_df(spark, corrupted),
        F.col("text"),
        DataType.fromDDL(schema),
        "parsed",
    )
    validity_by_text = dict(
        collect_rows(parsed_df.select("text", F.isnotnull("parsed")))
    )
    assert validity_by_text == {
        text: isinstance(try_parse_json(text), dict) for text in corrupted
    }


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        ' { "s" : "\\u00e9" , "n" : 1 } ': (1, None, "é"),
        '{"n":"1","s":"kept"}': (None, None, "kept"),
        '{"n":{"n":2},"s":"kept"}': (None, None, "kept"),
        '{"twice":1,"twice":2,"n":"1"}': (None, None, None),
        '{"N":1}': (None, None, None),
        '{"lines":[{"q":"x"},{"q":2}],"s":"kept"}': (None, ((None,), (2,)), "kept"),
        '{"lines":[5,{"q":2},[],"{}"],"s":7}': (None, (None, (2,), None, None), "7"),
        '{"n":1,"n":2}': (2, None, None),
        '{"lines":"none","s":"kept"}': (None, None, "kept"),
    }
    schema = as_schema("n bigint, lines array<struct<q:bigint>>, s string")
    assert (
        dict(
            collect_rows(
                parse_strictly(
                    make_text_df(spark, expected), F.col("text"), schema, "parsed"
                )
            )
        )
        == expected
    )


def test_path_extraction_returns_only_json_strings(spark):
    expected = {
        '{"a":{"b":""}}': "",
        '{"a":{"b":5}}': None,
        '{"a":"b"}': None,
        '{"a":{"b":"cut"}': None,
    }
    assert (
        dict(
            collect_rows(
                extract_strings(
                    make_text_df(spark, expected), F.col("text"), {"found": "a.b"}
                )
            )
        )
        == expected
    )


def test_typed_columns_and_rescued_data_reconstruct_original_record(spark):
    records = [
        {"device_id": 1, "heartrate": 70.5, "time": 9},
        {"device_id": "dev-1", "heartrate": "71.5", "time": 1.5},
        {"device_id": 2**63, "Time": 3, "": None, "deep": {"list": [1, "é", None]}},
    ]
    lines = [
        ("file", line_no, json.dumps(record)) for line_no, record in enumerate(records)
    ]
    for row in parse_and_rescue(
        make_df(spark, "source_file string, line_no bigint, line_text string", lines)
    ).collect():
        typed = {
            "device_id": row.device_id,
            "heartrate": row.heartrate,
            "time": row.reading_time,
        }
        rescued = json.loads(row.rescued_data or "{}")
        assert {
            key: value for key, value in typed.items() if value is not None
        } | rescued == records[row.line_no]
        assert row.rescued_keys == sorted(rescued)


def test_field_discovery_counts_each_field_once_per_message(spark):
    fields_df = discover_fields(
        make_text_df(spark, ['{"a":[1,2,1e2],"b":{}}', '{"a":[3],"b":null}']),
        F.col("text"),
    )
    expected = [
        ("a", "array", 2),
        ("a[]", "integer", 2),
        ("a[]", "double", 1),
        ("b", "object", 1),
        ("b", "null", 1),
    ]
    assert_same_rows(fields_df.drop("exact_path"), expected)
    assert "Python" not in get_final_plan(fields_df) and "Arrow" not in get_final_plan(
        fields_df
    )


def test_merged_schema_widens_to_fit_all_observed_types(spark):
    messages = [
        '{"n":1,"mixed":1,"list":[{"a.b":true}],"empty":{}}',
        '{"n":1.5,"mixed":"x","list":[],"void":null}',
    ]
    schema = infer_merged_schema(
        discover_fields(make_text_df(spark, messages), F.col("text"))
    )
    expected = "empty string, list array<struct<`a.b`:boolean>>, mixed string, n double, void string"
    assert as_schema(schema) == as_schema(expected)


def test_infers_struct_for_object_with_thousands_of_keys(spark):
    message = json.dumps({f"k{i}": i for i in range(10_500)})
    assert (
        len(
            as_schema(
                infer_merged_schema(
                    discover_fields(make_text_df(spark, [message]), F.col("text"))
                )
            )
        )
        == 10_500
    )


def test_field_discovery_covers_every_nesting_level(spark):
    fields_df = discover_fields(
        make_text_df(spark, ['{"a":' * 600 + "1" + "}" * 600]), F.col("text")
    )
    expected = [
        (".".join("a" * depth), "object" if depth < 600 else "integer", 1)
        for depth in range(1, 601)
    ]
    assert_same_rows(fields_df.drop("exact_path"), expected)
    assert infer_merged_schema(fields_df).count("struct") == 600


def test_field_discovery_types_numbers_by_literal_syntax_and_deduplicates_paths(spark):
    message = (
        f'{{"big":{"9" * 50},"whole":1.0,"12345678901":0,"a.b":true,"a":{{"b":false}}}}'
    )
    fields_df = discover_fields(make_text_df(spark, [message]), F.col("text")).drop(
        "exact_path"
    )
    expected_types = {
        "big": "integer",
        "whole": "double",
        "12345678901": "integer",
        "a": "object",
        "a.b": "boolean",
    }
    assert_same_rows(fields_df, [(*field, 1) for field in expected_types.items()])


def test_parse_and_rescue_keeps_last_value_for_duplicate_keys(spark):
    line = '{"device_id":1,"device_id":2,"heartrate":70,"d":{"a":1,"a":2},"time":5}'
    lines_df = make_df(
        spark,
        "source_file string, line_no bigint, line_text string",
        [("file", 1, line)],
    )
    assert_same_rows(
        parse_and_rescue(lines_df),
        [("file", 1, 2, 70.0, 5, ["d"], '{"d":{"a":2}}', None)],
    )
