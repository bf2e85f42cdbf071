"""Tests for reading malformed CSV files and writing lossless exports. The corrupted lines are synthetic."""

import pytest

from tarnhouse.sources.csv_files import (
    count_data_lines,
    read_with_schema,
    read_with_inferred_schema,
    read_text_columns,
)
from tests.building import make_df, write_text_file
from tests.comparing import assert_same_rows


def test_read_with_schema_keeps_all_data_lines(spark, tmp_path):
    lines = [
        "n,name",
        '1,"a, ""b"""',
        "",
        "x,bad number",
        "2",
        "3, padded ,surplus",
        "n,name",
        "  ",
    ]
    csv_dir = write_text_file(tmp_path, "first.csv", *lines)
    write_text_file(tmp_path, "header only.csv", "n,name")
    expected = [
        (1, 'a, "b"'),
        (None, "bad number"),
        (2, None),
        (3, " padded "),
        (None, "name"),
    ]
    assert_same_rows(
        read_with_schema(spark, csv_dir, "number int, label string"), expected
    )
    assert count_data_lines(spark, csv_dir) == len(expected)


def test_header_is_skipped_once_when_file_spans_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    csv_dir = write_text_file(tmp_path, "long.csv", "n", *map(str, range(200)))
    assert_same_rows(read_with_schema(spark, csv_dir, "n int"), list(zip(range(200))))
    assert count_data_lines(spark, csv_dir) == 200


def test_read_text_columns_uses_header_names_and_preserves_raw_values(spark, tmp_path):
    df = read_text_columns(
        spark, write_text_file(tmp_path, "a.csv", "code,label", "007, 1", ',""')
    )
    assert df.dtypes == [("code", "string"), ("label", "string")]
    assert_same_rows(df, [("007", " 1"), (None, None)])


@pytest.mark.parametrize("place", [0, 500])
def test_schema_inference_considers_every_row(spark, tmp_path, place):
    cases = [
        ("1", "2147483647", "int"),
        ("1", "2147483648", "bigint"),
        ("1", "9" * 20, "double"),
        ("1", "1.0E10", "double"),
        ("1", "M", "string"),
        ("1", '"1,2"', "string"),
        ("1.5", "1D", "string"),
        ("", "5", "int"),
        ("", "", "string"),
        ("2013-07-07", "2013-07-08", "string"),
    ]
    base_values, outliers, expected_types = zip(*cases)
    lines = [",".join(base_values)] * 500
    lines[place:place] = [
        ",".join([*base_values[:i], value, *base_values[i + 1 :]])
        for i, value in enumerate(outliers)
    ]
    header = ",".join(f"c{i}" for i in range(len(cases)))
    df = read_with_inferred_schema(
        spark, write_text_file(tmp_path, "a.csv", header, *lines)
    )
    assert tuple(type_name for _, type_name in df.dtypes) == expected_types
    assert len(df.collect()) == len(lines)


def test_csv_export_round_trips_rows(spark, lake):
    labels = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        'say "hi"',
        "back\\",
        "#",
        "é𝒜",
        "null",
    ]
    labels += ["line\nbreak", "cr\rlf\r\n"]
    rows = [(label, 0.5, i) for i, label in enumerate(labels)] + [(None, None, None)]
    schema = "label string, share float, place bigint"
    lake.save_csv(make_df(spark, schema, rows[:1]), "export")
    assert_same_rows(lake.save_csv(make_df(spark, schema, rows), "export"), rows)
