"""Read CSV files with headers as strings or with an explicit or inferred schema, and write them losslessly."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnhouse.functions.columns import column
from tarnhouse.operators.schemas import Schema, as_schema, cast_to_schema
from tarnhouse.session import create_small_df
from tarnhouse.sources.datasets import file_name, reader_path

# Fields are quoted with double quotes; embedded quotes are escaped by doubling them.
DIALECT = {"header": "true", "quote": '"', "escape": '"'}

# Preserve whitespace. Nulls are written as empty fields and empty strings as "".
WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Exports may contain multiline fields. Using a Unicode noncharacter as the null sentinel distinguishes "" from null.
EXPORT_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": chr(0xFDD0),
}

# Multiline CSV files are not splittable across tasks, so limit the size of each exported file.
EXPORT_ROWS_PER_FILE = 1_000_000

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DOUBLE_PATTERN = r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"

# Inferred types ranked from narrowest to widest, and patterns for values guaranteed to fit each type.
_NO_VALUE, _INT, _BIGINT, _DOUBLE, _STRING = range(5)
_TYPE_NAMES = {
    _NO_VALUE: "string",
    _INT: "int",
    _BIGINT: "bigint",
    _DOUBLE: "double",
    _STRING: "string",
}
_FAST_PATH_PATTERNS = {
    _NO_VALUE: "",
    _INT: "-?[0-9]{1,9}",
    _BIGINT: "-?[0-9]{1,18}",
    _DOUBLE: r"-?[0-9]+(?:\.[0-9]+)?",
}
_SAMPLE_ROWS = 100


def read_text_columns(
    spark: SparkSession, path: str | list[str], multiline: bool = False
) -> DataFrame:
    """Read all fields as strings, taking column names from the header. Empty fields become null."""
    return spark.read.options(**DIALECT, multiLine=multiline).csv(path)


def read_by_header(
    spark: SparkSession, paths: list[str], multiline: bool = False
) -> DataFrame:
    """Read files whose headers may differ as strings, union them by column name, and add a `source_file` column."""
    lines = spark.read.text(paths).filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    )
    indexed_lines = lines.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("place")
    )
    headers = indexed_lines.groupBy("file_path").agg(
        F.min_by("value", "place").alias("header")
    )
    dfs = [
        read_text_columns(spark, list(map(reader_path, urls)), multiline).withColumn(
            "source_file", file_name()
        )
        for _, urls in sorted(
            headers.groupBy("header").agg(F.collect_list("file_path")).collect()
        )
    ]
    empty_df = create_small_df(spark, [], "source_file string")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs, empty_df
    )


def read_with_schema(
    spark: SparkSession, path: str | list[str], schema: Schema
) -> DataFrame:
    """Read fields by position using `schema`, without dropping any rows.

    Extra fields are dropped. Missing fields become null, as do numeric fields that are not plain numbers of their type.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in as_schema(schema).names]
    )
    return cast_to_schema(
        spark.read.schema(string_schema).options(**DIALECT).csv(path), schema
    )


def read_with_inferred_schema(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files, casting each column to the narrowest of int, bigint, double and string that fits its values."""
    raw_df = read_text_columns(spark, path, multiline)
    return raw_df.select(
        [
            column(name).cast(dtype).alias(name)
            for name, dtype in infer_types(raw_df).items()
        ]
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer column types from all rows of a DataFrame of strings.

    A sample of the first rows gives a lower bound for each type. A single regex over each row then filters out rows
    that need no type widening, so only the rest are checked field by field. Spark's built-in inference would also
    infer dates, booleans and decimals, and treat codes such as `1D` as numbers.
    """
    type_ranks = _get_widest_types(
        create_small_df(df.sparkSession, df.take(_SAMPLE_ROWS), df.schema.toDDL())
    )
    candidate_columns = [name for name, rank in type_ranks.items() if rank < _STRING]
    if candidate_columns:
        line = F.concat_ws(
            ",", *[F.coalesce(column(name), F.lit("")) for name in candidate_columns]
        )
        row_pattern = ",".join(
            f"(?:{_FAST_PATH_PATTERNS[type_ranks[name]]})?"
            for name in candidate_columns
        )
        unmatched_df = df.select(*map(column, candidate_columns)).filter(
            ~line.rlike(rf"\A{row_pattern}\z")
        )
        type_ranks |= {
            name: max(rank, type_ranks[name])
            for name, rank in _get_widest_types(unmatched_df).items()
        }
    return {name: _TYPE_NAMES[rank] for name, rank in type_ranks.items()}


def count_data_lines(spark: SparkSession, path: str) -> int:
    """Count non-blank lines, excluding each file's header, without using the CSV parser."""
    lines = spark.read.text(path).filter(F.col("value").rlike(r"[^\x00-\x20]"))
    return (
        lines.groupBy("_metadata.file_path")
        .count()
        .select(F.sum(F.col("count") - 1))
        .first()[0]
        or 0
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV export that round-trips losslessly when read with `EXPORT_OPTIONS`."""
    df.write.mode(mode).options(
        **WRITE_OPTIONS, maxRecordsPerFile=EXPORT_ROWS_PER_FILE
    ).csv(path)


def _get_widest_types(df: DataFrame) -> dict[str, int]:
    max_ranks = [
        F.coalesce(F.max(_width(column(name))), F.lit(_NO_VALUE)) for name in df.columns
    ]
    return dict(zip(df.columns, df.select(max_ranks).first()))


def _width(value: Column) -> Column:
    """Return the rank of the narrowest type that can represent a string value."""
    bigint_value = value.try_cast("bigint")
    integer_rank = (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), _INT)
        .when(bigint_value.isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    numeric_rank = F.when(value.rlike(_INTEGER_PATTERN), integer_rank).when(
        value.rlike(_DOUBLE_PATTERN), _DOUBLE
    )
    return numeric_rank.when(value.isNotNull(), _STRING)
