"""Strict JSON parsing of string columns, using Spark's built-in parser.

`from_json` alone is too permissive for raw feeds: it ignores trailing content after the first value and reports a type
mismatch in the same way as a truncated message. The functions here distinguish these cases.

For duplicate keys at any depth, the last value wins. Spark's parser supports at most 1,000 levels of nesting.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tarnhouse.functions.columns import column, literal
from tarnhouse.functions.json_values import (
    cast_to_declared_type,
    object_entries,
    rescued_entries,
    typed_value,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

# Sentinel key, randomized so that input data cannot spoof it.
_MARKER = f"m{secrets.token_hex(6)}"


def parse_strictly(
    df: DataFrame,
    text: Column,
    schema: StructType | MapType | ArrayType,
    output_col: str,
) -> DataFrame:
    """Parse `text` into `output_col`, which is null unless `text` is exactly one well-formed JSON object or array.

    Keys are case-sensitive. Missing fields are null, as are fields and array elements of the wrong type.
    """
    # Wrap the text in an envelope. The sentinel is the second key only if the text is exactly one complete value.
    envelope = F.concat(
        F.lit(f'{{"{_MARKER}":{{"value":'), "_text", F.lit(f',"{_MARKER}":null}}}}')
    )
    envelope_schema = (
        StructType()
        .add(_MARKER, MapType(StringType(), schema))
        .add("suspect", StringType())
    )
    parsed = _with_column_evaluated_once(
        df.withColumn("_text", text),
        "_frame",
        F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
    )
    contents = F.col("_frame")[_MARKER]
    # Reparse the rare records flagged as corrupt into variants, then cast them to the schema field by field.
    parsed = parse_value(
        parsed, F.when(F.isnotnull("_frame.suspect"), F.col("_text")), "_untyped"
    )
    value = F.when(
        F.isnotnull("_frame.suspect"), F.expr(cast_to_declared_type("_untyped", schema))
    )
    value = value.when(
        F.get(F.map_keys(contents), 1) == _MARKER, F.map_values(contents)[0]
    )
    return _with_column_evaluated_once(parsed, output_col, value).drop(
        "_text", "_frame", "_untyped"
    )


def parse_value(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse `text` into the variant `output_col`, which is null unless `text` is exactly one well-formed JSON value."""
    # Do not restore this setting: Spark rereads it every time it plans this DataFrame.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    envelope = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')))
    parsed = _with_column_evaluated_once(df, output_col, envelope)
    is_complete = F.try_variant_get(output_col, "$[1]", "string") == _MARKER
    return parsed.withColumn(
        output_col,
        F.when(is_complete, F.try_variant_get(output_col, "$[0]", "variant")),
    )


def parse_object(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse `text` into `output_col` as a map of variants, or null unless it is exactly one well-formed JSON object."""
    return _with_column_evaluated_once(
        parse_value(df, text, "_value"), output_col, F.expr(object_entries("_value"))
    ).drop("_value")


def extract_strings(df: DataFrame, text: Column, paths: Mapping[str, str]) -> DataFrame:
    """Add a column for each name in `paths` with the JSON string at its dotted path, or null if there is none."""
    schema = _build_schema_from_paths([path.split(".") for path in paths.values()])
    parsed = parse_strictly(df, text, schema, "_object")
    string_cols = {
        name: F.expr(typed_value(f"_object.{path}", "string"))
        for name, path in paths.items()
    }
    return parsed.withColumns(string_cols).drop("_object")


def unpack_records(
    df: DataFrame, record_col: str, types: Mapping[str, str], rescued_col: str
) -> DataFrame:
    """Losslessly expand `record_col`, as produced by `parse_object`, into one column per key in `types`.

    Unknown keys and type mismatches go into the map column `rescued_col`, which is null or empty if there are none.
    """
    typed = df.withColumns(
        {
            key: F.expr(typed_value(f"{record_col}[{literal(key)}]", type_name))
            for key, type_name in types.items()
        }
    )
    # In most records every entry populates a column, so the rescue expression can be skipped.
    non_null_count = F.length(
        F.concat_ws("", *[F.when(column(key).isNotNull(), "x") for key in types])
    )
    return typed.withColumn(
        rescued_col,
        F.when(
            F.size(record_col) > non_null_count,
            F.expr(rescued_entries(record_col, types)),
        ),
    ).drop(record_col)


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator. A plain projection would be inlined into every filter on its result."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _build_schema_from_paths(paths: list[list[str]]) -> DataType:
    if not all(paths):
        return VariantType()
    schema = StructType()
    for key in dict.fromkeys(path[0] for path in paths):
        schema.add(
            key,
            _build_schema_from_paths([path[1:] for path in paths if path[0] == key]),
        )
    return schema
