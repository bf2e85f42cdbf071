"""Field discovery and merged schema inference for JSON messages."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import quoted
from tarnhouse.functions.json_values import (
    BOOLEAN,
    INTEGER,
    NULL,
    STRING,
    elements,
    object_entries,
    value_kind,
)
from tarnhouse.operators.schemas import TooManyColumns
from tarnhouse.sources.json_text import parse_value

MAX_SCHEMA_FIELDS = 1_000_000

# Truncate long digit sequences outside strings, so that a number's inferred type depends only on its notation.
_STRING_OR_LONG_NUMBER = r'("(?:[^"\\]++|\\.)*+"?)|([0-9]{9})[0-9]+'

_CHILDREN = rf"""coalesce(
    transform(map_entries({object_entries("node.value")}), entry ->
        named_struct('path', node.path || '.' || regexp_replace(entry.key, r'[\\.\[]', r'\\$0'), 'value', entry.value)),
    transform({elements("node.value")}, element -> named_struct('path', node.path || '[]', 'value', element)),
    array())"""
_JSON_TYPE = f"""CASE
    WHEN {object_entries("node.value")} IS NOT NULL THEN 'object'
    WHEN {elements("node.value")} IS NOT NULL THEN 'array'
    ELSE coalesce(map('{STRING}', 'string', '{INTEGER}', 'integer', '{BOOLEAN}', 'boolean', '{NULL}', 'null')
        [{value_kind("node.value")}], 'double') END"""

# Breadth-first traversal of a message's objects and arrays. Emits "<type> <path>" for each value.
_WALK = f"""aggregate(
    sequence(0, brackets),
    named_struct('level', array(named_struct('path', '', 'value', message)), 'found', cast(array() AS array<string>)),
    (walk, depth) -> if(size(walk.level) = 0, walk, named_struct(
        'level', flatten(transform(walk.level, node -> {_CHILDREN})),
        'found', array_union(walk.found, transform(walk.level, node -> {_JSON_TYPE} || ' ' || node.path)))),
    walk -> walk.found)"""

_PATH_SEGMENT = re.compile(r"\[\]|\.(?:[^\\.\[]|\\.)*")
_SCALAR_TYPES = {
    "boolean": "boolean",
    "integer": "bigint",
    "double": "double",
    "double integer": "double",
}


def discover_fields(df: DataFrame, json_col: Column) -> DataFrame:
    """Count the messages that contain each field path and JSON type, at any nesting depth.

    `field_path` joins keys with `.` and marks array elements with `[]`. `exact_path` also has a leading dot and
    backslash-escapes those delimiters inside keys. Input that is not a single well-formed JSON object is skipped.
    Messages are traversed map-side with built-in functions, and only counts are shuffled.
    """
    normalized = df.select(
        F.regexp_replace(json_col, _STRING_OR_LONG_NUMBER, "$1$2").alias("text")
    )
    messages = parse_value(normalized, F.col("text"), "message")
    messages = messages.withColumn("brackets", F.regexp_count("text", F.lit(r"[{\[]")))
    message_fields = messages.select(
        F.explode(F.array(F.expr(_WALK))).alias("found")
    ).filter("found[0] = 'object '")

    # Most messages share a few schemas. A dotted key can collide with a nested field's path; count that path once.
    schemas = message_fields.groupBy("found").count()
    schemas = schemas.withColumn(
        "plain",
        F.transform("found", lambda field: F.regexp_replace(field, r"\\(.)", "$1")),
    )
    fields = schemas.select("plain", "count", F.posexplode("found")).filter("pos > 0")
    unescaped = F.col("plain")[F.col("pos")]
    json_type, path = (F.split(unescaped, r" \.", 2)[index] for index in (0, 1))
    is_first = F.array_position("plain", unescaped) == F.col("pos") + 1
    return fields.groupBy(path.alias("field_path"), json_type.alias("json_type")).agg(
        F.sum(F.when(is_first, F.col("count"))).alias("messages"),
        F.min(F.split("col", " ", 2)[1]).alias("exact_path"),
    )


def infer_merged_schema(fields: DataFrame) -> str:
    """Merge the output of `discover_fields` into a single struct type, returned as a DDL string.

    Fields with several types are widened to a common type. Incompatible and always-empty fields stay JSON strings.
    Raises `TooManyColumns` if the field count exceeds `MAX_SCHEMA_FIELDS`.
    """
    field_rows = fields.select("exact_path", "json_type").take(MAX_SCHEMA_FIELDS + 1)
    if len(field_rows) > MAX_SCHEMA_FIELDS:
        raise TooManyColumns(f"the messages have more than {MAX_SCHEMA_FIELDS} fields")
    json_types = defaultdict(set)
    child_types = defaultdict(dict)
    for path, json_type in field_rows:
        json_types[tuple(_PATH_SEGMENT.findall(path))].add(json_type)
    for segments in sorted(json_types, key=len, reverse=True):
        type_names = " ".join(sorted(json_types[segments] - {"null"}))
        if type_names == "array":
            data_type = f"array<{child_types[segments].get('[]', 'string')}>"
        else:
            data_type = (
                _struct_ddl(child_types[segments])
                if type_names == "object" and child_types[segments]
                else _SCALAR_TYPES.get(type_names, "string")
            )
        child_types[segments[:-1]][segments[-1]] = data_type
    return _struct_ddl(child_types[()])


def _struct_ddl(types_by_segment: dict[str, str]) -> str:
    types = {
        re.sub(r"\\(.)", r"\1", segment[1:]): data_type
        for segment, data_type in types_by_segment.items()
    }
    return (
        f"struct<{', '.join(f'{quoted(key)}: {types[key]}' for key in sorted(types))}>"
    )
