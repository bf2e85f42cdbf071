"""Schema comparison, enforcement, evolution and casting."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tarnhouse.functions.columns import column, quoted
from tarnhouse.functions.numbers import parse_plain_number

# A StructType or a DDL string such as "flight_year int, carrier string".
Schema = StructType | str


class SchemaIssue(NamedTuple):
    """A schema difference in one column. `issue` is `extra_column`, `missing_column` or `type_mismatch`."""

    column_name: str
    issue: str


class SchemaMismatch(ValueError):
    def __init__(self, issues: list[SchemaIssue]):
        super().__init__(
            "the rows do not match the table: "
            + ", ".join(f"{name} ({reason})" for name, reason in issues)
        )
        self.issues = issues


class TooManyColumns(ValueError):
    """Raised when record keys hold data rather than field names and would produce too many columns."""


def as_schema(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_schema_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in column_types.items()
    )


def find_schema_issues(actual: StructType, expected: StructType) -> list[SchemaIssue]:
    """List the name and type differences between `actual` and `expected`, ignoring column order and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    issues = [
        SchemaIssue(name, "extra_column")
        for name in actual_types
        if name not in expected_types
    ]
    issues += [
        SchemaIssue(name, "type_mismatch")
        for name in actual_types
        if expected_types.get(name, actual_types[name]) != actual_types[name]
    ]
    return issues + [
        SchemaIssue(name, "missing_column")
        for name in expected_types
        if name not in actual_types
    ]


def enforce_schema(
    df: DataFrame, schema: StructType, fill_missing: bool = False
) -> DataFrame:
    """Reorder the columns of `df` to match `schema`, or raise `SchemaMismatch` before any data is read."""
    issues = find_schema_issues(df.schema, schema)
    errors = [
        issue
        for issue in issues
        if not (fill_missing and issue.issue == "missing_column")
    ]
    if errors:
        raise SchemaMismatch(errors)
    return df if df.columns == schema.names else cast_to_schema(df, schema)


def as_nullable(schema: StructType) -> StructType:
    """Return `schema` with every field nullable, as it would be when read back from Parquet."""
    return StructType(
        [StructField(field.name, field.dataType) for field in schema.toNullable()]
    )


def evolve_schema(schema: StructType, incoming: StructType) -> StructType:
    """Return `schema` with the new columns from `incoming` appended."""
    existing_names = {name.lower() for name in schema.names}
    return as_nullable(
        StructType(
            [
                *schema,
                *(
                    field
                    for field in incoming
                    if field.name.lower() not in existing_names
                ),
            ]
        )
    )


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns and failed casts become null; no rows are dropped."""
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType)
        if source_types[field.name].simpleString() == field.dataType.simpleString():
            return column(field.name)
        if isinstance(source_types[field.name], StringType) and isinstance(
            field.dataType, NumericType
        ):
            return parse_plain_number(column(field.name), field.dataType)
        return column(field.name).try_cast(field.dataType)

    return df.select(
        [cast_field(field).alias(field.name) for field in as_schema(schema)]
    )
