"""Typed access to JSON values stored as variants. Expressions are SQL strings, so persistent views can use them too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from tarnhouse.functions.columns import literal

# JSON value kinds, identified by the first three letters of the type that `schema_of_variant` returns.
INTEGER = "BIG"
DECIMAL = "DEC"
DOUBLE = "DOU"
STRING = "STR"
BOOLEAN = "BOO"
OBJECT = "OBJ"
ARRAY = "ARR"
NULL = "VOI"

# JSON value kinds accepted by each column type, narrowest type first.
ACCEPTED_KINDS = {
    "bigint": (INTEGER,),
    "double": (INTEGER, DECIMAL, DOUBLE),
    "string": (STRING,),
    "boolean": (BOOLEAN,),
    "variant": (OBJECT, ARRAY),
}


def value_kind(value: str) -> str:
    """Return the kind of a JSON value. Integers wider than 64 bits are classified as `DECIMAL`."""
    return f"substring(schema_of_variant({value}), 1, 3)"


def object_entries(value: str) -> str:
    """Cast a JSON object to a map of variants. Any other value becomes null."""
    return f"try_cast({value} AS map<string, variant>)"


def elements(value: str) -> str:
    """Cast a JSON array to an array of variants. Any other value becomes null."""
    return f"try_cast({value} AS array<variant>)"


def typed_value(value: str, type_name: str) -> str:
    """Cast to `type_name`, or null on a JSON type mismatch. The string "71.5" is not coerced to a number."""
    accepted_kinds = ", ".join(map(literal, ACCEPTED_KINDS[type_name]))
    return f"if({value_kind(value)} IN ({accepted_kinds}), try_cast({value} AS {type_name}), NULL)"


def cast_to_declared_type(value: str, data_type: DataType) -> str:
    """Recursively cast to `data_type`, nulling mismatched values. As in `from_json`, string fields accept any value."""
    if isinstance(data_type, StructType):
        field_types = {literal(field.name): field.dataType for field in data_type}
        fields_sql = ", ".join(
            f"{key}, {cast_to_declared_type(f'{object_entries(value)}[{key}]', field_type)}"
            for key, field_type in field_types.items()
        )
        return f"if({object_entries(value)} IS NULL, NULL, named_struct({fields_sql}))"
    if isinstance(data_type, ArrayType):
        return f"transform({elements(value)}, element -> {cast_to_declared_type('element', data_type.elementType)})"
    if (
        isinstance(data_type, (StringType, VariantType))
        or data_type.simpleString() not in ACCEPTED_KINDS
    ):
        return f"try_cast({value} AS {data_type.simpleString()})"
    return typed_value(value, data_type.simpleString())


def rescued_entries(record: str, column_types: Mapping[str, str]) -> str:
    """Filter a map of variants to the entries that do not match `column_types`: unknown keys and type mismatches."""
    accepted_pairs = [
        literal(kind + key)
        for key, type_name in column_types.items()
        for kind in (*ACCEPTED_KINDS[type_name], NULL)
    ]
    if not accepted_pairs:
        return record
    return f"map_filter({record}, (key, value) -> {value_kind('value')} || key NOT IN ({', '.join(accepted_pairs)}))"
