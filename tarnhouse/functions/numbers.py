"""Numeric parsing for dirty string data. These expressions never raise, regardless of ANSI mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType, IntegralType

# A plain number is digits with an optional minus sign and fractional part. Surrounding spaces are ignored.
_PLAIN_INTEGER = r"\A *-?[0-9]+ *\z"
_PLAIN_DECIMAL = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"


def is_plain_number(text: Column) -> Column:
    return F.coalesce(text.rlike(_PLAIN_DECIMAL), F.lit(False))


def parse_plain_number(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`, returning null unless it is a plain number that fits the type.

    A direct cast would also accept `NaN`, `1e3` and `7d`, and would overflow to infinity.
    """
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast(data_type))
    number = text.try_cast(data_type)
    return F.when(text.rlike(_PLAIN_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_measurement(
    text: Column, sentinels: Mapping[str, float], missing: float | None = None
) -> Column:
    """Parse a float measurement, mapping exact matches in `sentinels` to their values and null to `missing`."""
    result = F.when(text.isNull(), F.lit(missing).cast("float"))
    for sentinel, number in sentinels.items():
        result = result.when(text == sentinel, F.lit(number).cast("float"))
    return result.otherwise(parse_plain_number(text, FloatType()))
