"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def hour_of(hhmm: Column | str) -> Column:
    """Extract the hour from a time in hhmm format: 837 gives 8 and 2400 gives 24."""
    return F.floor((F.col(hhmm) if isinstance(hhmm, str) else hhmm) / 100)


def utc_date_sql(epoch_micros: str) -> str:
    """Build a SQL expression that converts epoch microseconds to a UTC date using exact integer arithmetic."""
    micros = f"({epoch_micros})"
    days = (
        f"{micros} div {_MICROS_PER_DAY} - if({micros} % {_MICROS_PER_DAY} < 0, 1, 0)"
    )
    return f"date_from_unix_date(cast({days} AS INT))"


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_date_sql(f"unix_micros({timestamp_column})"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal from a timezone-aware datetime."""
    return F.timestamp_micros(F.lit((timestamp - _EPOCH) // timedelta(microseconds=1)))
