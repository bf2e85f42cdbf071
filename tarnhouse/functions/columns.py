"""Helpers for SQL quoting, column references, predicates and row counts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, so it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal, escaping special characters and preventing variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def is_true(condition: Column | str) -> Column:
    """Evaluate `condition`, treating null as false."""
    return F.coalesce(
        F.expr(condition) if isinstance(condition, str) else condition, F.lit(False)
    )


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return reduce(and_, [column(name).isNotNull() for name in column_names])


def is_blank(text: Column) -> Column:
    """Return true where `text` is empty or contains only whitespace."""
    return ~text.rlike(r"\S")


def row_count(name: str) -> Column:
    return F.count("*").alias(name)
