"""Data-quality rules that warn, drop a row or fail an update, and constraints on stored tables.

A rule treats a null result as a violation. A constraint treats it as passing, like a SQL CHECK constraint.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import is_true
from tarnhouse.operators.joins import lookup_join

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should satisfy, and the action to take on a violation."""

    name: str
    condition: str
    action: Literal["warn", "drop", "fail"] = "warn"

    def __post_init__(self):
        if self.action not in ("warn", "drop", "fail"):
            raise ValueError(f"rule {self.name} has the unknown action {self.action!r}")


class CountMismatch(RuntimeError):
    """Raised when the source and target row counts differ."""


class RuleViolation(ValueError):
    """Raised when rows violate constraints. `violations` maps each constraint name to its violation count."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{count} rows break {name}" for name, count in violations.items()
            )
        )
        self.violations = dict(violations)


def passes_rules(rules: Sequence[Rule], action: str) -> Column:
    """Return a predicate matching rows that pass every rule with the given action."""
    return reduce(
        and_,
        [is_true(rule.condition) for rule in rules if rule.action == action],
        F.lit(True),
    )


def rule_metrics(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Count passing and failing rows per rule, grouped by the `by` columns, in a single pass."""
    metric_structs = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action).alias("action"),
            F.count_if(is_true(rule.condition)).alias("passed"),
            F.count_if(~is_true(rule.condition)).alias("failed"),
        )
        for rule in rules
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*metric_structs).alias("outcomes"))
        .select(*by, F.inline("outcomes"))
    )


def drop_failed_units(df: DataFrame, metrics_df: DataFrame, unit_col: str) -> DataFrame:
    """Drop every unit (e.g. an input file) whose `rule_metrics` show a violated `fail` rule, and log the totals."""
    failures_df = metrics_df.filter((F.col("action") == "fail") & (F.col("failed") > 0))
    for totals in (
        failures_df.groupBy("rule_name")
        .agg(F.sum("failed"), F.count_distinct(unit_col), F.max(unit_col))
        .collect()
    ):
        log.warning(
            "%s is broken by %d rows; refused so far: %d, the last being %s", *totals
        )
    return lookup_join(
        df, failures_df.select(unit_col), [unit_col], "left_anti"
    ).select(df.columns)


def expect_count(target_df: DataFrame, expected_count: int, description: str) -> int:
    """Return the row count of `target_df`, or raise `CountMismatch` if it differs from `expected_count`."""
    actual_count = target_df.count()
    if actual_count != expected_count:
        raise CountMismatch(
            f"{description}: the source has {expected_count} rows and the copy {actual_count}"
        )
    log.info("%s: %d rows in source and copy", description, actual_count)
    return actual_count


def breaks(constraint: str) -> Column:
    """Return a predicate matching rows for which the constraint evaluates to false."""
    return is_true(~F.expr(constraint))


def check_constraints(df: DataFrame, constraints: Mapping[str, str]) -> None:
    """Raise `RuleViolation` if any row violates a constraint."""
    audit_df = audit_constraints(df, constraints).filter("violations > 0")
    if violations := dict(audit_df.select("constraint_name", "violations").collect()):
        raise RuleViolation(violations)


def satisfies_constraints(constraints: Mapping[str, str]) -> Column:
    """Return a predicate matching rows that violate none of the constraints."""
    return reduce(and_, [~breaks(sql) for sql in constraints.values()], F.lit(True))


def audit_constraints(df: DataFrame, constraints: Mapping[str, str]) -> DataFrame:
    """Report each constraint's violation count and whether it can be enabled, in a single pass."""
    metric_structs = [
        F.struct(
            F.lit(name).alias("constraint_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(breaks(sql)).alias("violations"),
            (F.count_if(breaks(sql)) == 0).alias("can_enable"),
            F.count_if(satisfies_constraints(constraints)).alias("clean_rows"),
        )
        for name, sql in constraints.items()
    ]
    return df.agg(F.array(*metric_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
