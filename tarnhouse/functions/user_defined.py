"""Helpers for registering user-defined functions callable from both the DataFrame API and SQL.

Prefer SQL functions, which Spark inlines into the query. Both Python UDF types exchange Arrow batches with a worker.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def define_sql_function(
    spark: SparkSession, name: str, parameters: str, returns: str, body: str
) -> None:
    """Create the session-scoped function `name(parameters)` from the SQL expression `body`."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {returns} RETURN {body}"
    )


def define_row_function(
    spark: SparkSession, name: str, rule: Callable[[Any], Any], returns: str
) -> Callable[..., Column]:
    """Register `rule` as a row-at-a-time Python UDF. Null inputs return null without calling `rule`."""

    def apply_null_safe(value):
        return None if value is None else rule(value)

    udf = F.udf(apply_null_safe, returns, useArrow=True)
    spark.udf.register(name, udf)
    return udf


def define_batch_function(
    spark: SparkSession, name: str, rule: Callable[[pd.Series], pd.Series], returns: str
) -> Callable[..., Column]:
    """Register `rule` as a Series-to-Series pandas UDF. Null inputs return null and are not passed to `rule`."""

    def apply_null_safe(values: pd.Series) -> pd.Series:
        return rule(values.dropna()).reindex(values.index)

    udf = F.pandas_udf(apply_null_safe, returns)
    spark.udf.register(name, udf)
    return udf
