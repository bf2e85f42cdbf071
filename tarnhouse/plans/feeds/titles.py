"""SQL UDFs that prefix names with a title, so all queries and views share the same logic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.functions.user_defined import define_sql_function
from tarnhouse.plans.feeds.definitions import CUSTOMERS


def define_title_functions(spark: SparkSession) -> None:
    """Register `titled_name`, which prefixes every name with 'Mr.', and `retitled_name`, which uses 'Ms.' for 'kim'."""
    define_sql_function(
        spark, "titled_name", "person STRING", "STRING", "'Mr. ' || person"
    )
    override_expr = (
        "CASE person WHEN 'kim' THEN 'Ms. ' || person ELSE titled_name(person) END"
    )
    define_sql_function(
        spark, "retitled_name", "person STRING", "STRING", override_expr
    )


def customer_titles_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the temp view `customer_titles`, which applies both title UDFs to every customer record."""
    define_title_functions(spark)
    titles = CUSTOMERS.read(spark, data_dir).selectExpr(
        "source_file",
        "record_no",
        "titled_name(customer_name) AS titled",
        "retitled_name(customer_name) AS retitled",
    )
    titles.createOrReplaceTempView("customer_titles")
    return spark.table("customer_titles")
