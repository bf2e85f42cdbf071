"""Join basket lines with list prices to build the enriched sales table and the item pivot report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators.joins import lookup_join
from tarnhouse.plans.shop.baskets import explode_basket_lines
from tarnhouse.plans.shop.events import read_messages
from tarnhouse.sources.datasets import read_dataset
from tarnhouse.tables import Lake

# Item IDs to pivot on in the sales report, in output column order.
REPORTED_ITEMS = (
    "P_FOAM_K",
    "M_STAN_Q",
    "P_FOAM_S",
    "M_PREM_Q",
    "M_STAN_F",
    "M_STAN_T",
    "M_PREM_K",
    "M_PREM_F",
    "M_STAN_K",
    "M_PREM_T",
    "P_DOWN_S",
    "P_DOWN_K",
)


def join_item_prices(messages: DataFrame, prices: DataFrame) -> DataFrame:
    """Join basket lines to prices on `item_id`, returning one row per matching price and dropping unmatched lines."""
    lines = explode_basket_lines(messages)
    priced_lines = lookup_join(lines, prices.select("item_id", "price"), ["item_id"])
    return priced_lines.select(*lines.drop("item_id").columns, "price", "item_id")


def pivot_quantities_by_item(
    sales: DataFrame, item_ids: Sequence[str] = REPORTED_ITEMS
) -> DataFrame:
    """Pivot `quantity` into one column per ID in `item_ids`, grouping by all other columns.

    Conditional aggregation needs one shuffle, whereas `pivot` needs two.
    """
    sums = [
        F.sum(F.when(F.col("item_id") == item_id, F.col("quantity"))).alias(
            item_id.lower()
        )
        for item_id in item_ids
    ]
    return sales.groupBy(sales.drop("item_id", "quantity").columns).agg(*sums)


def write_sales(lake: Lake, messages: DataFrame, prices: DataFrame) -> DataFrame:
    """Create or replace the enriched sales table from raw messages."""
    return lake.save(join_item_prices(messages, prices), "sales_enriched")


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of basket lines enriched with event fields and list prices."""
    return write_sales(
        Lake.scratch(spark),
        read_messages(spark, data_dir),
        _read_prices(spark, data_dir),
    )


def sales_item_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales quantities pivoted by item and grouped by device, event, location and price."""
    return pivot_quantities_by_item(
        join_item_prices(read_messages(spark, data_dir), _read_prices(spark, data_dir))
    )


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "item_prices")
