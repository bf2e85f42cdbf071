"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.operators.joins import salted_join


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given (`left`, `right`) edges, map each non-root `node` to its `root`, the smallest node in its component.

    The number of iterations is logarithmic in the component size, regardless of its diameter. Adjacency lists are
    never collected, and each step is materialized in the shared directory.
    """
    endpoint_cols = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("root")
    edges_df = materialize(
        pairs_df.select(*endpoint_cols).filter("node != root").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return salted_join(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = salted_join(edges_df, _min_neighbours(edges_df), ["node"], "left")
    return joined_df.select(
        child_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_larger = 1 AND degree > 1").isEmpty()
