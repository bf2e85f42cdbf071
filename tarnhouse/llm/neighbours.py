"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH and exact reranking.

Each vector is hashed to one bucket per table, and each query probes its most promising buckets. A shuffle co-locates
vectors and queries by bucket. The number of probes is tuned by measuring recall against a brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.llm.cross_polytope import CrossPolytopeTables, nearest_in_block
from tarnhouse.operators.joins import lookup_join

_MIN_HASH_BITS = 7
_WIDENING = 8
_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchConfig:
    """Index settings. Buckets are sized for `bucket_rows` vectors; oversized ones are split into tiles of `tile_rows`.

    The probe count is increased until a sample of at most `tuning_queries` queries reaches the target `recall`.
    """

    tables: int = 8
    bucket_rows: int = 512
    tile_rows: int = 1024
    recall: float = 0.97
    tuning_queries: int = 200


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the top `count` matches per query as `query_id`, one-based `rank`, `vec_id` and exact cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties go to the smaller id.
    Fewer than `count` matches are returned only if no more exist. Rows are ignored if the id is null or the vector is
    null, zero or contains a null or non-finite value. Shorter vectors are zero-padded. Each id appears at most once per
    query, with its highest score.
    """
    points = materialize(_limit_duplicate_vectors(_usable(vectors), count + 1))
    queries = materialize(_usable(queries).distinct())
    num_rows, dimensions = (
        points.union(queries).select(F.count("*"), F.max(F.size("embedding"))).first()
    )
    hash_bits = max(
        round(math.log2(max(num_rows, 1) / config.bucket_rows)), _MIN_HASH_BITS
    )
    tables = CrossPolytopeTables(dimensions or 1, config.tables, hash_bits)
    num_probes, recall = tune_probes(points, queries, count, tables, config)
    log.info(
        "probing %d of the %d buckets of each table gives a recall of %.3f",
        num_probes,
        tables.buckets,
        recall,
    )

    index = materialize(_with_cells(points, tables, 1))
    results = []
    while True:
        top_k = materialize(
            _top_k_per_query(
                _search_cells(
                    index,
                    materialize(_with_cells(queries, tables, num_probes)),
                    count,
                    tables,
                    config,
                ),
                count,
            )
        )
        completed_ids = top_k.filter(F.col("rank") == count).select("query_id")
        queries = queries.join(
            completed_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
        )
        if num_probes == tables.buckets or queries.isEmpty():
            return reduce(DataFrame.union, results, top_k)
        results.append(top_k.join(completed_ids, "query_id", "left_semi"))
        num_probes = min(num_probes * _WIDENING, tables.buckets)


def tune_probes(
    points: DataFrame,
    queries: DataFrame,
    count: int,
    tables: CrossPolytopeTables,
    config: SearchConfig,
) -> tuple[int, float]:
    """Return the probes per table needed to reach the target recall on sampled queries, and the measured recall."""
    sample = (
        queries.orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(config.tuning_queries)
        .toArrow()
    )
    query_ids, query_vectors = _unpacked(sample, tables.dimensions)
    ground_truth = _top_k_per_query(
        _brute_force_search(points, query_ids, query_vectors, count, config.tile_rows),
        count,
    )
    neighbours = points.join(F.broadcast(ground_truth), "vec_id").toArrow()
    if not neighbours.num_rows:
        return 1, 1.0
    neighbour_cells = tables.cells(_unpacked(neighbours, tables.dimensions)[1], 1)
    query_indices = [
        query_ids.tolist().index(query_id)
        for query_id in neighbours["query_id"].to_pylist()
    ]
    num_probes = 1
    while True:
        probed_cells = [
            set(cells) for cells in tables.cells(query_vectors, num_probes).tolist()
        ]
        recall = np.mean(
            [
                not probed_cells[i].isdisjoint(cells)
                for i, cells in zip(query_indices, neighbour_cells.tolist())
            ]
        )
        if recall >= config.recall or num_probes == tables.buckets:
            return num_probes, float(recall)
        num_probes = min(math.ceil(num_probes * 1.25), tables.buckets)


def _usable(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    vectors = df.select(F.col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _limit_duplicate_vectors(points: DataFrame, count: int) -> DataFrame:
    """Keep the `count` smallest ids per embedding. Identical vectors tie, so the rest can never appear in a result."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        points.distinct()
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= count)
        .drop("copy")
    )


def _with_cells(
    df: DataFrame, tables: CrossPolytopeTables, num_probes: int
) -> DataFrame:
    def compute_cells(embeddings: pa.Array) -> pa.Array:
        cells = tables.cells(
            _to_scaled_matrix(embeddings, tables.dimensions), num_probes
        )
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
            pa.list_(pa.int64())
        )

    return df.withColumn(
        "cells", F.arrow_udf(compute_cells, "array<bigint>")("embedding")
    )


def _search_cells(
    index: DataFrame,
    probes: DataFrame,
    count: int,
    tables: CrossPolytopeTables,
    config: SearchConfig,
) -> DataFrame:
    """Rank each cell's vectors for the queries that probe it. Skewed cells are salted into tiles on both sides."""
    points, queries = (
        side.select("vec_id", "embedding", F.explode("cells").alias("cell"))
        for side in (index, probes)
    )
    cell_entries = points.select("cell", F.lit(True).alias("is_point")).union(
        queries.select("cell", F.lit(False))
    )
    salt_counts = cell_entries.groupBy("cell").agg(
        F.ceil(F.count_if("is_point") / config.tile_rows).alias("point_lanes"),
        F.ceil(F.count_if(~F.col("is_point")) / config.tile_rows).alias("query_lanes"),
    )
    skewed_cells = materialize(salt_counts.filter("point_lanes > 1 OR query_lanes > 1"))

    def group_by_tile(df: DataFrame, salted_side: str, other_side: str) -> GroupedData:
        def get_salt_count(side: str) -> Column:
            return F.greatest(f"{side}_lanes", F.lit(1))

        with_salt_counts = lookup_join(df, skewed_cells, ["cell"], "left")
        salted = with_salt_counts.withColumn(
            salted_side,
            F.pmod(F.xxhash64("vec_id", "embedding"), get_salt_count(salted_side)),
        )
        replicated = salted.withColumn(
            other_side, F.explode(F.sequence(F.lit(0), get_salt_count(other_side) - 1))
        )
        return replicated.drop("point_lanes", "query_lanes").groupBy(
            "cell", "point", "query"
        )

    def search_tile(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        return _nearest_pairs(
            *_unpacked(query_table, tables.dimensions), point_table, count
        )

    return (
        group_by_tile(queries, "query", "point")
        .cogroup(group_by_tile(points, "point", "query"))
        .applyInArrow(search_tile, _PAIRS_SCHEMA)
    )


def _brute_force_search(
    points: DataFrame,
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    block_size: int,
) -> DataFrame:
    """Scan all points and return the top matches within each block, for a bounded set of queries."""

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_size):
                yield from _nearest_pairs(
                    query_ids, queries, pa.table(batch.slice(start, block_size)), count
                ).to_batches()

    return points.mapInArrow(search_batches, _PAIRS_SCHEMA)


def _top_k_per_query(pairs: DataFrame, count: int) -> DataFrame:
    """Return the top `count` distinct matches per query.

    Duplicate pairs have identical scores, so tasks can prune each query's candidates before the shuffle.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_pairs = pairs.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= count
    )
    deduplicated = top_pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )


def _nearest_pairs(
    query_ids: np.ndarray, queries: np.ndarray, point_table: pa.Table, count: int
) -> pa.Table:
    columns = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    if len(query_ids) and point_table.num_rows:
        columns = nearest_in_block(
            query_ids, queries, *_unpacked(point_table, queries.shape[1]), count
        )
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])


def _unpacked(table: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), _to_scaled_matrix(
        table["embedding"].combine_chunks(), dimensions
    )


def _to_scaled_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to avoid overflow without affecting cosines."""
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
