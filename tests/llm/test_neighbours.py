"""Tests for cross-polytope LSH and nearest neighbour search, validated against brute force."""

import math

import numpy as np
import pytest

from tarnhouse.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from tarnhouse.llm.neighbours import SearchConfig, nearest_neighbours
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def assert_approximates_brute_force(results, ids, vectors, query_ids, k=5):
    """Assert that each query has k neighbours ranked by exact cosine similarity and overall recall is at least 90%."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results, hits = sorted(results), 0
    assert [row[:2] for row in results] == [
        (query, rank) for query in sorted(query_ids) for rank in range(1, k + 1)
    ]
    for query in query_ids:
        cosines = dict(zip(ids, unit_vectors @ unit_vectors[ids.index(query)]))
        del cosines[query]
        scores = {
            vec_id: score for query_id, _, vec_id, score in results if query_id == query
        }
        assert list(scores.values()) == pytest.approx(
            sorted(map(cosines.get, scores), reverse=True), abs=1e-12
        )
        hits += len(scores.keys() & sorted(cosines, key=cosines.get)[-k:])
    assert hits >= 0.9 * k * len(query_ids)


def test_hadamard_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize(
    "dimensions, bits", [(1, 7), (3, 7), (20, 9), (64, 7), (300, 7)]
)
def test_more_probes_add_cells_until_all_are_covered(dimensions, bits):
    tables = CrossPolytopeTables(dimensions, 2, bits)
    vectors = np.random.default_rng(0).normal(size=(9, dimensions))
    for one_probe, five_probes, all_probes in zip(
        *(
            map(set, tables.cells(vectors, probes).tolist())
            for probes in (1, 5, 2**bits)
        )
    ):
        assert one_probe < five_probes < all_probes == set(range(2 * 2**bits))


def test_recall_with_multiple_hashes_per_table_and_tiled_hot_bucket(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(1000, 12)), 1 + 0.01 * rng.normal(size=(500, 12))]
    )
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    config = SearchConfig(tables=3, bucket_rows=6, tile_rows=40, tuning_queries=50)
    result = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 5, config)
    assert_approximates_brute_force(
        collect_rows(result), list(range(1500)), vectors, range(0, 1500, 10)
    )


def test_ties_are_broken_by_lowest_id_excluding_self(spark):
    df = make_df(spark, VECTOR_SCHEMA, [(vec_id, [3.0, 4.0]) for vec_id in range(2000)])
    result = nearest_neighbours(df, df.filter("vec_id IN (1, 1999)"), 2)
    assert_same_rows(
        result, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1999, 1, 0, 1.0), (1999, 2, 1, 1.0)]
    )


def test_skips_invalid_vectors_and_returns_all_valid_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (3, [2.0]),
    ]
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    ).selectExpr("*", "1 AS cell")
    result = nearest_neighbours(
        df,
        df.filter("vec_id = 0 OR vec_id >= 10"),
        5,
        SearchConfig(tables=1, recall=0.1),
    )
    assert_same_rows(result, [(0, 1, 3, 1.0), (0, 2, 2, 0.0), (0, 3, 1, -1.0)])
