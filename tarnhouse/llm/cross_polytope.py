"""Multiprobe cross-polytope LSH (Andoni et al., 2015) and exact cosine similarity ranking within a block of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3
_MAX_BATCH_ELEMENTS = 1 << 20

# Maximum floating-point difference between a cosine computed by matrix multiplication and one computed pairwise.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CrossPolytopeTables:
    """A set of `tables` LSH tables with `2 ** bits` buckets each, for vectors of length `dimensions`.

    Each hash rotates a vector and returns the nearest signed axis. A bucket id concatenates enough hashes to fill
    `bits` bits; the last hash may use only a subset of the axes. A *cell* is a bucket id that is unique across tables.
    """

    dimensions: int
    tables: int
    bits: int
    seed: int = 0

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def cells(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return the `probes` cells per table most likely to contain each vector's neighbours; 1 gives its own cell."""
        batch_size = max(_MAX_BATCH_ELEMENTS // (probes * self._width), 1)
        batches = [
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        ]
        return np.block(
            [
                [self._probe(batch, table, probes) for table in range(self.tables)]
                for batch in batches
            ]
        )

    @property
    def _width(self) -> int:
        return 1 << (self.dimensions - 1).bit_length()

    def _probe(self, vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Select the top buckets one hash at a time, as a bucket's score sums the vector's coordinates on its axes."""
        bits_per_hash = self._width.bit_length()
        cells = np.full((len(vectors), 1), table)
        scores = np.zeros((len(vectors), 1))
        for bit_offset in range(0, self.bits, bits_per_hash):
            n_vertices = 1 << min(bits_per_hash, self.bits - bit_offset)
            coords = self._rotated(vectors, table, bit_offset)[:, : n_vertices // 2]
            candidate_scores = (
                scores[:, :, None] + np.hstack([coords, -coords])[:, None, :]
            ).reshape(len(vectors), -1)
            top_idx = np.argpartition(
                -candidate_scores, min(probes, candidate_scores.shape[1]) - 1, axis=1
            )[:, :probes]
            cells = (
                np.take_along_axis(cells, top_idx // n_vertices, axis=1) * n_vertices
                + top_idx % n_vertices
            )
            scores = np.take_along_axis(candidate_scores, top_idx, axis=1)
        return cells

    def _rotated(self, vectors: np.ndarray, *seed_keys: int) -> np.ndarray:
        """Apply a pseudo-random rotation: three rounds of random sign flips and a fast Hadamard transform."""
        columns = np.zeros((self._width, len(vectors)))
        columns[: self.dimensions] = vectors.T
        for signs in np.random.default_rng([self.seed, *seed_keys]).choice(
            [-1.0, 1.0], (_ROTATION_STEPS, self._width, 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns.T


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    result = columns / np.sqrt(len(columns))
    stride = 1
    while stride < len(columns):
        pairs = result.reshape(-1, 2, stride * columns.shape[1])
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return result


def nearest_in_block(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, neighbour ids and cosine scores for each query's `k` nearest neighbours, excluding itself.

    Candidates are selected by matrix multiplication and then rescored pairwise, so a pair gets a bit-identical score
    in every block. Ties are broken by the smaller id.
    """
    query_norms, norms = (
        np.sqrt((matrix * matrix).sum(axis=1)) for matrix in (queries, vectors)
    )
    approx_scores = (queries / query_norms[:, None]) @ (vectors / norms[:, None]).T
    approx_scores[query_ids[:, None] == ids] = -np.inf
    kth_scores = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids)), None
    ]
    rows, columns = np.nonzero(approx_scores > kth_scores - _ROUNDING_TOLERANCE)

    scores = np.zeros(len(rows))
    batch_size = max(_MAX_BATCH_ELEMENTS // vectors.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        row_idx = rows[start : start + batch_size]
        col_idx = columns[start : start + batch_size]
        scores[start : start + batch_size] = (queries[row_idx] * vectors[col_idx]).sum(
            axis=1
        ) / (query_norms[row_idx] * norms[col_idx])
    order = np.lexsort([ids[columns], -scores, rows])
    top_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return query_ids[rows[top_idx]], ids[columns[top_idx]], scores[top_idx]
