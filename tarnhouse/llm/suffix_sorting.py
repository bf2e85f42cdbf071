"""Multikey quicksort (Bentley and Sedgewick, 1997) and longest common prefix (LCP) helpers for byte matrix rows."""

from __future__ import annotations

import numpy as np

KEY_BYTES = 8


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix. Its width must be a multiple of `KEY_BYTES`.

    Each range of rows is three-way partitioned around a pivot key. Only the equal partition advances to the next key,
    so common prefixes are never read twice. All pending ranges are partitioned together to keep the work vectorized.
    """
    keys = np.ascontiguousarray(strings).view(">u8").T.astype(np.uint64, order="C")
    n_keys, n_rows = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    start, size, depth = (
        np.array([value] if n_rows > 1 else [], np.int64) for value in (0, n_rows, 0)
    )
    while len(start):
        offsets = np.cumsum(size) - size
        indices = _concat_ranges(start, size)
        rows = order[indices]
        key = keys.ravel()[np.repeat(depth * n_rows, size) + rows]
        pivot = np.repeat(key[offsets + rng.integers(size)], size)
        partitions = []
        for mask, part_depth in (
            (key < pivot, depth),
            (key == pivot, depth + 1),
            (key > pivot, depth),
        ):
            part_size = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[_concat_ranges(start, part_size)] = np.compress(mask, rows)
            partitions.append(
                np.stack([start, part_size, part_depth])[
                    :, (part_size > 1) & (part_depth < n_keys)
                ]
            )
            start = start + part_size
        start, size, depth = np.concatenate(partitions, axis=1)
    return order


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise common prefix length of `left` and `right` in bytes. `right` may be a single row."""
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        mismatches.shape[1],
    )


def lcp_array(strings: np.ndarray) -> np.ndarray:
    """Compute the LCP array of sorted rows."""
    lcp = np.zeros(len(strings), np.int64)
    lcp[1:] = common_prefix_lengths(strings[1:], strings[:-1])
    return lcp


def _concat_ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    ends = np.cumsum(size)
    return np.repeat(start - ends + size, size) + np.arange(ends[-1])
