"""Executor-side steps of suffix-array deduplication: extracting suffixes and finding duplicates within a bucket.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position of its
`PREFIX_BYTES`-byte substring with the smallest hash. The anchor depends only on the window's bytes, so identical
windows have the same anchor offset. Only suffixes that start at an anchor therefore need sorting: about 1 in 40 for
100-byte windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tarnhouse.llm.suffix_sorting import (
    KEY_BYTES,
    common_prefix_lengths,
    multikey_quicksort,
    lcp_array,
)

PREFIX_BYTES = 16

# Scan text in batches small enough for the working arrays to fit in the CPU cache.
_BATCH_BYTES = 1 << 15
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Passage(NamedTuple):
    """A byte slice of document `doc` at offset `start`. `variant` distinguishes different texts with the same id."""

    doc: int
    variant: int
    start: int
    data: bytes


def suffix_dtype(length: int) -> np.dtype:
    """Return the structured dtype of a suffix record for windows of `length` bytes.

    A record represents the windows that start `nearest` to `farthest` bytes before `position`. `behind` and `ahead`
    hold their zero-padded bytes on either side of that position. `echoes` counts the immediately following windows
    that are duplicates of these.
    """
    n_behind, n_ahead = (
        -(-size // KEY_BYTES) * KEY_BYTES for size in (length - PREFIX_BYTES, length)
    )
    text_fields = [("behind", "u1", (n_behind,)), ("ahead", "u1", (n_ahead,))]
    location_fields = [("doc", "<i8"), ("variant", "<i4"), ("position", "<i4")]
    return np.dtype(
        [
            *text_fields,
            *location_fields,
            ("nearest", "<i2"),
            ("farthest", "<i2"),
            ("echoes", "<i4"),
        ]
    )


def range_keys(suffixes: np.ndarray) -> np.ndarray:
    """Return range partitioning keys: the suffix bytes, then the location to spread equal suffixes across buckets."""
    start, end = (suffixes.dtype.fields[name][1] for name in ("ahead", "nearest"))
    return suffixes.getfield(f"S{end - start}", start)


def iter_suffix_batches(
    passages: Iterable[Passage], length: int
) -> Iterator[np.ndarray]:
    """Yield size-bounded arrays of suffix records that cover every window in the passages."""
    batch, batch_bytes = [], 0
    for doc, variant, start, data in passages:
        for offset in range(0, len(data) - length + 1, _BATCH_BYTES):
            batch.append(
                Passage(
                    doc,
                    variant,
                    start + offset,
                    data[offset : offset + _BATCH_BYTES + length - 1],
                )
            )
            batch_bytes += len(batch[-1].data)
            if batch_bytes >= _BATCH_BYTES:
                yield _extract_suffixes(batch, length)
                batch, batch_bytes = [], 0
    if batch:
        yield _extract_suffixes(batch, length)


class Bucket:
    """The suffixes between two splitters, with a mask of the windows that have an earlier occurrence in the bucket."""

    def __init__(self, suffixes: np.ndarray, length: int):
        self._suffixes, self._length = suffixes, length
        self._offsets = np.arange(length - PREFIX_BYTES + 1)
        order = multikey_quicksort(suffixes["ahead"])
        max_lcp = _max_neighbour_lcp(lcp_array(suffixes["ahead"][order]))
        self._alike = order[max_lcp + suffixes["farthest"][order] >= length]
        self._repeated = np.zeros((len(suffixes), len(self._offsets)), bool)
        self._repeated[self._alike] = self._find_repeated(suffixes[self._alike])

    def repeated_spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the suffix, start and end of each span of duplicate windows. Spans may overlap."""
        is_duplicate = np.pad(self._repeated[self._alike], ((0, 0), (1, 1)))
        rows, edges = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
        matched = self._suffixes[self._alike[rows[::2]]]
        periodic = self._suffixes[self._suffixes["echoes"] > 0]
        last_stored_start = periodic["position"] - periodic["nearest"]
        first_start = (
            np.concatenate([matched["position"] - edges[1::2], last_stored_start]) + 1
        )
        last_start = np.concatenate(
            [matched["position"] - edges[::2], last_stored_start + periodic["echoes"]]
        )
        return (
            np.concatenate([matched, periodic]),
            first_start,
            last_start + self._length,
        )

    def boundary_windows(
        self, splitters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the suffix, start and bytes of this bucket's first occurrences that may also occur in another bucket.

        Identical windows can only be separated by a splitter whose prefix matches their bytes from the anchor onwards.
        """
        ahead = self._suffixes["ahead"]
        max_lcp = np.zeros(len(self._suffixes), np.int64)
        for splitter in splitters.view(np.uint8).reshape(
            len(splitters), splitters.itemsize
        ):
            max_lcp = np.maximum(
                max_lcp, common_prefix_lengths(ahead, splitter[: ahead.shape[1]])
            )
        nearest = np.maximum(self._suffixes["nearest"], self._length - max_lcp)
        farthest = self._suffixes["farthest"]
        indices = np.flatnonzero(nearest <= farthest)
        for offset in self._offsets:
            rows = indices[
                (nearest[indices] <= offset)
                & (offset <= farthest[indices])
                & ~self._repeated[indices, offset]
            ]
            if len(rows):
                suffixes = self._suffixes[rows]
                head = suffixes["behind"][:, ::-1][:, :offset]
                tail = suffixes["ahead"][:, : self._length - offset]
                yield suffixes, suffixes["position"] - offset, np.hstack(
                    [head[:, ::-1], tail]
                )

    def _find_repeated(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a (suffix, offset) mask of the windows that have an earlier occurrence. `suffixes` must be sorted.

        Windows are identical if they match on both sides of the anchor. Matches after the anchor form contiguous runs
        in suffix order, and matches before it form runs when sorted by the reversed preceding bytes.
        """
        reversed_behind = suffixes["behind"][:, ::-1]
        order = multikey_quicksort(reversed_behind)
        rank = np.argsort(order)
        lcp_ahead = lcp_array(suffixes["ahead"])
        lcp_behind = lcp_array(reversed_behind[order])
        nearest = np.maximum(
            suffixes["nearest"], self._length - _max_neighbour_lcp(lcp_ahead)
        )
        farthest = np.minimum(
            suffixes["farthest"], _max_neighbour_lcp(lcp_behind)[rank]
        )
        corpus_rank = _corpus_ranks(suffixes)

        is_duplicate = np.zeros((len(suffixes), len(self._offsets)), bool)
        for offset in self._offsets:
            rows = np.flatnonzero((nearest <= offset) & (offset <= farthest))
            run_ids = (
                np.cumsum(lcp_ahead < self._length - offset)[rows],
                np.cumsum(lcp_behind < offset)[rank[rows]],
            )
            unique_keys, window_ids = np.unique(
                run_ids[0] << 32 | run_ids[1], return_inverse=True
            )
            min_rank = np.full(len(unique_keys), len(corpus_rank))
            np.minimum.at(min_rank, window_ids, corpus_rank[rows])
            is_duplicate[rows, offset] = corpus_rank[rows] > min_rank[window_ids]
        return is_duplicate


def _extract_suffixes(passages: Sequence[Passage], length: int) -> np.ndarray:
    docs, variants, starts, texts = zip(*passages)
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes)
    anchors = _find_anchors(data, length)
    for end in ends[:-1]:
        anchors[end - length + 1 : end] = -1

    # Emit one suffix per run of windows that share an anchor, skipping windows that cross a passage boundary.
    edges = np.concatenate(
        [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
    )
    is_valid = anchors[edges[:-1]] >= 0
    first = edges[:-1][is_valid]
    last = edges[1:][is_valid] - 1
    anchor = anchors[first]
    passage_ids = np.searchsorted(ends, first, side="right")

    suffixes = np.zeros(len(anchor), suffix_dtype(length))
    n_behind = suffixes["behind"].shape[1]
    n_ahead = suffixes["ahead"].shape[1]
    suffixes["nearest"], suffixes["farthest"] = anchor - last, anchor - first
    context = sliding_window_view(
        np.frombuffer(bytes(n_behind) + data + bytes(n_ahead), np.uint8),
        n_behind + n_ahead,
    )[anchor]
    offsets = np.arange(-n_behind, n_ahead, dtype=np.int16)
    context *= (offsets >= -suffixes["farthest"][:, None]) & (
        offsets < length - suffixes["nearest"][:, None]
    )
    suffixes["behind"], suffixes["ahead"] = context[:, :n_behind], context[:, n_behind:]

    # Periodic text produces runs of identical suffixes. Shuffle only the first and count the other windows in `echoes`.
    content = suffixes.view(f"S{suffixes.itemsize}")
    run_starts = np.flatnonzero(
        np.append(
            True, (content[1:] != content[:-1]) | (passage_ids[1:] != passage_ids[:-1])
        )
    )
    suffixes["echoes"][run_starts] = (
        last[np.append(run_starts[1:], len(last)) - 1] - last[run_starts]
    )
    suffixes["doc"], suffixes["variant"] = (
        np.array(docs)[passage_ids],
        np.array(variants)[passage_ids],
    )
    suffixes["position"] = anchor + (np.array(starts) - ends + sizes)[passage_ids]
    return suffixes[run_starts]


def _find_anchors(data: bytes, length: int) -> np.ndarray:
    """Find each window's anchor using a sliding minimum, computed by doubling, over packed (hash, position) values."""
    keys = np.ndarray(len(data) - KEY_BYTES + 1, "<u8", data, strides=1).copy()
    hashes = (
        keys[:-KEY_BYTES] * _HASH_MULTIPLIERS[0] ^ keys[KEY_BYTES:]
    ) * _HASH_MULTIPLIERS[1]
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    hashes_per_window = length - PREFIX_BYTES + 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _POSITION_MASK).view(np.int64)


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.maximum(lcp, np.roll(lcp, -1))


def _corpus_ranks(suffixes: np.ndarray) -> np.ndarray:
    """Dense-rank suffixes by their location in the corpus. Suffixes from duplicate rows share a location and rank."""
    locations = np.stack([suffixes["position"], suffixes["variant"], suffixes["doc"]])
    order = np.lexsort(locations)
    rank = np.zeros(len(order), np.int64)
    rank[order[1:]] = np.cumsum(
        (locations[:, order[1:]] != locations[:, order[:-1]]).any(axis=0)
    )
    return rank
