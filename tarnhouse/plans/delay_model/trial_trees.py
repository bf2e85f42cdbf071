"""Train one decision tree per candidate bin count from a shared, compact table of bin indices.

Each level of all trees takes one pass: tasks build a histogram for every active node, the histograms are grouped by
node, and each group selects its best split. The split rules match `fit_tree`, including tie-breaking, but no tree needs
its own passes or its own cached copy of the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarnhouse.plans.delay_model.dataset import LABEL, NUMBERS
from tarnhouse.plans.delay_model.model import BinEdges, cut_points

# Maximum number of histogram counters per task. A tree level that needs more is processed in multiple passes.
COUNTERS_PER_TASK = 8_000_000

_LEAF_COUNTS = ("punctual_in_training", "late_in_training", "negatives", "positives")
_SPLIT_SCHEMA = pa.schema(
    {
        "node": pa.int32(),
        "feature": pa.int32(),
        "sides": pa.binary(),
        "is_even": pa.bool_(),
    }
)


class Node(NamedTuple):
    """A tree node that routes each row to `children[bin]` based on the row's bin for `feature`.

    Both `feature` and `children` are None for a leaf. Node IDs are assigned starting with the roots.
    """

    max_bins: int
    lineage: tuple[int, ...]
    feature: int | None = None
    children: np.ndarray | None = None


class CandidateTrees:
    """One tree per bin count. Rows are binned on the union of all bin edges, and each tree splits only on its own."""

    def __init__(self, borders: Mapping[int, BinEdges]) -> None:
        features = list(next(iter(borders.values())))
        self._borders = {
            name: sorted(
                {cut for edges in borders.values() for cut in cut_points(edges[name])}
            )
            for name in features
        }
        self._may_cut = {
            max_bins: [
                np.isin(cuts, cut_points(edges[name]))
                for name, cuts in self._borders.items()
            ]
            for max_bins, edges in borders.items()
        }
        self._is_number = [name in NUMBERS for name in features]
        # Start offset of each feature in a node's histogram, which has one counter per bin and label.
        self._starts = 2 * np.cumsum(
            [0, *(len(cuts) + 1 for cuts in self._borders.values())]
        )
        self.nodes = [
            Node(max_bins, (root_id,)) for root_id, max_bins in enumerate(borders)
        ]

    def binned(self, encoded_df: DataFrame) -> DataFrame:
        """Pack bin indices and labels into binary blocks, split by `held_out`, for `grow` and `leaf_counts`."""
        input_df = encoded_df.select(*self._borders, LABEL, "held_out")
        return input_df.mapInArrow(
            lambda batches: self._to_blocks(batches), "held_out boolean, block binary"
        )

    def grow(self, binned_df: DataFrame, max_depth: int) -> None:
        """Fit the trees to the rows that are not held out."""
        train_df = binned_df.where("NOT held_out")
        nodes_per_pass = max(COUNTERS_PER_TASK // self._starts[-1], 1)
        pending, zero_gain_ids = list(range(len(self.nodes))), []
        while pending := [
            node_id
            for node_id in pending
            if len(self.nodes[node_id].lineage) <= max_depth
        ]:
            count_fn, pending = (
                partial(self._count_bins, pending[:nodes_per_pass]),
                pending[nodes_per_pass:],
            )
            counts = train_df.mapInArrow(
                count_fn, "node int, counters array<int>, counts array<bigint>"
            ).groupBy("node")
            splits = counts.applyInArrow(
                lambda group: self._best_split(group), from_arrow_schema(_SPLIT_SCHEMA)
            )
            for node_id, feature, right_mask, is_zero_gain in sorted(splits.collect()):
                node, left_id = self.nodes[node_id], len(self.nodes)
                children = left_id + np.frombuffer(right_mask, bool).astype(np.int32)
                self.nodes[node_id] = node._replace(feature=feature, children=children)
                self.nodes += [
                    Node(node.max_bins, (*node.lineage, child_id))
                    for child_id in (left_id, left_id + 1)
                ]
                pending += [left_id, left_id + 1]
                if is_zero_gain:
                    zero_gain_ids.append(node_id)
        # Floating-point error can give a split a positive gain even when both sides have the same late rate.
        # Prune these splits unless a child is split further.
        for node_id in reversed(zero_gain_ids):
            if all(
                self.nodes[child_id].feature is None
                for child_id in self.nodes[node_id].children
            ):
                self.nodes[node_id] = self.nodes[node_id]._replace(
                    feature=None, children=None
                )

    def leaf_counts(self, binned_df: DataFrame) -> DataFrame:
        """Return the training row count per class and the held-out `positives` and `negatives` for each `leaf`."""
        schema = ", ".join(f"{name} bigint" for name in ("leaf", *_LEAF_COUNTS))
        counts = binned_df.mapInArrow(
            lambda batches: self._count_leaves(batches), schema
        )
        return counts.groupBy("leaf").agg(
            *(F.sum(name).alias(name) for name in _LEAF_COUNTS)
        )

    def _to_blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_edges = [np.array(cuts, float) for cuts in self._borders.values()]
        for batch in batches:
            *features, labels, held_out = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            bin_indices = [
                cuts.searchsorted(values, "right")
                for cuts, values in zip(bin_edges, features)
            ]
            columns = np.array([*bin_indices, labels], np.uint16)
            blocks = [columns[:, ~held_out].tobytes(), columns[:, held_out].tobytes()]
            yield pa.record_batch({"held_out": [False, True], "block": blocks})

    def _placed(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Yield each block's held-out flag, its columns, and the leaf ID of each of its rows in each tree."""
        # Leaves point to themselves for both labels, so every row can be traversed for the same number of steps.
        features = np.array(
            [
                len(self._borders) if node.feature is None else node.feature
                for node in self.nodes
            ]
        )
        transitions = [
            node.lineage[-1:] * 2 if node.feature is None else node.children
            for node in self.nodes
        ]
        offsets = np.cumsum([0, *map(len, transitions)])
        targets = np.concatenate(transitions)
        depth = max(len(node.lineage) for node in self.nodes) - 1
        for batch in batches:
            for held_out, block in zip(*batch.columns):
                columns = np.frombuffer(block.as_py(), np.uint16).reshape(
                    len(self._borders) + 1, -1
                )
                node_ids, row_ids = np.indices((len(self._may_cut), columns.shape[1]))
                col_offsets = features * columns.shape[1]
                for _ in range(depth):
                    node_ids = targets.take(
                        offsets.take(node_ids)
                        + columns.take(col_offsets.take(node_ids) + row_ids)
                    )
                yield held_out.as_py(), columns, node_ids

    def _count_bins(
        self, node_ids: Sequence[int], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Rows in all other nodes are counted in an extra last slot, which is discarded.
        node_to_slot = np.full(len(self.nodes), len(node_ids))
        node_to_slot[node_ids] = range(len(node_ids))
        counts = np.zeros((len(node_ids) + 1, self._starts[-1]), np.int64)
        for _, columns, leaf_ids_by_tree in self._placed(batches):
            indices = (
                self._starts[:-1, None]
                + 2 * columns[:-1].astype(np.int64)
                + columns[-1]
            )
            for leaf_ids in leaf_ids_by_tree:
                np.add.at(
                    counts.ravel(),
                    (node_to_slot[leaf_ids] * self._starts[-1] + indices).ravel(),
                    1,
                )
        slots, indices = np.nonzero(counts[:-1])
        offsets = np.searchsorted(slots, np.arange(len(node_ids) + 1))
        arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (np.int32(indices), counts[slots, indices])
        ]
        yield pa.record_batch(
            [pa.array(node_ids, pa.int32()), *arrays], ["node", "counters", "counts"]
        )

    def _count_leaves(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(self.nodes), len(_LEAF_COUNTS)), np.int64)
        for held_out, columns, leaf_ids in self._placed(batches):
            np.add.at(
                counts.ravel(),
                (leaf_ids * len(_LEAF_COUNTS) + 2 * held_out + columns[-1]).ravel(),
                1,
            )
        nonempty_leaf_ids = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonempty_leaf_ids, *counts[nonempty_leaf_ids].T], ["leaf", *_LEAF_COUNTS]
        )

    def _best_split(self, group: pa.Table) -> pa.Table:
        """Return a node's highest-gain split and the side assigned to each bin.

        Ties go to the first split. The result is empty if no split has a positive gain.
        """
        node_id = group["node"][0].as_py()
        counts = np.zeros(self._starts[-1], np.int64)
        np.add.at(
            counts,
            *(
                group[name].combine_chunks().flatten().to_numpy()
                for name in ("counters", "counts")
            ),
        )
        best, best_gain = [], 0.0
        for feature, candidate_mask in enumerate(
            self._may_cut[self.nodes[node_id].max_bins]
        ):
            histogram = counts[
                self._starts[feature] : self._starts[feature + 1]
            ].astype(float)
            late = histogram[1::2]
            totals = histogram[::2] + histogram[1::2]
            order = np.arange(len(histogram) // 2)
            with np.errstate(invalid="ignore"):
                if not self._is_number[feature]:
                    # Sort categories by their late rate in this node. Absent categories are NaN and sort last.
                    order = np.argsort(late / totals, kind="stable")
                gains = _variance_gains(late[order].cumsum(), totals[order].cumsum())
            gains = np.where(candidate_mask & (gains > 0), gains, 0)
            if gains.max() > best_gain:
                right = np.argsort(order) > gains.argmax()
                is_zero_gain = (
                    late[right].sum() / totals[right].sum()
                    == late[~right].sum() / totals[~right].sum()
                )
                best, best_gain = [
                    (node_id, feature, right.tobytes(), bool(is_zero_gain))
                ], gains.max()
        return pa.Table.from_pylist(
            [dict(zip(_SPLIT_SCHEMA.names, split)) for split in best], _SPLIT_SCHEMA
        )


def _variance_gains(cum_late: np.ndarray, cum_rows: np.ndarray) -> np.ndarray:
    """Compute the variance reduction of splitting after each bin except the last, given cumulative counts.

    The gain is NaN if either side of the split is empty.
    """

    def weighted_var(num_late: np.ndarray, num_rows: np.ndarray) -> np.ndarray:
        return (
            num_rows
            / cum_rows[-1]
            * ((num_late - num_late * num_late / num_rows) / num_rows)
        )

    left = weighted_var(cum_late, cum_rows)
    right = weighted_var(cum_late[-1] - cum_late, cum_rows[-1] - cum_rows)
    return (left[-1] - left - right)[:-1]
