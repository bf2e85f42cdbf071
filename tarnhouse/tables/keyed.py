"""Merge-on-read tables with one row per key, stored as a change log so that write cost scales with the change size.

Changes are appended and deduplicated at read time with a single aggregation. Once appended rows outnumber the base
rows, the table is rewritten with one row per key, which keeps the amortized rewrite cost per change constant.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import quoted
from tarnhouse.intermediates import staged
from tarnhouse.operators.joins import matched_rows
from tarnhouse.tables.changes import MergeClauses
from tarnhouse.tables.lake import Lake
from tarnhouse.tables.maintenance import compact
from tarnhouse.tables.versioned import DELETED, CHANGE_TYPE_COLUMN, KEPT, VersionedTable

_COMPACTION_FOLDER_THRESHOLD = 32


@dataclass(frozen=True)
class KeyedTable:
    """A table exposed to SQL as the view `name` and backed by the versioned change log `<name>_changes`.

    Each change record has the `keys`, value columns, `sequence` columns and `is_deleted`. The highest sequence wins per
    key, except that columns in `smallest` take their minimum. Out-of-order or duplicate changes give the same result.
    """

    lake: Lake
    name: str
    keys: Sequence[str]
    sequence: Sequence[str] = ("change_no",)
    hidden: Sequence[str] = ("change_no",)
    smallest: Sequence[str] = ()

    @property
    def changes(self) -> VersionedTable:
        return self.lake.versioned(f"{self.name}_changes")

    def create_if_absent(self, template_df: DataFrame) -> KeyedTable:
        self.changes.create_if_absent(template_df.schema)
        hidden_columns = _format_column_list([*self.hidden, "is_deleted"])
        states_sql = self._states_sql(template_df.columns, f"{{{self.name}_changes}}")
        self.lake.view(
            self.name,
            f"SELECT * EXCEPT ({hidden_columns}) FROM ({states_sql}) WHERE NOT is_deleted",
        )
        return self

    def read(self) -> DataFrame:
        """Return the current row for each key, excluding deleted keys."""
        changes_df = self.changes.read()
        return self._present(
            self.states(changes_df)
            if self.changes.version().appended_rows
            else changes_df
        )

    def states(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest state of each key in `changes_df`. Deleted keys are retained as tombstones."""
        return (
            changes_df.groupBy(*self.keys)
            .agg(*map(F.expr, self._winners(changes_df.columns)))
            .select(*self._unpacked())
        )

    def add(self, changes_df: DataFrame) -> None:
        """Deduplicate the changes by key and write them atomically."""
        table = self.changes
        write = table.append if table.version().table_rows else table.overwrite
        version = write(self.states(changes_df)).version()
        if 2 * version.appended_rows > version.table_rows:
            table.overwrite(self.states(table.read()))
        elif len(version.folders) > _COMPACTION_FOLDER_THRESHOLD:
            compact(table)

    def replace(self, df: DataFrame) -> KeyedTable:
        """Replace the table with `df` as the initial snapshot for later `merge` calls. Keys in `df` must be unique."""
        initial_df = df.withColumns({"change_no": F.lit(0), "is_deleted": F.lit(False)})
        self.changes.replace(initial_df)
        return self.create_if_absent(initial_df)

    def merge(
        self, source_df: DataFrame, clauses: MergeClauses = MergeClauses()
    ) -> None:
        """Apply deletes, updates and inserts atomically. Only keys present in the source are resolved and written."""
        with staged(source_df) as source_df:
            target_df = self._present(
                self.states(matched_rows(self.changes.read(), source_df, self.keys))
            )
            changes_df = clauses.apply(
                target_df, source_df, self.keys, target_df.schema
            ).filter(F.col(CHANGE_TYPE_COLUMN) != KEPT)
            metadata_columns = {
                "change_no": F.lit(self.changes.version().version + 1),
                "is_deleted": F.col(CHANGE_TYPE_COLUMN) == DELETED,
            }
            self.add(changes_df.withColumns(metadata_columns).drop(CHANGE_TYPE_COLUMN))

    def _present(self, states_df: DataFrame) -> DataFrame:
        return states_df.filter("NOT is_deleted").drop(*self.hidden, "is_deleted")

    def _winners(self, columns: Sequence[str]) -> list[str]:
        value_columns = _format_column_list(
            [name for name in columns if name not in (*self.keys, *self.smallest)]
        )
        min_exprs = [f"min({name}) AS {name}" for name in map(quoted, self.smallest)]
        return [
            f"max_by(struct({value_columns}), struct({_format_column_list(self.sequence)})) AS newest",
            *min_exprs,
        ]

    def _unpacked(self) -> list[str]:
        return [*map(quoted, self.keys), "newest.*", *map(quoted, self.smallest)]

    def _states_sql(self, columns: Sequence[str], changes_table: str) -> str:
        keys = _format_column_list(self.keys)
        agg_exprs = ", ".join(self._winners(columns))
        return f"SELECT {', '.join(self._unpacked())} FROM (SELECT {keys}, {agg_exprs} FROM {changes_table} GROUP BY {keys})"


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
