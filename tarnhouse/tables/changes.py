"""Copy-on-write update, delete and merge on a versioned table.

Each operation finds the data folders that contain affected rows, reading only the columns in its condition, and
rewrites them in one pass. For frequent small changes by key, a `KeyedTable` is cheaper because it rewrites nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.columns import column, is_true, quoted, row_count
from tarnhouse.intermediates import staged
from tarnhouse.operators.joins import matched_rows, unmatched_rows
from tarnhouse.tables.versioned import (
    DELETED,
    CHANGE_TYPE_COLUMN,
    INSERTED,
    KEPT,
    UPDATED,
    Version,
    VersionedTable,
    stored_folder,
)


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target row, making the merge result order-dependent."""


@dataclass(frozen=True)
class MergeClauses:
    """The conditions and assignments of a merge. Expressions reference columns as `source.x` and `target.x`.

    A matched target row is deleted if `delete_when` is true, or otherwise updated if `update_when` is true. An
    unmatched source row is inserted if `insert_when` is true. Columns without an explicit value default to the source
    column of the same name.
    """

    delete_when: Column | bool = False
    update_when: Column | bool = True
    insert_when: Column | bool = True
    update_values: Mapping[str, Column] = field(default_factory=dict)
    insert_values: Mapping[str, Column] = field(default_factory=dict)

    def affects(self, keys: Sequence[str]) -> list[Column]:
        """Return the join condition under which a source row updates or deletes a target row."""
        key_conditions = [
            _qualified_col("target", key) == _qualified_col("source", key)
            for key in keys
        ]
        return [*key_conditions, F.lit(self.delete_when) | F.lit(self.update_when)]

    def apply(
        self,
        target: DataFrame,
        source: DataFrame,
        keys: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Apply the clauses, returning all target and inserted rows with the `schema` columns and `CHANGE_TYPE_COLUMN`."""
        _check_ambiguous_matches(source, target, keys)
        joined = target.alias("target").join(
            source.alias("source"), self.affects(keys), "left"
        )
        change_type = (
            F.when(_qualified_col("source", keys[0]).isNull(), KEPT)
            .when(F.lit(self.delete_when), DELETED)
            .otherwise(UPDATED)
        )
        updated_row = _build_row_struct("source", self.update_values, schema)
        row = F.when(change_type == UPDATED, updated_row).otherwise(
            _build_row_struct("target", {}, schema)
        )
        rows_to_insert = (
            unmatched_rows(source, target, keys)
            .alias("source")
            .filter(F.lit(self.insert_when))
        )
        inserted = rows_to_insert.select(
            _build_row_struct("source", self.insert_values, schema), F.lit(INSERTED)
        )
        return (
            joined.select(row.alias("row"), change_type.alias(CHANGE_TYPE_COLUMN))
            .union(inserted)
            .select("row.*", CHANGE_TYPE_COLUMN)
        )


def update(
    table: VersionedTable, condition: Column, values: Mapping[str, Column]
) -> Version:
    """Set `values` in the rows where `condition` is true. Generated columns are recomputed."""
    base_version = table.version()
    folders = _collect_folders(table.read().filter(condition))
    schema = base_version.schema
    typed_values = {
        name: value.cast(schema[name].dataType) for name, value in values.items()
    }
    updated_cols = {
        name: F.when(condition, value).otherwise(column(name))
        for name, value in typed_values.items()
    }
    df = table.scan(folders, schema).withColumns(
        {**updated_cols, CHANGE_TYPE_COLUMN: F.when(condition, UPDATED).otherwise(KEPT)}
    )
    return table.rewrite(
        base_version,
        "update",
        folders,
        df.drop(*(base_version.generated.keys() - values.keys())),
    )


def delete(table: VersionedTable, condition: Column) -> Version:
    """Delete the rows where `condition` is true. Rows where it evaluates to null are kept."""
    base_version = table.version()
    folders = _collect_folders(table.read().filter(condition))
    df = table.scan(folders, base_version.schema).withColumn(
        CHANGE_TYPE_COLUMN, F.when(is_true(condition), DELETED).otherwise(KEPT)
    )
    return table.rewrite(base_version, "delete", folders, df)


def insert_unmatched(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    merge_schema: bool = False,
) -> Version:
    """Insert the source rows whose key is not in the table. Null keys never match, and no data is rewritten."""
    return table.append(
        unmatched_rows(source, table.read(), keys), merge_schema
    ).version()


def merge(
    table: VersionedTable,
    source: DataFrame,
    keys: Sequence[str],
    clauses: MergeClauses = MergeClauses(),
) -> Version:
    """Commit deletes, updates and inserts as a single version. The target table may contain duplicate keys."""
    base_version = table.version()
    target = table.read()
    with staged(source) as source:
        folders = _collect_folders(
            target.alias("target").join(
                source.alias("source"), clauses.affects(keys), "left_semi"
            )
        )
        unaffected_matches = matched_rows(
            table.scan(set(base_version.folders) - folders, base_version.schema),
            source,
            keys,
        )
        schema = target.drop(*base_version.generated).schema
        merged = clauses.apply(
            table.scan(folders, base_version.schema), source, keys, schema
        )
        # A key that exists only in folders that are not rewritten still counts as matched, so it is not inserted.
        inserted = unmatched_rows(
            merged.filter(F.col(CHANGE_TYPE_COLUMN) == INSERTED),
            unaffected_matches,
            keys,
        )
        return table.rewrite(
            base_version,
            "merge",
            folders,
            merged.filter(F.col(CHANGE_TYPE_COLUMN) != INSERTED).union(inserted),
        )


def _collect_folders(df: DataFrame) -> set[str]:
    return {folder for (folder,) in df.select(stored_folder()).distinct().collect()}


def _check_ambiguous_matches(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> None:
    duplicate_keys = source.groupBy(*keys).agg(row_count("_rows")).filter("_rows > 1")
    example = (
        None
        if duplicate_keys.isEmpty()
        else matched_rows(target, duplicate_keys, keys).select(*keys).first()
    )
    if example is not None:
        raise AmbiguousMergeError(
            f"several source rows match the target row with key {example.asDict()}"
        )


def _build_row_struct(
    table_alias: str, overrides: Mapping[str, Column], schema: StructType
) -> Column:
    return F.struct(
        *[
            overrides.get(f.name, _qualified_col(table_alias, f.name))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def _qualified_col(table_alias: str, name: str) -> Column:
    return F.col(f"{table_alias}.{quoted(name)}")
