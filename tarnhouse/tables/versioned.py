"""Versioned Parquet tables with atomic commits and time travel.

Spark writes each change to a new folder under `data/`, and a small numbered manifest under `versions/` then commits it.
A failed job leaves the table unchanged, and earlier versions remain readable. Concurrent writers are not supported.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.columns import quoted
from tarnhouse.operators.layout import repartition_for_write
from tarnhouse.operators.quality import RuleViolation, breaks, check_constraints
from tarnhouse.operators.schemas import (
    Schema,
    as_schema,
    enforce_schema,
    as_nullable,
    evolve_schema,
)
from tarnhouse.sources.locations import Journal, Location, ScopedDirectoryManager

# Marks each row in a write with its change type.
CHANGE_TYPE_COLUMN = "_effect"
KEPT, INSERTED, UPDATED, DELETED = EFFECTS = ("kept", "inserted", "updated", "deleted")

_PARTITIONS = 64
_HISTORY_SCHEMA = (
    "version int, operation string, rows_inserted bigint, rows_updated bigint, rows_deleted bigint, "
    "table_rows bigint, committed_micros bigint"
)


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. `appended_rows` counts the rows appended since the last full load."""

    version: int = -1
    operation: str = ""
    committed_micros: int = 0
    folders: Sequence[str] = ()
    columns: dict = field(default_factory=lambda: StructType().jsonValue())
    partition_by: Sequence[str] = ()
    constraints: Mapping[str, str] = field(default_factory=dict)
    generated: Mapping[str, str] = field(default_factory=dict)
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    table_rows: int = 0
    appended_rows: int = 0

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)


def stored_folder() -> Column:
    """Return the data folder that each row was read from, as listed in `Version.folders`."""
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/data/", -1), "/part-", 1
    )


class VersionedTable:
    """A handle to the versioned table at a path. See `changes` for row-level DML and `maintenance` for optimization."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_commit: Callable[[Version], object] = lambda _: None,
    ):
        self.spark = spark
        root = Location(spark, path)
        self.path = root.path
        self.data = root / "data"
        self._pointers = Journal(root / "versions")
        self._on_switch = on_commit

    def exists(self) -> bool:
        return len(self._pointers) > 0

    def version(self, version_number: int | None = None) -> Version:
        """Return the metadata of the given version, defaulting to the latest."""
        latest = len(self._pointers) - 1
        if latest < 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if version_number is not None and not 0 <= version_number <= latest:
            raise ValueError(
                f"the table at {self.path} has versions 0 to {latest}, not {version_number}"
            )
        return Version(
            **self._pointers.read(latest if version_number is None else version_number)
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table as of the given version, defaulting to the latest."""
        version = self.version(version_number)
        return self.scan(version.folders, version.schema)

    def read_all_versions(self) -> DataFrame:
        """Return the union of all versions, with each row tagged with its `table_version`."""
        version_numbers = range(len(self._pointers))
        snapshot_dfs = [
            self.read(number).withColumn("table_version", F.lit(number))
            for number in version_numbers
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), snapshot_dfs
        )

    def new_rows(self, version_number: int) -> DataFrame:
        """Return the rows in the given version that are not in the previous one. Only changed folders are scanned."""
        version = self.version(version_number)
        previous_folders = set(
            self.version(version_number - 1).folders if version_number else ()
        )
        added_df = self.scan(set(version.folders) - previous_folders, version.schema)
        removed_folders = previous_folders - set(version.folders)
        return (
            added_df.exceptAll(self.scan(removed_folders, version.schema))
            if removed_folders
            else added_df
        )

    def scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        """Read the given data folders. Columns added after they were written are null."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.data.path}/{folder}" for folder in folders)
        )

    def history(self) -> DataFrame:
        """Return one row per version with its operation, affected row counts, total row count and commit time."""
        commits_df = self.spark.read.schema(_HISTORY_SCHEMA).json(
            self._pointers.folder.path
        )
        history_df = commits_df.withColumn(
            "committed_at", F.timestamp_micros("committed_micros")
        ).drop("committed_micros")
        return history_df.withColumnRenamed("version", "table_version")

    def create_if_absent(
        self, schema: Schema, generated: Mapping[str, str] | None = None
    ) -> VersionedTable:
        """Create an empty table if none exists. `generated` maps columns to SQL expressions evaluated on each write."""
        if not self.exists():
            self._switch(
                Version(
                    columns=as_nullable(as_schema(schema)).jsonValue(),
                    generated=generated or {},
                ),
                "create",
            )
        return self

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_file: int | None = None,
    ) -> VersionedTable:
        """Create or replace the table using the schema of `df`, dropping any existing constraints.

        Rows are hash-partitioned into folders by `partition_by`, so a change to a few values rewrites few folders.
        """
        metadata = Version(
            columns=as_nullable(df.schema).jsonValue(), partition_by=partition_by
        )
        return self.load(
            df, metadata, "replace" if self.exists() else "create", rows_per_file
        )

    def overwrite(self, df: DataFrame) -> VersionedTable:
        """Overwrite the data in an existing table, preserving and enforcing its schema and constraints."""
        return self.load(df, self.version(), "overwrite")

    def load(
        self,
        df: DataFrame,
        metadata: Version,
        operation: str,
        rows_per_file: int | None = None,
    ) -> VersionedTable:
        """Replace all table data with `df`, using the schema, partitioning and constraints in `metadata`."""
        current_version = self.version() if self.exists() else Version()
        base_version = replace(
            metadata,
            version=current_version.version,
            folders=(),
            table_rows=current_version.table_rows,
            appended_rows=0,
        )
        folders, counts = self._write(
            base_version,
            df.withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERTED)),
            rows_per_file,
        )
        self._switch(
            replace(base_version, folders=folders),
            operation,
            inserted=counts[INSERTED],
            deleted=current_version.table_rows,
        )
        return self

    def append(self, df: DataFrame, merge_schema: bool = False) -> VersionedTable:
        """Append rows. The schemas must match unless `merge_schema` is set, which allows new columns."""
        base_version = self.version()
        if merge_schema:
            base_version = replace(
                base_version,
                columns=evolve_schema(base_version.schema, df.schema).jsonValue(),
            )
        folders, counts = self._write(
            base_version,
            df.withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERTED)),
            fill_missing=merge_schema,
        )
        new_version = replace(
            base_version,
            folders=[*base_version.folders, *folders],
            appended_rows=base_version.appended_rows + counts[INSERTED],
        )
        self._switch(new_version, "append", **counts)
        return self

    def rewrite(
        self,
        base_version: Version,
        operation: str,
        folders: Collection[str],
        df: DataFrame,
        rows_per_file: int | None = None,
    ) -> Version:
        """Replace the given `folders` of `base_version` with `df`, which must include `CHANGE_TYPE_COLUMN`."""
        new_folders, counts = self._write(base_version, df, rows_per_file)
        retained_folders = [
            folder for folder in base_version.folders if folder not in folders
        ]
        return self._switch(
            replace(base_version, folders=retained_folders + new_folders),
            operation,
            **counts,
        )

    def restore(self, version_number: int) -> VersionedTable:
        """Restore an earlier version as a new commit. No data is copied, and row metrics record the net change."""
        current_version = self.version()
        target_version = self.version(version_number)
        row_count_delta = target_version.table_rows - current_version.table_rows
        restored_version = replace(
            target_version,
            version=current_version.version,
            table_rows=current_version.table_rows,
        )
        self._switch(
            restored_version,
            "restore",
            inserted=max(row_count_delta, 0),
            deleted=max(-row_count_delta, 0),
        )
        return self

    def add_constraints(self, constraints: Mapping[str, str]) -> VersionedTable:
        """Add SQL CHECK constraints for future writes. Fails if existing rows violate one. A null result passes."""
        base_version = self.version()
        check_constraints(self.read(), constraints)
        self._switch(
            replace(
                base_version, constraints={**base_version.constraints, **constraints}
            ),
            "add constraints",
        )
        return self

    def _write(
        self,
        base_version: Version,
        df: DataFrame,
        rows_per_file: int | None = None,
        fill_missing: bool = False,
    ) -> tuple[list[str], dict[str, int]]:
        """Write `df` to a new folder, counting and validating rows in one pass. Failed or empty output is deleted."""
        generated_columns = {
            name: F.expr(sql)
            for name, sql in base_version.generated.items()
            if name not in df.columns
        }
        generated_checks = {
            name: f"{quoted(name)} <=> ({sql})"
            for name, sql in base_version.generated.items()
            if name not in generated_columns
        }
        df = enforce_schema(
            df.withColumns(generated_columns),
            base_version.schema.add(CHANGE_TYPE_COLUMN, "string"),
            fill_missing,
        )
        partition_columns = (
            {"_part": F.pmod(F.hash(*base_version.partition_by), F.lit(_PARTITIONS))}
            if base_version.partition_by
            else {}
        )
        df = repartition_for_write(
            df.withColumns(partition_columns), list(partition_columns)
        )

        rules = {**base_version.constraints, **generated_checks}
        observation = Observation()
        conditions = [
            *(F.col(CHANGE_TYPE_COLUMN) == change_type for change_type in EFFECTS),
            *map(breaks, rules.values()),
        ]
        df = df.observe(
            observation,
            *(
                F.count_if(condition).alias(f"n{i}")
                for i, condition in enumerate(conditions)
            ),
        )
        writer = (
            df.filter(F.col(CHANGE_TYPE_COLUMN) != DELETED)
            .drop(CHANGE_TYPE_COLUMN)
            .write.option("maxRecordsPerFile", rows_per_file or 0)
        )
        dir_manager = ScopedDirectoryManager(self.data)
        folder_name, folders = dir_manager.new(), []
        try:
            writer.parquet(
                f"{self.data.path}/{folder_name}", partitionBy=list(partition_columns)
            )
            unchanged, inserted, updated, deleted, *violation_counts = (
                observation.get.values()
            )
            if any(violation_counts):
                raise RuleViolation(
                    {
                        rule: count
                        for rule, count in zip(rules, violation_counts)
                        if count
                    }
                )
            if unchanged + inserted + updated:
                folders = [
                    f"{folder_name}/{partition_dir.name}"
                    for partition_dir in (self.data / folder_name).glob("_part=*")
                ] or [folder_name]
        finally:
            if not folders:
                dir_manager.remove(folder_name)
        return folders, {INSERTED: inserted, UPDATED: updated, DELETED: deleted}

    def _switch(
        self,
        state: Version,
        operation: str,
        inserted: int = 0,
        updated: int = 0,
        deleted: int = 0,
    ) -> Version:
        """Commit `state` as the next version. Raises `FileExistsError` if a concurrent writer committed it first."""
        last_commit_micros = (
            self.version().committed_micros if state.version >= 0 else 0
        )
        version = replace(
            state,
            version=state.version + 1,
            operation=operation,
            committed_micros=max(time.time_ns() // 1000, last_commit_micros),
            rows_inserted=inserted,
            rows_updated=updated,
            rows_deleted=deleted,
            table_rows=state.table_rows + inserted - deleted,
        )
        self._pointers.add(asdict(version), version.version)
        self._on_switch(version)
        return version
