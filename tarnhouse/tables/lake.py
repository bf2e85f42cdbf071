"""A data lake: a root directory and a catalog schema for the tables stored under it."""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Mapping, Sequence
from functools import partial
from string import Formatter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.functions.columns import literal, quoted
from tarnhouse.operators.layout import repartition_for_write
from tarnhouse.operators.schemas import Schema, as_schema, enforce_schema, evolve_schema
from tarnhouse.session import get_shared_dir
from tarnhouse.sources.csv_files import EXPORT_OPTIONS, write_csv
from tarnhouse.sources.datasets import BYTES_PER_BATCH, BatchLimit, file_stream_reader
from tarnhouse.sources.locations import Journal, Location, ScopedDirectoryManager
from tarnhouse.tables.versioned import Version, VersionedTable

# CSV is untyped, so each export stores its schema in this sidecar file, which data readers ignore.
_EXPORT_SCHEMA = "_schema.json"

log = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Identifies a streaming micro-batch."""

    stream_id: str
    number: int


class Lake:
    """Storage for the tables, streaming checkpoints and models of a set of jobs.

    Every table and view is registered in the catalog. Unversioned tables are Parquet or CSV directories, suited to
    full-refresh or append-only layers. Use `versioned` for tables that are updated in place and need atomic writes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = Location(spark, root)
        self.schema = (
            schema or "lake_" + hashlib.sha256(self.root.path.encode()).hexdigest()[:16]
        )
        self._versioned: dict[str, VersionedTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the cluster's shared directory, scoped to the Spark application."""
        return cls(
            spark,
            ScopedDirectoryManager(Location(spark, get_shared_dir(spark)))
            .new_temporary()
            .path,
        )

    def path(self, name: str) -> str:
        """Return a table's directory. The name is validated to prevent path traversal outside the lake."""
        if not re.fullmatch(r"[a-z0-9][a-z0-9_]*", name):
            raise ValueError(
                f"{name!r} is not a table name: use lower-case letters, digits and underscores"
            )
        return f"{self.root.path}/{name}"

    def progress(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must not be shared with other streams."""
        return f"{self.path(stream_name)}.progress"

    def journal(self, name: str) -> Journal:
        """Return the journal that persists a job's state between runs."""
        return Journal(Location(self.spark, f"{self.path(name)}.notes"))

    def qualified(self, name: str) -> str:
        """Return the schema-qualified table name, creating the schema if it does not exist."""
        if not self.spark.catalog.databaseExists(self.schema):
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(self.schema)} LOCATION {literal(self.root.path)}"
            )
        return f"{quoted(self.schema)}.{quoted(name)}"

    def is_registered(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view of any kind by name."""
        return self.spark.table(self._known_as(name))

    def sql(self, query: str) -> DataFrame:
        """Run SQL with `{name}` placeholders for lake tables, e.g. `SELECT count(*) FROM {orders_silver}`."""
        table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
        return self.spark.sql(
            query.format_map({name: self._known_as(name) for name in table_names})
        )

    def stream(self, name: str, batch_limit: BatchLimit = BYTES_PER_BATCH) -> DataFrame:
        """Stream an unversioned, unpartitioned Parquet table: existing rows first, then newly appended rows."""
        reader = file_stream_reader(self.spark, batch_limit).schema(
            self.table(name).schema
        )
        return reader.parquet(
            self.path(name), recursiveFileLookup=self._definitions(name).folder.exists()
        )

    def view(self, name: str, query: str) -> None:
        """Define a view using the same placeholders as `sql`. Tables are resolved by name, so it is never stale."""
        self._define(name, {"query": query})

    def versioned(self, name: str) -> VersionedTable:
        """Return a handle to a versioned table, which may not exist yet. The catalog tracks its current version."""
        if name not in self._versioned:
            self._versioned[name] = VersionedTable(
                self.spark, self.path(name), partial(self._register_version, name)
            )
        return self._versioned[name]

    def declare(self, name: str, columns: Schema) -> StructType:
        """Create a table for `append_batch`, or add any missing `columns` to it, and return its schema."""
        definition = self._definitions(name).latest()
        schema = evolve_schema(
            StructType.fromJson(definition["columns"]) if definition else StructType(),
            as_schema(columns),
        )
        self._define(name, {"columns": schema.jsonValue()})
        return schema

    def append_batch(self, df: DataFrame, name: str, batch: Batch) -> DataFrame:
        """Idempotently append a micro-batch to a table in its own directory and return the batch's rows.

        New columns are added to the schema and are null for existing rows. Column types cannot change.
        """
        schema = self.declare(name, df.schema)
        batch_dir = self.root / name / f"{batch.stream_id}-{batch.number}"
        if not batch_dir.exists():
            staging_manager = ScopedDirectoryManager(self.root / f"{name}.drafts")
            staging_dir = self.root / f"{name}.drafts" / staging_manager.new()
            try:
                enforce_schema(df, schema, fill_missing=True).write.parquet(
                    staging_dir.path
                )
                staging_dir.publish_as(batch_dir)
            finally:
                staging_manager.remove(staging_dir.name)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.read.schema(schema).parquet(batch_dir.path)

    def save(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the external Parquet table `name`, partitioned by the `partition_by` columns."""
        writer = (
            repartition_for_write(df, partition_by)
            .write.format("parquet")
            .mode("overwrite")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("path", self.path(name)).saveAsTable(self.qualified(name))
        return self.table(name)

    def save_managed(self, df: DataFrame, name: str) -> DataFrame:
        """Create or replace a managed table. Dropping it deletes its files."""
        if not self.is_registered(name) and (self.root / name).exists():
            # An in-memory catalog loses tables between sessions and rejects a managed table at an existing location.
            log.warning(
                "%s was left by an earlier session, and is replaced as an external table",
                name,
            )
            return self.save(df, name)
        df.write.format("parquet").mode("overwrite").saveAsTable(self.qualified(name))
        return self.table(name)

    def save_csv(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite the CSV export `name` and register it with the schema of `df`."""
        write_csv(df, self.path(name), "overwrite")
        (self.root / name / _EXPORT_SCHEMA).publish_text(df.schema.json())
        return self._register_export(name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append rows to an unversioned table without deduplicating. The schemas must match."""
        enforce_schema(df, self.table(name).schema).write.insertInto(
            self.qualified(name)
        )
        return self.table(name)

    def overwrite_partitions(self, df: DataFrame, name: str) -> DataFrame:
        """Dynamically overwrite the partitions present in `df`, leaving all other partitions untouched."""
        df = enforce_schema(df, self.table(name).schema)
        qualified_name = self.qualified(name)
        partition_columns = self._partition_columns(qualified_name)
        if not partition_columns:
            raise ValueError(f"table {name} is not partitioned")
        writer = (
            repartition_for_write(df, partition_columns)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*partition_columns).parquet(self.path(name))
        self.spark.catalog.recoverPartitions(qualified_name)
        return self.table(name)

    def register(
        self,
        name: str,
        path: str,
        file_format: str = "parquet",
        schema: StructType | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Register existing files as an external table. Dropping it leaves the files in place."""
        qualified_name = self.qualified(name)
        if self.is_registered(name):
            if self.spark.catalog.getTable(qualified_name).tableType == "MANAGED":
                raise ValueError(
                    f"{name} is a managed table; registering over it would delete its files"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.catalog.createTable(
            qualified_name,
            Location(self.spark, path).path,
            file_format,
            schema,
            **(options or {}),
        )
        if schema is None and self._partition_columns(qualified_name):
            self.spark.catalog.recoverPartitions(qualified_name)
        return self.spark.table(qualified_name)

    def _known_as(self, name: str) -> str:
        """Return a table's qualified name, re-registering it if it was only in a previous session's catalog."""
        if not self.is_registered(name):
            if self.versioned(name).exists():
                self._register_version(name, self.versioned(name).version())
            elif definition := self._definitions(name).latest():
                self._define(name, definition)
            elif (self.root / name / _EXPORT_SCHEMA).exists():
                self._register_export(name)
            else:
                self.register(name, self.path(name))
        return self.qualified(name)

    def _definitions(self, name: str) -> Journal:
        return self.journal(f"{name}_definition")

    def _define(self, name: str, definition: dict) -> None:
        """Register a view or declared table in the catalog and persist its definition for later sessions."""
        journal = self._definitions(name)
        is_new = journal.latest() != definition
        if not is_new and self.is_registered(name):
            return
        if "query" in definition:
            self.sql(
                f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {definition['query']}"
            )
        else:
            (self.root / name).create_folder()
            schema = StructType.fromJson(definition["columns"])
            self.register(
                name,
                self.path(name),
                schema=schema,
                options={"recursiveFileLookup": "true"},
            )
        if is_new:
            journal.add(definition)

    def _register_version(self, name: str, version: Version) -> None:
        folder_glob = (
            f"{{{','.join(version.folders)}}}"
            if len(version.folders) > 1
            else (*version.folders, "none")[0]
        )
        location = f"{self.versioned(name).data.path}/{folder_glob}"
        qualified_name = self.qualified(name)
        if (
            self.is_registered(name)
            and self.spark.table(qualified_name).schema == version.schema
        ):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {literal(location)}"
            )
        else:
            self.register(name, location, schema=version.schema)

    def _register_export(self, name: str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads((self.root / name / _EXPORT_SCHEMA).read_text())
        )
        return self.register(name, self.path(name), "csv", schema, EXPORT_OPTIONS)

    def _partition_columns(self, qualified_name: str) -> list[str]:
        return [
            column.name
            for column in self.spark.catalog.listColumns(qualified_name)
            if column.isPartition
        ]
