"""Tables of JSON records with schema inference and evolution."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import literal, quoted
from tarnhouse.functions.json_values import (
    ACCEPTED_KINDS,
    NULL,
    cast_to_declared_type,
    rescued_entries,
    typed_value,
    value_kind,
)
from tarnhouse.operators.schemas import TooManyColumns, as_schema, to_schema_ddl
from tarnhouse.session import run_concurrently
from tarnhouse.sources.datasets import BYTES_PER_BATCH, BatchLimit
from tarnhouse.tables.lake import Batch, Lake

MAX_COLUMNS = 10_000

_METADATA_COLUMNS = ("source_file", "record_no", "ingested_at", "rescued_data")
_RECORDS_SCHEMA = "source_file string, record_no bigint, ingested_at timestamp, record map<string, variant>"
_INGEST_LOG_SCHEMA = (
    "source_file string, records bigint, broken_records bigint, ingested_at timestamp"
)


@dataclass(frozen=True)
class JsonTable:
    """Stores raw records in `<name>_records` and exposes them through the view `name` with the inferred schema.

    The schema is applied on read, so new keys and widened types also apply to older rows, regardless of batching. Every
    key that has had a non-null value becomes a column. Its type comes from `type_hints`, or else is the type that fits
    most of its values. Type mismatches go to `rescued_data`, as do keys that cannot be column names: the empty key,
    metadata column names, and the less frequent of two keys that differ only in case. `<name>_ledger` holds the record
    counts for each file.
    """

    lake: Lake
    name: str
    type_hints: Mapping[str, str] = field(default_factory=dict)

    def create_if_absent(self) -> JsonTable:
        self.lake.declare(f"{self.name}_records", _RECORDS_SCHEMA)
        self.lake.declare(f"{self.name}_ledger", _INGEST_LOG_SCHEMA)
        self.lake.view(self.name, self._query())
        return self

    def read(self) -> DataFrame:
        """Read the table with all inferred columns. `type_hints` may differ from those used at ingestion."""
        return self.lake.sql(self._query())

    def ledger(self) -> DataFrame:
        return self.lake.table(f"{self.name}_ledger")

    def stream(
        self, types: Mapping[str, str], batch_limit: BatchLimit = BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream the records with the columns in `types`, ignoring the inferred schema."""
        records = self.lake.stream(f"{self.name}_records", batch_limit).filter(
            "record IS NOT NULL"
        )
        schema = as_schema(to_schema_ddl(types))
        columns = [
            f"{cast_to_declared_type(f'record[{literal(f.name)}]', f.dataType)} AS {quoted(f.name)}"
            for f in schema
        ]
        return records.selectExpr(*columns, "source_file", "record_no", "ingested_at")

    def append(self, records: DataFrame, batch: Batch) -> None:
        """Append a batch, in which malformed records are null. Raises `TooManyColumns` above `MAX_COLUMNS` keys."""
        stored = self.lake.append_batch(records, f"{self.name}_records", batch)
        file_stats = stored.groupBy("source_file").agg(
            F.count("record").alias("records"),
            F.count_if(F.isnull("record")).alias("broken_records"),
            F.min("ingested_at").alias("ingested_at"),
        )
        write_ingest_log = partial(
            self.lake.append_batch, file_stats, f"{self.name}_ledger", batch
        )
        run_concurrently(
            self.lake.spark, [write_ingest_log, partial(self._learn, stored, batch)]
        )
        self.lake.view(self.name, self._query())

    def _learn(self, records: DataFrame, batch: Batch) -> None:
        """Update the per-key counts of value kinds used for schema inference. A replayed batch is skipped."""
        journal = self.lake.journal(f"{self.name}_keys")
        kind_counts = self._kinds()
        if len(journal) and journal.latest()["batch"] == list(batch):
            return
        entries = records.select(F.explode("record")).selectExpr(
            "key", f"{value_kind('value')} AS kind"
        )
        batch_counts = (
            entries.groupBy("key", "kind").count().filter(F.col("kind") != NULL)
        )
        max_rows = MAX_COLUMNS * sum(map(len, ACCEPTED_KINDS.values()))
        for key, kind, count in batch_counts.take(max_rows + 1):
            kind_counts[key][kind] += count
        if len(kind_counts) > MAX_COLUMNS:
            raise TooManyColumns(
                f"the records of {self.name} have more than {MAX_COLUMNS} different keys"
            )
        journal.add({"batch": batch, "kinds": kind_counts})

    def _kinds(self) -> dict[str, Counter]:
        latest_entry = self.lake.journal(f"{self.name}_keys").latest() or {"kinds": {}}
        return defaultdict(
            Counter,
            {key: Counter(counts) for key, counts in latest_entry["kinds"].items()},
        )

    def _types(self) -> dict[str, str]:
        kind_counts = self._kinds()
        used_names = {"", *_METADATA_COLUMNS}
        types = {}
        for key in sorted(
            kind_counts,
            key=lambda key: (
                key not in self.type_hints,
                -kind_counts[key].total(),
                key,
            ),
        ):
            # Spark SQL treats "${" as variable substitution, even inside a quoted identifier.
            if key.lower() not in used_names and "${" not in key:
                type_counts = {
                    type_name: sum(kind_counts[key][kind] for kind in kinds)
                    for type_name, kinds in ACCEPTED_KINDS.items()
                }
                types[key] = self.type_hints.get(
                    key, max(type_counts, key=type_counts.get)
                )
                used_names.add(key.lower())
        return dict(sorted(types.items()))

    def _query(self) -> str:
        types = self._types()
        columns = [
            *_METADATA_COLUMNS[:-1],
            f"nullif(to_json({rescued_entries('record', types)}), '{{}}') AS rescued_data",
        ]
        columns += [
            f"{typed_value(f'record[{literal(key)}]', type_name)} AS {quoted(key)}"
            for key, type_name in types.items()
        ]
        select_list = ", ".join(columns).replace("{", "{{").replace("}", "}}")
        return f"SELECT {select_list} FROM {{{self.name}_records}} WHERE record IS NOT NULL"
