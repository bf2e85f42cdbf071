"""Change data capture (CDC): current state per key, point-in-time snapshots and rollback actions.

State is computed in a single aggregation by key. Partial aggregation runs before the shuffle, so a hot key
costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.columns import is_true


@dataclass(frozen=True)
class ChangeFeed:
    """Definition of a CDC feed.

    `sequence` orders the changes for a key: the first column is the event time and the rest are tiebreakers. `deletes`
    is the SQL predicate that identifies a delete; any other change is an upsert of all `attributes`.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    sequence: tuple[str, ...]
    deletes: str

    @property
    def time(self) -> str:
        return self.sequence[0]

    def order(self, table_alias: str = "") -> Column:
        """Return the sequence columns as a sortable struct, optionally qualified with `table_alias`."""
        return F.struct(
            *[
                F.col(f"{table_alias}.{name}" if table_alias else name)
                for name in self.sequence
            ]
        )

    def marked(self, changes: DataFrame) -> DataFrame:
        """Drop changes with a null key or event time and add `is_deleted`. Deletes have null attributes."""
        return (
            self._usable(changes)
            .select(*self.keys, self._state().alias("state"))
            .select(*self.keys, "state.*")
        )

    def states(self, changes: DataFrame) -> DataFrame:
        """Return the latest change and a `changes` count per key. Deleted keys remain as `is_deleted` tombstones."""
        latest_state = F.max_by(self._state(), self.order()).alias("state")
        grouped = (
            self._usable(changes)
            .groupBy(*self.keys)
            .agg(latest_state, F.count("*").alias("changes"))
        )
        return grouped.select(*self.keys, "state.*", "changes")

    def present(self, states: DataFrame) -> DataFrame:
        """Return the non-deleted keys with their attributes and the time of their latest change."""
        return states.filter(~F.col("is_deleted")).select(
            *self.keys, *self.attributes, self.time
        )

    def as_of(self, changes: DataFrame, timestamp) -> DataFrame:
        """Return the snapshot as of `timestamp`, based on event time rather than arrival time."""
        return self.present(self.states(changes.filter(F.col(self.time) <= timestamp)))

    def rollback(self, changes: DataFrame, timestamp) -> DataFrame:
        """Return the `insert`, `update` and `delete` actions that restore the table to its state at `timestamp`."""
        values = F.when(~is_true(self.deletes), F.struct(*self.attributes))
        snapshots = self._usable(changes).groupBy(*self.keys)
        snapshots = snapshots.agg(
            F.max_by(values, self.order()).alias("now"),
            F.max_by(values, F.when(F.col(self.time) <= timestamp, self.order())).alias(
                "past"
            ),
        )
        current, target = F.col("now"), F.col("past")
        action = (
            F.when(current.isNull(), "insert")
            .when(target.isNull(), "delete")
            .otherwise("update")
        )
        return snapshots.filter(~current.eqNullSafe(target)).select(
            *self.keys, action.alias("action"), "past.*"
        )

    def open_periods(self, changes: DataFrame) -> DataFrame:
        """Convert each change to an open-ended SCD Type 2 validity period with a null `valid_to`."""
        periods = self.marked(changes).withColumnRenamed(self.time, "valid_from")
        return periods.withColumn(
            "valid_to", F.lit(None).cast(periods.schema["valid_from"].dataType)
        )

    def closed_periods(
        self, incoming: DataFrame, existing: DataFrame, bucket_seconds: int = 86_400
    ) -> DataFrame:
        """Return the `incoming` periods and the `existing` ones they shorten, ending at the key's next `valid_from`.

        Periods are sorted per key and time bucket, and the last in each bucket ends at the earliest start in the next.
        This avoids sorting all of a hot key's changes in a single task.
        """
        combined = incoming.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False))
        )
        latest_period = F.max_by(
            F.struct(*incoming.columns), F.struct(*self.sequence[1:])
        ).alias("period")
        periods = combined.groupBy(*self.keys, "valid_from").agg(
            latest_period, F.max("is_new").alias("is_new")
        )
        periods = periods.withColumn(
            "stretch", F.floor(F.col("valid_from").cast("bigint") / bucket_seconds)
        )

        bucket_keys = [*self.keys, "stretch"]
        next_start = F.lead(F.min("valid_from")).over(
            Window.partitionBy(*self.keys).orderBy("stretch")
        )
        joined = periods.join(
            periods.groupBy(bucket_keys).agg(next_start.alias("next_start")),
            bucket_keys,
        )
        valid_to = F.coalesce(
            F.lead("valid_from").over(
                Window.partitionBy(bucket_keys).orderBy("valid_from")
            ),
            "next_start",
        )
        changed = joined.withColumn("end", valid_to).filter(
            "is_new OR NOT period.valid_to <=> end"
        )
        return (
            changed.select("period.*", "end")
            .withColumn("valid_to", F.col("end"))
            .drop("end")
        )

    def _usable(self, changes: DataFrame) -> DataFrame:
        return changes.dropna(subset=[*self.keys, self.time])

    def _state(self) -> Column:
        is_deleted = is_true(self.deletes)
        attributes = [
            F.when(~is_deleted, F.col(name)).alias(name) for name in self.attributes
        ]
        return F.struct(*attributes, *self.sequence, is_deleted.alias("is_deleted"))
