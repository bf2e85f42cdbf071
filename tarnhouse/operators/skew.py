"""Hot key detection and salting to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from tarnhouse.functions.columns import column

SAMPLE_SHARE = 0.01
_MIN_SAMPLED_ROWS = 5

# Salted keys are hash-partitioned, so an even distribution needs several salts per task.
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys with more rows than an average partition. `lanes` maps each key's hash to its number of salts.

    Hot keys only affect partitioning. A key missed by the sample slows the job but does not change the result.
    """

    keys: Sequence[Column]
    lanes: Mapping[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[Column], num_partitions: int
    ) -> HotKeys:
        """Detect hot keys by sampling. Fewer than `num_partitions` keys can be hot, so the result stays small."""
        return cls.of_sample(sample_key_hashes(df, keys), keys, num_partitions)

    @classmethod
    def of_sample(
        cls, sample_df: DataFrame, keys: Sequence[Column], num_partitions: int
    ) -> HotKeys:
        """Detect hot keys from an existing `sample_key_hashes` result."""
        counts_df = sample_df.groupBy("key").count()
        threshold = counts_df.select(
            F.greatest(F.sum("count") / num_partitions, F.lit(_MIN_SAMPLED_ROWS))
        ).scalar()
        hot_df = counts_df.select(
            "key", (F.col("count") / threshold).alias("shares")
        ).filter("shares > 1")
        return cls(
            keys,
            {
                key_hash: math.ceil(skew_ratio * _SALTS_PER_TASK)
                for key_hash, skew_ratio in hot_df.collect()
            },
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key and false otherwise."""
        return F.xxhash64(*self.keys).isin(list(self.lanes))

    def one_lane(self, df: DataFrame) -> Column:
        """Assign a salt to each row with a hot key, and 0 to all other rows.

        The salt hashes the row and its partition ID, so duplicates are spread out too and task retries are deterministic.
        """
        hashable_cols = [
            field.name for field in df.schema if _is_hashable(field.dataType)
        ]
        return F.pmod(
            F.hash(F.spark_partition_id(), *map(column, hashable_cols)),
            self._lane_count(),
        )

    def every_lane(self) -> Column:
        """Replicate each hot-key row once per salt, so it joins to its matches regardless of their salt."""
        return F.explode(F.sequence(F.lit(0), self._lane_count() - 1))

    def _lane_count(self) -> Column:
        if not self.lanes:
            return F.lit(1)
        key_hash = F.xxhash64(*self.keys)
        hot_hashes = list(self.lanes)
        salt_counts = F.map_from_arrays(
            F.lit(hot_hashes).cast("array<bigint>"), F.lit(list(self.lanes.values()))
        )
        return F.when(key_hash.isin(hot_hashes), salt_counts[key_hash]).otherwise(1)


def sample_key_hashes(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Sample a `SAMPLE_SHARE` fraction of the rows and return their key hashes in a `key` column."""
    return df.select(F.xxhash64(*keys).alias("key")).sample(SAMPLE_SHARE, seed=0)


def _is_hashable(data_type: object) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)
