"""Categorical feature encoding: frequency-ordered indexing, one-hot encoding and target encoding.

Fitted mappings are stored as DataFrames and applied with joins, so cardinality can grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import row_count
from tarnhouse.intermediates import checkpoint_to_storage
from tarnhouse.operators.joins import fits_broadcast, salted_join
from tarnhouse.operators.ranking import with_exclusive_prefix_sum


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no labelled rows."""


def build_category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index the values (`category`) of each column (`feature`) from 0, by descending frequency and then code point."""
    counts = _group_by_category(df, columns).agg(row_count("row_count"))
    ranked = with_exclusive_prefix_sum(
        counts,
        "feature",
        [F.desc("row_count"), F.asc("category")],
        F.lit(1),
        "category_index",
    )
    return ranked.withColumn("category_index", F.col("category_index").cast("int"))


def with_sparse_vectors(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Add a sparse vector of one-hot encoded `categorical_cols` followed by `numeric_cols`. Inputs must be non-null.

    The vector is stored as `vector_size`, `positions` (the non-zero indices) and `weights` (their values).
    """
    index = checkpoint_to_storage(build_category_index(df, categorical_cols))
    cardinalities = dict(index.groupBy("feature").count().collect())
    *block_offsets, numeric_offset = accumulate(
        (cardinalities.get(name, 0) for name in categorical_cols), initial=0
    )
    indexed = _look_up(
        df, index, categorical_cols, "category_index", fits_broadcast(index)
    )

    entries = [
        (F.col(f"{name}_category_index") + offset, F.lit(1.0))
        for name, offset in zip(categorical_cols, block_offsets)
    ]
    entries += [
        (F.lit(position), F.col(name).cast("double"))
        for position, name in enumerate(numeric_cols, numeric_offset)
    ]
    positions = F.array(
        [F.when(weight != 0, position).otherwise(-1) for position, weight in entries]
    )
    return indexed.select(
        *df.columns,
        F.lit(numeric_offset + len(numeric_cols)).alias("vector_size"),
        F.array_remove(positions, -1).alias("positions"),
        F.array_remove(F.array([weight for _, weight in entries]), 0.0).alias(
            "weights"
        ),
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each category as its positive label rate.

    Categories that behave alike get similar values, and unseen categories fit on the same scale. The output is one
    number per feature, whereas one-hot encoding grows with cardinality.
    """

    columns: tuple[str, ...]
    rates: DataFrame
    overall: float

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        label_col: str,
        smoothing: float = 20,
    ) -> TargetEncoder:
        """Fit the encoder, adding `smoothing` pseudo-rows at the global mean so rare categories avoid extreme rates."""
        global_mean = df.select(F.avg(label_col)).first()[0]
        if global_mean is None:
            raise EmptyTrainingSetError("there are no labelled rows to learn from")
        rate = (F.sum(label_col) + smoothing * global_mean) / (
            F.count(label_col) + smoothing
        )
        return cls(
            tuple(columns),
            checkpoint_to_storage(
                _group_by_category(df, columns, label_col).agg(rate.alias("rate"))
            ),
            global_mean,
        )

    @property
    def outputs(self) -> list[str]:
        return [f"{name}_rate" for name in self.columns]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `outputs` columns. Unseen categories fall back to the global mean."""
        return _look_up(df, self.rates, self.columns, "rate", self._is_small).fillna(
            self.overall, self.outputs
        )

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.rates)


def _group_by_category(df: DataFrame, columns: Sequence[str], *passthrough_cols: str):
    """Unpivot `columns` as strings, drop nulls and group by `feature` and `category`."""
    string_cols = [F.col(name).cast("string").alias(name) for name in columns]
    unpivoted = df.unpivot(list(passthrough_cols), string_cols, "feature", "category")
    return unpivoted.filter(F.isnotnull("category")).groupBy("feature", "category")


def _look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    use_broadcast: bool,
) -> DataFrame:
    """Add `<column>_<value_col>` for each of `columns` from a lookup table with one row per feature and category."""
    joined = df
    for name in columns:
        category = F.col("category").try_cast(df.schema[name].dataType)
        mapping = (
            lookup_df.filter(F.col("feature") == name)
            .select(category, value_col)
            .toDF(name, f"{name}_{value_col}")
        )
        if use_broadcast:
            joined = joined.join(F.broadcast(mapping), name, "left")
        else:
            joined = salted_join(joined, mapping, [name], "left", like_left=df)
    return joined.select(*df.columns, *[f"{name}_{value_col}" for name in columns])
