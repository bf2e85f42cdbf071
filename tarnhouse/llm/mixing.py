"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target size. For the remainder, each document gets an
exponentially distributed key divided by its quality weight, and documents are selected in key order until their
cumulative size reaches the budget.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.llm.texts import SYMBOL, WORD, document_key, text_or_empty
from tarnhouse.operators.joins import lookup_join
from tarnhouse.operators.ranking import with_exclusive_prefix_sum

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
SourceWeight = Callable[[Column, Column], Column]

# Keys are stored as logarithms, scaled so that no unit-width key range holds more than 1/4000 of a source.
_KEY_SCALE = 1500
_RANGES_PER_BLOCK = 200
_MIN_QUALITY = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the target size is `volume` times the corpus size, with each source capped at `max_epochs`."""

    weight: SourceWeight
    volume: float = 1.0
    max_epochs: float = 1.0


def round_robin_weights(*weights: float) -> SourceWeight:
    return lambda _, index: F.get(
        F.lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> SourceWeight:
    def get_weight(name: Column, _: Column) -> Column:
        weight_map = F.map_from_arrays(
            F.lit(list(weights)), F.lit([float(value) for value in weights.values()])
        )
        return F.coalesce(F.try_element_at(weight_map, name), F.lit(default))

    return get_weight


def assign_sampling_keys(
    docs: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document as a `doc` struct with its `source`, `size` and sampling `key`.

    By default, size is the word count and quality decreases with markup symbol density. A null size counts as 0, and
    documents with null or non-positive quality are sampled last. Keys are hashed from the id and text, so they are
    deterministic across reruns and retries, and duplicate rows are selected or dropped together.
    """
    text = text_or_empty()
    if size is None:
        size = F.regexp_count(text, F.lit(WORD))
    if quality is None:
        quality = 1 / (
            1
            + 20
            * F.try_divide(F.regexp_count(text, F.lit(SYMBOL)), F.octet_length(text))
        )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(document_key(), F.lit(seed)), 12) + 0.5
    ) / 2**52
    key = -F.log(uniform) / F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return docs.select(
        F.struct("*").alias("doc"),
        F.struct(
            F.isnull("source").alias("unnamed"), F.col("source").alias("name")
        ).alias("source"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
        (F.log(key) * _KEY_SCALE).alias("key"),
    )


def plan_mix(keyed_docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute the `source_size`, `target`, full `epochs` and partial-epoch `key_limit` for each `source`.

    Cumulative sizes are computed in key order at three levels: blocks of key ranges, ranges within a block, and
    documents within the range that exhausts the budget. This avoids sorting a whole source in a single task.
    The last document is included if at least half of it fits. `keyed_docs` is scanned twice.
    """
    keyed_docs = keyed_docs.select(
        "source", "size", "key", F.floor("key").alias("range")
    )
    ranges = materialize(
        keyed_docs.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    targets = _allocate_targets(
        ranges.groupBy("source").agg(F.sum("size").alias("source_size")), recipe
    )

    budgets = targets.select(
        "source",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("left"),
    )
    ranges = ranges.withColumn("block", F.floor(F.col("range") / _RANGES_PER_BLOCK))
    blocks = ranges.groupBy("source", "block").agg(F.sum("size").alias("size"))
    cutoff_block = _find_budget_cutoff(blocks.join(budgets, "source"), "block")
    cutoff_range = _find_budget_cutoff(
        ranges.join(cutoff_block, ["source", "block"]), "range"
    )
    candidates = lookup_join(keyed_docs, materialize(cutoff_range), ["source", "range"])
    candidates = candidates.groupBy("source", "range", "left", "key").agg(
        F.sum("size").alias("size")
    )
    fits_budget = _cumulative_size_before("key") + F.col("size") / 2 <= F.col("left")
    limits = candidates.withColumn(
        "key_limit", F.when(fits_budget, F.col("range") + 1).otherwise(F.col("key"))
    )
    limits = limits.groupBy("source").agg(F.min("key_limit").alias("key_limit"))
    return materialize(targets.join(limits, "source", "left"))


def apply_plan(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each document to its source's plan and add its number of `copies` in the mix (0 if its size is 0)."""
    in_partial_epoch = F.coalesce(F.col("key") < F.col("key_limit"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + in_partial_epoch.cast("int")
    ).otherwise(0)
    return lookup_join(keyed_docs, plan, ["source"], "left").withColumn(
        "copies", copies
    )


def mix_sources(
    docs: DataFrame,
    recipe: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Return each row of `docs` unchanged, once per sampled copy. A null source is treated as a separate source."""
    keyed_docs = assign_sampling_keys(docs, size, quality)
    planned_docs = apply_plan(
        keyed_docs, plan_mix(materialize(keyed_docs.drop("doc")), recipe)
    )
    return planned_docs.select(
        F.inline(F.array_repeat("doc", F.col("copies").cast("int")))
    )


def _allocate_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Allocate the volume by weight, redistributing any excess to other sources until none exceeds its cap."""
    indexed = with_exclusive_prefix_sum(
        sources.withColumn("corpus", F.lit(0)),
        "corpus",
        [F.col("source")],
        F.lit(1),
        "place",
    )
    sources = materialize(
        indexed.withColumn(
            "weight", recipe.weight(F.col("source.name"), F.col("place"))
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    size_cap = size * float(recipe.max_epochs)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= size_cap
        remaining_volume = F.sum(size) * recipe.volume - F.sum(
            F.when(is_capped, size_cap).otherwise(0.0)
        )
        remaining_per_weight = F.try_divide(
            remaining_volume, F.sum(F.when(~is_capped, weight))
        )
        num_capped, next_size_per_weight = sources.select(
            F.count_if(is_capped), remaining_per_weight
        ).first()
        if num_capped <= prev_num_capped or next_size_per_weight is None:
            break
        size_per_weight = next_size_per_weight
        prev_num_capped = num_capped
    target = F.least(weight * size_per_weight, size_cap)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _find_budget_cutoff(segments: DataFrame, order_col: str) -> DataFrame:
    """Return the segment that exhausts each source's budget in `order_col` order, and the budget `left` before it."""
    with_remaining = segments.withColumn(
        "left", F.col("left") - _cumulative_size_before(order_col)
    )
    return with_remaining.filter("0 <= left AND left < size").select(
        "source", order_col, "left"
    )


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - F.col(
        "size"
    )
