"""Toxicity classifier: a sparse linear model trained on labelled documents and broadcast for scoring."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tarnhouse.intermediates import staged
from tarnhouse.llm.ftrl import (
    FEATURE_KINDS,
    NGRAM_OFFSETS,
    Features,
    FtrlLearner,
    hashed_features,
    sigmoid,
)
from tarnhouse.llm.texts import document_key, configure_small_batches, text_bytes

# Number of feature extraction tasks. Fixed because it determines the order of the training examples.
_SHARDS = 8
_FEATURES_TYPE = pa.struct(dict.fromkeys(Features._fields, pa.binary()))


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Training is sequential, so it uses a sample of at most `max_examples` labelled rows.

    L1 penalties are scaled by the square root of the example count to match the noise in a summed gradient.
    Phrases far outnumber words, so they need stronger regularization; stems have feature values below one and need
    less. Toxic texts are the minority class, so each gets a sample weight of `toxic_importance`.
    """

    max_examples: int = 20_000
    epochs: int = 5
    hash_bits: int = 20
    rate: float = 3.0
    word_l1: float = 0.1
    phrase_l1: float = 0.4
    stem_l1: float = 0.05
    toxic_importance: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights and their hash slots. The last slot is the intercept; `hash_bits` bounds the model size."""

    hash_bits: int
    slots: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the model on the `docs` that have a `toxic` label of 0 or 1 in `labels`.

    Null IDs and labels are skipped, and conflicting labels resolve to toxic. Examples are deduplicated by ID.
    With no examples, the model scores every text 0.5. Sampling and ordering are hash-based, so runs are reproducible.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = (hashed_features(text.as_py(), config.hash_bits) for text in texts)
        return pa.array(
            [(slots.tobytes(), values.tobytes()) for slots, values in features],
            _FEATURES_TYPE,
        )

    valid_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(
        config.max_examples
    )
    texts = (
        configure_small_batches(docs)
        .select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    example = F.min(F.struct(F.xxhash64(document_key()).alias("turn"), "toxic", "text"))
    examples = texts.groupBy("doc_id").agg(example.alias("example")).select("example.*")
    examples = examples.withColumn("shard", F.pmod("turn", F.lit(_SHARDS)).cast("int"))
    examples = examples.repartitionById(_SHARDS, "shard").sortWithinPartitions("turn")
    features_col = F.arrow_udf(extract_features, from_arrow_type(_FEATURES_TYPE))(
        text_bytes()
    ).alias("features")
    with staged(examples.select("shard", "toxic", features_col)) as training_df:
        coefficients = _learn(training_df, config).toArrow()
    return ToxicityModel(
        config.hash_bits,
        coefficients["slot"].to_numpy(),
        coefficients["weight"].to_numpy(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level `toxicity` score from 0 to 1. Null and empty texts are scored using only the intercept."""
    hash_bits = model.hash_bits
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros((FEATURE_KINDS << hash_bits) + 1, np.float32)
        weights.put(*broadcast_weights.value)
        for texts in batches:
            features = (hashed_features(text.as_py(), hash_bits) for text in texts)
            margins = (
                (weights.take(slots) * values).sum() + weights[-1]
                for slots, values in features
            )
            yield pa.array(list(map(sigmoid, margins)), pa.float64())

    return configure_small_batches(docs).withColumn(
        "toxicity", F.arrow_udf(score_batches, "double")(text_bytes())
    )


def _learn(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Stream the examples through a single FTRL learner once per epoch. Only its accumulators are held in memory."""
    l1_scale = config.epochs * math.sqrt(examples.count())
    ngram_l1 = [
        config.word_l1 if len(offsets) == 1 else config.phrase_l1
        for offsets in NGRAM_OFFSETS
    ]
    l1_penalties = [l1_scale * penalty for penalty in (*ngram_l1, config.stem_l1)]

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FtrlLearner(
            np.repeat(np.float32(l1_penalties), 1 << config.hash_bits), config.rate
        )
        for batch in batches:
            for features, label in zip(batch["features"], batch["toxic"].to_pylist()):
                slots = np.frombuffer(features["slots"].as_buffer(), np.uint32)
                values = np.frombuffer(features["values"].as_buffer(), np.float32)
                learner.learn(
                    Features(slots, values),
                    label,
                    config.toxic_importance if label else 1.0,
                )
        yield pa.record_batch(list(learner.nonzero_weights()), names=["slot", "weight"])

    shards = [examples.where(F.col("shard") == shard) for shard in range(_SHARDS)]
    repeated_examples = reduce(DataFrame.union, shards * config.epochs)
    return repeated_examples.coalesce(1).mapInArrow(
        train_partition, "slot bigint, weight float"
    )
