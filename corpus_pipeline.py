"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage consumes the full output of the previous stage. All stages except the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.llm.mixing import mix_sources
from tarnhouse.llm.packing import pack_chunks
from tarnhouse.llm.personal_data import redact_personal_data
from tarnhouse.llm.quality_rules import drop_low_quality
from tarnhouse.llm.queries import (
    MAX_HAMMING_DISTANCE,
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    build_token_chunks,
)
from tarnhouse.llm.simhash import drop_near_duplicates
from tarnhouse.sources.datasets import read_dataset


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts fail the minimum length check."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Preserves ids and drops empty documents."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including each copy of a document, into chunks with token ids and sequence positions.

    Null text is treated as empty. `assemble_sequences` combines the chunks into one padded row per sequence.
    """
    return pack_chunks(build_token_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` dataset in `sf_dir`, materializing each result in the shared directory."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
