"""Queries that run the operators with production settings on the `documents`, `labels` and `embeddings` datasets.

Each query returns the operator's result for every row, with text and tokens reduced to digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.llm import mixing, packing, personal_data, quality_rules, secret_scan
from tarnhouse.llm.neighbours import nearest_neighbours
from tarnhouse.llm.simhash import near_duplicate_groups
from tarnhouse.llm.suffix_dedup import remove_repeated_passages
from tarnhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tarnhouse.sources.datasets import read_dataset

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
TOKENIZER = "byte_bpe_50k.json"
MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights(3, 1, 2), volume=1.5, max_epochs=2
)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), count=5
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing.pack_chunks(
        build_token_chunks(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs` into chunks for packing, each with its token ids and their CRC-32 checksum."""
    tokenizer_path = packing.tokenizer_file(TOKENIZER, tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the labels of the 20% `held_out` split."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity_model(
        docs, read_dataset(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), F.col("toxicity").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII findings, plus the spans of all findings."""
    scanned_docs = personal_data.find_personal_data(_read_documents(spark, data_dir))
    plain_spans = F.filter("personal_data", lambda span: ~span["disguised"])
    return _span_report(
        scanned_docs, F.col("personal_data"), plain_spans, personal_data.PII_TYPES
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base findings, all spans, and counts of live and example secrets.

    Each source is treated as an owner and each document as a repository.
    """
    scanned_docs = secret_scan.scan_secrets(
        _read_documents(spark, data_dir), owner="source", repository="doc_id"
    )
    kinds = [kind.name for kind in secret_scan.SECRET_KINDS if kind.base]
    verdict_counts = [
        _count_spans(F.col("secrets"), "verdict", verdict)
        for verdict in ("live", "example")
    ]
    return _span_report(
        scanned_docs,
        F.col("secrets"),
        F.filter("secrets", lambda span: span["base"]),
        kinds,
        *verdict_counts,
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, returning per-document removal counts and a digest of what remains."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text"), length=100
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = quality_rules.TOO_SHORT.rejects(
        F.col
    ) | quality_rules.REPEATED_PHRASES.rejects(F.col)
    evaluated_docs = quality_rules.judge_quality(
        _read_documents(spark, data_dir), report=metric_names
    )
    return evaluated_docs.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    keyed_docs = materialize(
        mixing.assign_sampling_keys(_read_documents(spark, data_dir)).withColumn(
            "doc", F.col("doc.doc_id")
        )
    )
    planned_docs = mixing.apply_plan(
        keyed_docs, mixing.plan_mix(keyed_docs, MIX_CONFIG)
    )
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    return planned_docs.select(
        F.col("doc").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_size,
        "copies",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents")


def _span_report(
    docs: DataFrame,
    spans: Column,
    base_spans: Column,
    kinds: list[str],
    *extra_cols: Column,
) -> DataFrame:
    def format_spans(findings: Column) -> Column:
        span_strings = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", span_strings)

    counts = [_count_spans(base_spans, "kind", kind) for kind in kinds]
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return docs.select(
        "doc_id", *counts, digest, format_spans(spans).alias("spans"), *extra_cols
    )


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )
