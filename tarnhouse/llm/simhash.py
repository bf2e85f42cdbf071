"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.llm.components import find_connected_components
from tarnhouse.llm.texts import (
    document_key,
    configure_small_batches,
    text_bytes,
    iter_word_chunks,
)
from tarnhouse.operators.joins import matched_rows, salted_join, size_aware_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_SUPPORTED_DISTANCE = 3


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`. Null and blank texts
    have fingerprint 0 and are grouped normally. Rows with a null id are also grouped, but never supply a group's id.
    """
    hashes = _compute_fingerprints(docs, shingle_words)
    groups = size_aware_join(
        hashes,
        materialize(_group_representatives(hashes, max_distance)),
        ["fingerprint"],
        "left",
    )
    return groups.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing the smallest id (nulls last)."""
    groups = _group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    keep_keys = materialize(groups.select(F.col("first").alias("key")).distinct())
    # Cast to the exact type of the materialized key, including nullability, so the join reuses the aggregation shuffle.
    keyed = docs.select(
        document_key().cast(keep_keys.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    return (
        keyed.groupBy("key")
        .agg(F.first("row").alias("row"))
        .join(keep_keys, "key")
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of UTF-8 bytes over all word shingles, including duplicates. Only ASCII is lowercased."""

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(simhash_batch, "bigint")(text)


def find_near_duplicate_pairs(
    hashes: DataFrame, max_distance: int, skew_threshold: int = 512
) -> DataFrame:
    """Return every pair (`left`, `right`) of distinct `fingerprint` values within `max_distance` bits, at least once.

    Fingerprints are split into `max_distance // 2 + 1` segments, so a matching pair differs by at most one bit in some
    segment. The signature join is quadratic in the number of fingerprints that share a segment. When more than
    `skew_threshold` do, they probe for each possible neighbour instead, which gives the same result at a fixed cost
    per fingerprint.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"fingerprints can be linked at 0 to {MAX_SUPPORTED_DISTANCE} differing bits"
        )
    width = FINGERPRINT_BITS // (max_distance // 2 + 1)
    segments = hashes.select(
        "fingerprint",
        F.explode(F.lit(list(range(0, FINGERPRINT_BITS, width)))).alias("bit"),
    )
    segments = segments.withColumn("segment", _mask_to_segment(F.col("bit"), width))
    hot_segments = materialize(
        segments.groupBy("segment", "bit")
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    if hot_segments.isEmpty():
        return _pairs_by_signature(hashes, width, max_distance)
    skewed = materialize(
        matched_rows(segments, hot_segments, ["segment", "bit"])
        .select("fingerprint")
        .distinct()
    )
    signature_pairs = _pairs_by_signature(
        hashes.join(skewed, "fingerprint", "left_anti"), width, max_distance
    )
    return signature_pairs.unionByName(_pairs_by_probing(skewed, hashes, max_distance))


def _pairs_by_signature(hashes: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Index each segment once per wildcard bit, self-join on the signature and filter by Hamming distance.

    Segments that differ at the wildcard bit have it clear on one side and set on the other, so each signature only
    needs to go to one side of the join. Identical segments match on their first wildcard, which goes to both sides.

    Spark estimates the index size from the input fingerprints, so without the merge hint it would treat millions of
    signatures as a small table and broadcast them.
    """
    wildcard = F.col("wildcard")
    index = hashes.select(
        "fingerprint",
        F.explode(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1))).alias("wildcard"),
    )
    index = index.withColumn(
        "signature",
        _mask_to_segment(wildcard, width).bitwiseOR(_shift_left(1, wildcard)),
    )
    is_first_bit = wildcard % width == 0
    is_bit_set = F.bit_get("fingerprint", wildcard) == 1
    left = index.filter(is_first_bit | ~is_bit_set).withColumnRenamed(
        "fingerprint", "left"
    )
    right = index.filter(is_first_bit | is_bit_set).withColumnRenamed(
        "fingerprint", "right"
    )
    is_within_distance = (
        F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_distance
    )
    matches = left.join(right.hint("merge"), ["signature", "wildcard"])
    candidates = matches.filter(~is_first_bit | (F.col("left") < F.col("right")))
    return candidates.filter(is_within_distance).select("left", "right")


def _pairs_by_probing(
    skewed: DataFrame, hashes: DataFrame, max_distance: int
) -> DataFrame:
    """Flip every combination of up to `max_distance` bits in each skewed fingerprint and keep matches in `hashes`."""
    probes = skewed.select(
        F.col("fingerprint").alias("left"),
        F.lit(0).alias("flips"),
        F.lit(FINGERPRINT_BITS - 1).alias("bit"),
    )
    for _ in range(max_distance):
        probes = probes.withColumn("bit", F.explode(F.sequence(F.lit(0), "bit")))
        probes = probes.withColumn(
            "flips", _shift_left(1, F.col("bit")).bitwiseOR(F.col("flips"))
        )
    probes = probes.select(
        "left", F.col("left").bitwiseXOR(F.col("flips")).alias("right")
    )
    return probes.join(
        hashes.select(F.col("fingerprint").alias("right")), "right", "left_semi"
    )


def _mask_to_segment(bit: Column, width: int) -> Column:
    """Zero all fingerprint bits outside the segment that contains `bit`."""
    return F.col("fingerprint").bitwiseAND(
        _shift_left(
            -1 if width == FINGERPRINT_BITS else 2**width - 1, bit - bit % width
        )
    )


def _shift_left(value: int, n_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), n_bits)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    hashes = configure_small_batches(docs).select(
        document_key(), fingerprint(text_bytes(), shingle_words)
    )
    return materialize(hashes.toDF("key", "fingerprint"))


def _group_representatives(hashes: DataFrame, max_distance: int) -> DataFrame:
    """Deduplicate the fingerprints, then map each one to `first`, the smallest document key in its group."""
    deduped = materialize(hashes.groupBy("fingerprint").agg(F.min("key").alias("own")))
    roots = find_connected_components(
        find_near_duplicate_pairs(deduped.select("fingerprint"), max_distance)
    )
    members = roots.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    ).distinct()
    representatives = (
        members.join(deduped, "fingerprint")
        .groupBy("root")
        .agg(F.min("own").alias("first"))
    )
    mapping = salted_join(members, representatives, ["root"], "left", like_left=roots)
    return deduped.join(mapping, "fingerprint", "left").select(
        "fingerprint", F.coalesce("first", "own").alias("first")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for words in iter_word_chunks(text.lower(), shingle_words - 1):
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )
