"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Packing is planned on the histogram of chunk lengths, whose size is independent of the corpus size. The resulting
patterns are joined back to the chunks by each chunk's rank among those of the same length.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.llm.texts import configure_small_batches, text_bytes
from tarnhouse.llm.tokenizing import Encoder
from tarnhouse.session import create_small_df

_ENCODE_BATCH_BYTES = 4 << 20

_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, times bigint"


class PackingPattern(NamedTuple):
    """A layout shared by `packs` sequences, each holding chunks of the given `lengths` that total `filled` tokens."""

    filled: int
    lengths: tuple[int, ...]
    packs: int


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of `max_length` tokens plus any remainder.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (encoded as little-endian uint32). A null or empty text
    yields one chunk containing only `end_id`. Duplicate rows and rows with a null id are chunked like any other.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    int_fields = dict.fromkeys(["doc_id", "start", "length", "doc_tokens"], pa.int64())
    chunk_type = pa.struct({**int_fields, "ids": pa.binary()})

    def iter_chunks(doc_id: int | None, token_ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(token_ids, np.uint32(end_id)).astype("<u4", copy=False)
        for start in range(0, len(ids), max_length):
            chunk = ids[start : start + max_length]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for doc_ids, texts in _iter_text_batches(batches):
            chunks = [
                chunk
                for doc in zip(doc_ids, encoder.encode(texts))
                for chunk in iter_chunks(*doc)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, chunk_type))
            # Arrow would otherwise retain pooled memory for the lifetime of the worker, which outlives this job.
            pa.default_memory_pool().release_unused()

    texts = configure_small_batches(docs).select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, max_length: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence. Sequence ids are consecutive from 0.

    Chunks need a `doc_id`, a `start` and a `length` between 1 and `max_length`. The result is independent of input
    order and partitioning; chunks that match on all three columns are interchangeable.
    """
    chunk_struct = F.struct(chunks.drop("sequence_id", "offset")["*"]).alias("piece")
    chunks = materialize(chunks.select(F.col("length").cast("bigint"), chunk_struct))
    histogram = dict(chunks.groupBy("length").count().take(max_length + 1))

    # Each length adds at most three patterns, and a pattern has at most sqrt(2 * max_length) distinct lengths.
    slots = create_small_df(
        chunks.sparkSession,
        list(_iter_slots(shortest_pack_first(histogram, max_length))),
        _SLOTS_SCHEMA,
    )
    chunk_slots = _rank_within_length(chunks, histogram).join(
        F.broadcast(slots), "length"
    )
    return chunk_slots.filter("first_rank <= rank AND rank < end_rank").select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) div times").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % times * length").alias("offset"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, max_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, plus its chunks' `doc_ids` and `lengths` for masking."""
    chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(ids, 4 * max_length, F.lit(pad_id.to_bytes(4, "little")))
    columns = (
        padded.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
    return (
        packed_chunks.groupBy("sequence_id").agg(chunks).select("sequence_id", *columns)
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest pack with room, updating identical packs in bulk."""
    if not all(length is not None and 0 < length <= max_length for length in histogram):
        raise ValueError(f"every piece must have 1 to {max_length} tokens")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].filled + length <= max_length:
                base, repeats = heapq.heappop(patterns), 1
            else:
                repeats = min(max_length // length, remaining)
                base = PackingPattern(0, (), remaining // repeats)
            num_packs = min(base.packs, remaining)
            if num_packs < base.packs:
                heapq.heappush(patterns, base._replace(packs=base.packs - num_packs))
            heapq.heappush(
                patterns,
                PackingPattern(
                    base.filled + repeats * length,
                    base.lengths + (length,) * repeats,
                    num_packs,
                ),
            )
            remaining -= num_packs * repeats
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the assigned range of chunk ranks and the first chunk's position for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in Counter(pattern.lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * pattern.packs, sequence_id, offset, repeats
            next_rank[length] += repeats * pattern.packs
            offset += repeats * length
        sequence_id += pattern.packs


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each materialized chunk a zero-based rank among chunks of the same length.

    The rank is the chunk's position within its run, offset by the sizes of the preceding runs and shards. Full-length
    chunks may dominate the corpus, so n chunks are split into sqrt(n) shards. A run is a group of interchangeable
    chunks from one file, so heavily duplicated documents and null ids are also spread across tasks.
    """

    def cumulative_count_before(order_col: str, *partition_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("count")

    run_key = F.struct(
        "length",
        "piece.doc_id",
        "piece.start",
        F.hash("_metadata.file_path").alias("file"),
    )
    chunks = chunks.select(run_key.alias("run"), "piece")
    totals = create_small_df(
        chunks.sparkSession, list(histogram.items()), "length bigint, pieces bigint"
    )
    runs = (
        chunks.groupBy("run")
        .count()
        .select("*", "run.length")
        .join(F.broadcast(totals), "length")
    )
    runs = runs.withColumn(
        "shard", F.pmod(F.xxhash64("run.doc_id", "run.start"), F.ceil(F.sqrt("pieces")))
    )
    shards = runs.groupBy("length", "shard").agg(F.sum("count").alias("count"))
    shards = shards.select(
        "length", "shard", cumulative_count_before("shard", "length").alias("rank")
    )
    first_rank = F.col("rank") + cumulative_count_before("run", "length", "shard")
    run_offsets = runs.join(shards, ["length", "shard"]).select(
        "run", "length", first_rank.alias("rank")
    )
    rank_in_run = F.row_number().over(Window.partitionBy("run").orderBy("run"))
    return chunks.join(run_offsets, "run").withColumn(
        "rank", F.col("rank") + rank_in_run - 1
    )


def _iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    doc_ids, texts, batch_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            batch_bytes += max(len(texts[-1]), 64)
            if batch_bytes >= _ENCODE_BATCH_BYTES:
                yield doc_ids, texts
                doc_ids, texts, batch_bytes = [], [], 0
    if texts:
        yield doc_ids, texts
