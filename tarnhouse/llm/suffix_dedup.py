"""Exact substring deduplication with a distributed sparse suffix array.

Suffixes are range-partitioned into buckets by their leading bytes, using sampled splitters. Each task sorts its bucket
with multikey quicksort, which makes duplicates adjacent. Identical substrings separated by a splitter are then compared
across buckets. All comparisons use the actual bytes: hashing and sampling only affect how work is distributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize
from tarnhouse.llm.suffix_buckets import (
    PREFIX_BYTES,
    Bucket,
    Passage,
    iter_suffix_batches,
    range_keys,
    suffix_dtype,
)
from tarnhouse.llm.texts import configure_small_batches, text_bytes, join_details
from tarnhouse.session import get_shuffle_partitions

MAX_WINDOW_LENGTH = 4096

# Cap the size of the broadcast splitters. Beyond this limit, a larger corpus results in larger buckets.
_SPLITTER_LIMIT_BYTES = 128 << 20
_SAMPLED_SUFFIXES_PER_BUCKET = 256
_SAMPLE_LENGTHS = 5
_SHUFFLE_BATCH_BYTES = 32 << 20

_MAX_ID = 2**63 - 1
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_FINDINGS_SCHEMA = "doc bigint, variant int, start bigint, end bigint, window binary"


def remove_repeated_passages(
    docs: DataFrame, length: int = 100, bucket_suffixes: int = 150_000
) -> DataFrame:
    """Remove every substring of `length` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings may overlap, never span documents, and are
    matched against the original input. Adds `removed`, the merged byte ranges that were removed, and `kept`, the
    remaining bytes, which may start or end mid-character. Each task sorts about `bucket_suffixes` suffixes.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document and get
    the same result. Different texts with the same id are ordered by hash.
    """
    if not PREFIX_BYTES < length <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"a repeat must be {PREFIX_BYTES + 1} to {MAX_WINDOW_LENGTH} bytes long"
        )
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc")
    variant = F.hash("doc_id", "text").alias("variant")
    passages = configure_small_batches(docs).select(
        doc, variant, F.lit(0).alias("start"), text_bytes().alias("data")
    )

    splitters = docs.sparkSession.sparkContext.broadcast(
        _sample_splitters(passages, length, bucket_suffixes)
    )
    findings = materialize(
        _search_buckets(
            _partition_into_buckets(passages, splitters, length), splitters, length
        )
    )
    spans = findings.filter(F.isnull("window")).unionByName(
        _find_cross_bucket_duplicates(findings)
    )
    by_document = spans.groupBy(F.struct("doc", "variant").alias("key"))
    doc_spans = by_document.agg(
        F.collect_list(F.struct("start", "end")).alias("removed")
    )

    result = _remove_spans(
        F.when(F.isnotnull("removed"), text_bytes()), F.col("removed")
    )
    columns = {
        "removed": F.coalesce(result["removed"], F.array()),
        "kept": F.coalesce(result["kept"], text_bytes()),
    }
    return join_details(docs, F.struct(doc, variant), doc_spans).withColumns(columns)


def _sample_splitters(
    passages: DataFrame, length: int, bucket_suffixes: int
) -> np.ndarray:
    """Return sorted boundary keys for balanced buckets, sampling short passages from all texts at a fixed stride."""
    sample_bytes = _SAMPLE_LENGTHS * length
    sample_fraction = min(_SAMPLED_SUFFIXES_PER_BUCKET / bucket_suffixes, 1)
    stride = F.lit(int((sample_bytes - length + 1) / sample_fraction))
    first = F.pmod(F.xxhash64("doc", "variant"), stride)
    last = F.length("data") - length
    starts = passages.withColumn(
        "start", F.explode(F.when(first <= last, F.sequence(first, last, stride)))
    )
    samples = starts.withColumn(
        "data", F.substring("data", (F.col("start") + 1).cast("int"), sample_bytes)
    )

    def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in iter_suffix_batches(_iter_passages(batches), length):
            yield pa.record_batch(
                {"key": pa.array(range_keys(suffixes).tolist(), pa.binary())}
            )

    keys = materialize(samples.mapInArrow(extract_keys, "key binary"))
    n_keys = keys.count()
    key_dtype = range_keys(np.zeros(0, suffix_dtype(length))).dtype
    target_buckets = max(
        n_keys / sample_fraction / bucket_suffixes,
        get_shuffle_partitions(passages.sparkSession),
    )
    step = (
        int(n_keys / min(target_buckets, _SPLITTER_LIMIT_BYTES / key_dtype.itemsize))
        + 1
    )
    splitters = keys.orderBy("key").filter(F.monotonically_increasing_id() % step == 0)
    return np.sort(np.array([key for (key,) in splitters.collect()], key_dtype))


def _partition_into_buckets(
    passages: DataFrame, splitters: Broadcast, length: int
) -> DataFrame:
    """Extract suffixes from the passages and pack them into compressed blocks, each belonging to one bucket."""

    def build_blocks(buffer: list[np.ndarray]) -> pa.RecordBatch:
        suffixes = np.concatenate(buffer)
        compressor = zstandard.ZstdCompressor(level=1)
        bucket_ids = np.searchsorted(splitters.value, range_keys(suffixes))
        order = np.argsort(bucket_ids, kind="stable")
        buckets, starts = np.unique(bucket_ids[order], return_index=True)
        blocks = [
            compressor.compress(suffixes.take(rows).tobytes())
            for rows in np.split(order, starts[1:])
        ]
        return pa.record_batch({"bucket": buckets.astype(np.int32), "block": blocks})

    def partition_suffixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for suffixes in iter_suffix_batches(_iter_passages(batches), length):
            buffer.append(suffixes)
            buffered_bytes += suffixes.nbytes
            if buffered_bytes >= _SHUFFLE_BATCH_BYTES:
                yield build_blocks(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield build_blocks(buffer)

    return passages.mapInArrow(partition_suffixes, "bucket int, block binary")


def _search_buckets(blocks: DataFrame, splitters: Broadcast, length: int) -> DataFrame:
    """Find duplicate spans within each bucket, plus cross-bucket candidates, which carry their bytes in `window`."""

    def to_batch(
        suffixes: np.ndarray, start: np.ndarray, end: np.ndarray, window: pa.Array
    ) -> pa.RecordBatch:
        span = {
            "start": start.astype(np.int64),
            "end": end.astype(np.int64),
            "window": window.cast(pa.binary()),
        }
        return pa.record_batch(
            {"doc": suffixes["doc"], "variant": suffixes["variant"], **span}
        )

    def search_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bucket_id = key[0].as_py()
        data = bytearray()
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for block in batch["block"]:
                data += decompressor.decompress(block.as_py())
        bucket = Bucket(np.frombuffer(data, suffix_dtype(length)), length)
        suffixes, start, end = bucket.repeated_spans()
        yield to_batch(suffixes, start, end, pa.nulls(len(start)))
        for suffixes, start, windows in bucket.boundary_windows(
            splitters.value[max(bucket_id - 1, 0) : bucket_id + 1]
        ):
            window = pa.Array.from_buffers(
                pa.binary(length), len(start), [None, pa.py_buffer(windows.tobytes())]
            )
            yield to_batch(suffixes, start, start + length, window)

    partitioned = blocks.repartitionById(len(splitters.value) + 1, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(search_bucket, _FINDINGS_SCHEMA)


def _find_cross_bucket_duplicates(findings: DataFrame) -> DataFrame:
    """Return boundary windows that also occur earlier. Buckets emit only first occurrences, which limits skew."""
    location = F.struct("doc", "variant", "start")
    is_duplicate = location > F.min(location).over(Window.partitionBy("window"))
    return (
        findings.filter(F.isnotnull("window"))
        .withColumn("later", is_duplicate)
        .filter("later")
        .drop("later")
    )


def _iter_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[Passage]:
    for batch in batches:
        for values in zip(*(batch[name] for name in Passage._fields)):
            yield Passage(*(value.as_py() for value in values))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Merge overlapping spans into `removed` and concatenate the other bytes as `kept`. Null `spans` yields nulls."""
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct({"removed": pa.list_(span_type), "kept": pa.binary()})

    def process_row(text: bytes, row_spans: pa.StructArray) -> dict:
        start, end = (
            np.sort(row_spans.field(name).to_numpy()) for name in span_type.names
        )
        has_gap = start[1:] > end[:-1]
        starts = start[np.append(True, has_gap)].tolist()
        ends = end[np.append(has_gap, True)].tolist()
        remaining = b"".join(
            text[left:right] for left, right in zip([0, *ends], [*starts, len(text)])
        )
        return {"removed": list(zip(starts, ends)), "kept": remaining}

    def process_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = [
            process_row(text.as_py(), item.values) if item.is_valid else {}
            for text, item in zip(texts, span_lists)
        ]
        return pa.array(rows, result_type)

    return F.arrow_udf(process_batch, f"struct<removed: {_SPANS_TYPE}, kept: binary>")(
        data, spans
    )
