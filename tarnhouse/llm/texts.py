"""Shared helpers for document operators: tokenization, byte encoding and join keys."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.intermediates import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

_SPACE = re.compile(rb"\s")
_SLICE_BYTES = 1 << 20

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SCAN_ROWS_SETTING = "spark.sql.parquet.columnarReaderBatchSize"


def configure_small_batches(docs: DataFrame) -> DataFrame:
    """Reduce the session's Arrow and Parquet batch sizes unless they are already set, and return `docs` unchanged.

    Each task holds several off-heap copies of an Arrow batch, so Spark's 64 MB default costs hundreds of MB per core.
    By default, a scan also decodes 4,096 texts into a single on-heap array that grows by doubling.
    The settings are not restored because Spark only reads them at execution time. They do not affect results.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_SIZE_SETTING, conf.get(BATCH_SIZE_SETTING, "2m"))
    conf.set(SCAN_ROWS_SETTING, conf.get(SCAN_ROWS_SETTING, "256"))
    return docs


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a non-null join key that also distinguishes different texts with the same id or a null id."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def join_details(df: DataFrame, key: Column, details: DataFrame) -> DataFrame:
    """Left join the columns of `details` onto `df`. `details` must have at most one row per `key`.

    `details` is materialized first so that adaptive query execution can split a join skewed by a heavily duplicated row.
    """
    detail_cols = [name for name in details.columns if name != "key"]
    keyed = df.select(
        key.alias("key"), F.struct(df.drop(*detail_cols)["*"]).alias("row")
    )
    return keyed.join(materialize(details), "key", "left").select("row.*", *detail_cols)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def iter_word_chunks(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """Yield the words of `text` in size-bounded chunks, each starting with the previous chunk's last `overlap` words.

    Every n-gram of `overlap + 1` words falls in exactly one chunk. A shorter text yields one chunk with all its words.
    """
    words: list[bytes] = []
    start = 0
    while space := _SPACE.search(text, start + _SLICE_BYTES):
        words += text[start : space.start()].split()
        start = space.start()
        if len(words) > overlap + 1:
            yield words[:-1]
            words = words[-overlap - 1 :]
    yield words + text[start:].split()
