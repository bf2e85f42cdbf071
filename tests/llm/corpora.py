"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "key row doc size start end count length rank shard fingerprint verdict copies window a.b".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa té vo zu wä pe di".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of documents from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [
        (doc_id, text, "en", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long text, Unicode, boundary IDs and duplicates."""
    duplicate_row = (900, generate_text(80, seed=900), "web")
    return [
        (901, None, "web"),
        (902, "", None),
        (903, " \t\r\n\x0b\x0c", "web"),
        (904, "one", "Web"),
        (905, "a\x00b   😀😀 Ünï cödé", "é"),
        (None, generate_text(70, seed=906), None),
        (None, None, None),
        (-(2**63), generate_text(60, seed=907), ""),
        (2**63 - 2, generate_text(60, seed=908), "web"),
        (909, generate_text(30_000, seed=909), "books"),
        duplicate_row,
        duplicate_row,
    ]
