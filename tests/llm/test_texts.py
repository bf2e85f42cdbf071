"""Tests for size-limited word chunking and text batch size limits."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.llm import texts


@settings(deadline=None, database=None)
@given(st.text("ab \n", max_size=60), st.integers(0, 3), st.integers(1, 9))
def test_each_ngram_appears_in_exactly_one_chunk(text, overlap, chunk_bytes):
    def get_ngrams(words):
        return list(zip(*(words[offset:] for offset in range(overlap + 1))))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "_SLICE_BYTES", chunk_bytes)
        chunks = list(texts.iter_word_chunks(text.encode(), overlap))
    assert [ngram for words in chunks for ngram in get_ngrams(words)] == get_ngrams(
        text.encode().split()
    )
    assert all(map(get_ngrams, chunks)) or chunks == [text.encode().split()]


@pytest.mark.parametrize("own_limit, least, most", [(None, 10, 25), ("8m", 70, 90)])
def test_arrow_udf_receives_small_batches_unless_session_overrides_limit(
    spark, own_limit, least, most
):
    session = spark.newSession()
    if own_limit:
        session.conf.set(texts.BATCH_SIZE_SETTING, own_limit)
    docs = session.range(0, 200, 1, 1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    batch_size_udf = F.arrow_udf(
        lambda batch: pa.array([len(batch)] * len(batch)), "bigint"
    )
    assert (
        least
        < texts.configure_small_batches(docs)
        .select(F.max(batch_size_udf("text")))
        .first()[0]
        < most
    )


@pytest.mark.parametrize("own_limit, unpacked", [(None, 256), ("1000", 1000)])
def test_parquet_scan_reads_small_batches_unless_session_overrides_limit(
    spark, tmp_path, own_limit, unpacked
):
    session = spark.newSession()
    path = str(tmp_path / "docs")
    if own_limit:
        session.conf.set("spark.sql.parquet.columnarReaderBatchSize", own_limit)
    session.range(0, 5000, 1, 1).selectExpr("string(id) AS text").write.parquet(path)
    first_row_df = texts.configure_small_batches(session.read.parquet(path)).limit(1)
    assert first_row_df.collect() == [("0",)]
    scan = first_row_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == unpacked
