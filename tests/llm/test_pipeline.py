"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tarnhouse.intermediates import materialize
from tests.building import write_parquet_file
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_applies_its_transformation(spark):
    clean_rows = [
        (doc_id, generate_text(200, doc_id), "ab"[doc_id % 2]) for doc_id in range(20)
    ]
    # The email address is synthetic.
    pii_row = (20, generate_text(199, seed=20) + " jo[at]example.com", "a")
    docs = make_documents(
        spark,
        [
            *clean_rows,
            pii_row,
            (21, "short"),
            (22, "spam " * 99),
            (23, clean_rows[3][1] + "\n"),
        ],
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["quality_rules"] == Counter([*range(21), 23])
    assert (
        id_counts["simhash_near_dedup"]
        == id_counts["pii_redaction"]
        == Counter(range(21))
    )
    assert all(
        row.n_chars == len(row.text) and "example" not in row.text
        for row in stage_outputs["pii_redaction"]
    )
    assert Counter(row.source for row in stage_outputs["source_mixing"]) == {
        "a": 22,
        "b": 10,
    }
    assert (
        Counter(chunk.doc_id for chunk in stage_outputs["packing"] if chunk.start == 0)
        == id_counts["source_mixing"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    result = materialize(stage(spark, docs, "unused"))
    if name == "packing":
        assert result.filter("start = 0").count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        expected_counts = {
            "quality_rules": 6,
            "simhash_near_dedup": 8,
            "pii_redaction": 12,
            "source_mixing": 15,
        }
        assert result.count() == expected_counts[name]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_parquet_file(tmp_path, "documents", DOCUMENT_SCHEMA, [])
    ).isEmpty()


def test_packed_sequences_are_contiguous_and_nearly_full(spark, small_dir):
    sequence_lengths = Counter()
    for chunk in (
        corpus_pipeline.run(spark, small_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id]
            and len(chunk.ids) == 4 * chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(
        sequence_lengths.values()
    ) <= 1024 and sequence_lengths.total() > 0.9 * 1024 * len(sequence_lengths)
