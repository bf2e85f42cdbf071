"""Tests for corpus queries against brute-force references and for operators on empty and edge-case tables."""

import hashlib
from functools import partial

import numpy as np
import pytest

from tarnhouse.llm import expected_sql, queries
from tarnhouse.llm.personal_data import find_personal_data
from tarnhouse.llm.quality_rules import judge_quality
from tarnhouse.llm.secret_scan import scan_secrets
from tarnhouse.llm.suffix_dedup import remove_repeated_passages
from tarnhouse.llm.toxicity import ToxicityModel, score_toxicity
from tarnhouse.sources.datasets import read_dataset
from tests.building import write_parquet_file
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.llm import (
    test_neighbours,
    test_personal_data,
    test_secret_scan,
    test_simhash,
    test_suffix_dedup,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    make_documents,
    with_conflicting_columns,
)

EXPECTED_COLUMNS = {
    queries.embedding_neighbours: "query_id rank vec_id score",
    queries.simhash_groups: "doc_id fingerprint component_id",
    queries.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256 spans n_live n_example",
    queries.repeated_passage_removal: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.source_mix: "doc_id size source_size target taken copies",
}

OPERATORS_BY_ADDED_COLUMN = {
    "personal_data": find_personal_data,
    "kept": judge_quality,
    "secrets": partial(scan_secrets, owner="source", repository="doc_id"),
    "removed": remove_repeated_passages,
    "toxicity": partial(
        score_toxicity, model=ToxicityModel(10, np.array([3]), np.array([1.0]))
    ),
}


@pytest.fixture(scope="module")
def texts(small_dir):
    return run_sql("SELECT doc_id, coalesce(text, '') FROM documents", small_dir)[1]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    write_parquet_file(tmp_path, "documents", DOCUMENT_SCHEMA, [])
    write_parquet_file(tmp_path, "labels", "doc_id bigint, quality int, toxic int", [])
    result = query(
        spark,
        write_parquet_file(
            tmp_path, "embeddings", "vec_id bigint, embedding array<float>", []
        ),
    )
    assert result.columns == EXPECTED_COLUMNS[query].split() and result.collect() == []


@pytest.mark.parametrize("added", OPERATORS_BY_ADDED_COLUMN)
def test_operator_preserves_input_and_overwrites_only_its_output_column(spark, added):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    result = OPERATORS_BY_ADDED_COLUMN[added](
        docs.selectExpr("*", f"'mine' AS {added}")
    )
    assert result.columns.count(added) == 1 and dict(result.dtypes)[added] != "string"
    assert_same_rows([row[: len(docs.columns)] for row in collect_rows(result)], docs)


def test_neighbours_meet_recall_target(spark, medium_dir):
    ids, vectors = map(
        list, zip(*run_sql("SELECT vec_id, embedding FROM embeddings", medium_dir)[1])
    )
    results = collect_rows(queries.embedding_neighbours(spark, medium_dir))
    test_neighbours.assert_approximates_brute_force(
        results, ids, np.array(vectors), [vec_id for vec_id in ids if vec_id % 50 == 0]
    )


def test_simhash_groups(spark, small_dir, texts):
    groups = test_simhash.brute_force_groups(texts)
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group)
        for doc_id, fingerprint, group in groups
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)


def test_repeated_passages(spark, small_dir, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes),
        )
        for (doc_id, text), (_, spans, deduped_bytes) in zip(
            texts, test_suffix_dedup.brute_force_dedup(texts, 100)
        )
    ]
    assert_same_rows(queries.repeated_passage_removal(spark, small_dir), expected)


@pytest.mark.parametrize(
    "query, plain_spans, kinds",
    [
        (
            queries.personal_data_spans,
            test_personal_data.plain_spans,
            ["email", "ip", "card", "phone"],
        ),
        (
            queries.secret_spans,
            test_secret_scan.plain_spans,
            ["assign", "access", "hex"],
        ),
    ],
)
def test_span_reports_match_reference_spans(
    spark, small_dir, texts, query, plain_spans, kinds
):
    def build_expected_row(doc_id, text):
        spans = plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            sha256(serialized.encode()),
            serialized,
        )

    assert_same_rows(
        query(spark, small_dir).drop("n_live", "n_example"),
        [build_expected_row(*row) for row in texts],
    )


def test_quality_counts_match_sql_and_verdicts_match_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    assert_matches_sql(
        verdicts, expected_sql.QUALITY_COUNTS, medium_dir, ignoring=("kept",)
    )
    labelled_rows = (
        verdicts.filter("n_words >= 50")
        .join(read_dataset(spark, medium_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in labelled_rows]) > 0.95


def test_source_mix_meets_target_sizes(spark, medium_dir):
    mix = queries.source_mix(spark, medium_dir)
    assert_matches_sql(
        mix,
        expected_sql.DOCUMENT_AND_SOURCE_SIZES,
        medium_dir,
        ignoring=("target", "taken", "copies"),
    )
    sources = mix.join(read_dataset(spark, medium_dir, "documents"), "doc_id").groupBy(
        "source", "target"
    )
    for source in sources.agg({"taken": "sum", "size": "max"}).collect():
        assert abs(source["sum(taken)"] - source.target) <= source["max(size)"] / 2


def test_toxicity_is_accurate_on_held_out_documents(spark, medium_dir):
    scored = queries.toxicity_scores(spark, medium_dir).join(
        read_dataset(spark, medium_dir, "labels"), "doc_id"
    )
    outcomes = np.array(
        scored.filter("held_out").select("predicted", "toxic").collect()
    )
    assert np.mean(outcomes[:, 0] == outcomes[:, 1]) > max(
        0.9, 1 - outcomes[:, 1].mean()
    )
