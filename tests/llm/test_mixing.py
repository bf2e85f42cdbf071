"""Tests for data mixing: per-source targets, sampling within a source and the mixed corpus."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarnhouse.llm.mixing import (
    MixConfig,
    apply_plan,
    assign_sampling_keys,
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents, generate_text

RECIPE = MixConfig(round_robin_weights(3, 1, 2), volume=1.5, max_epochs=2)


def test_redistributes_excess_budget_until_no_source_exceeds_epoch_cap(spark):
    source_sizes = {"B": 10, "a": 500, "b": 190, "é": 0, None: 300}
    docs_df = make_documents(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(source_sizes.items())
        ],
    )
    plan_df = plan_mix(assign_sampling_keys(docs_df), RECIPE).select(
        "source.name", "source_size", "target", "epochs"
    )
    expected = [
        ("B", 10, 20.0, 2),
        ("a", 500, 550.0, 1),
        ("b", 190, 380.0, 2),
        ("é", 0, 0.0, 0),
        (None, 300, 550.0, 1),
    ]
    assert_same_rows(plan_df, expected)


def test_samples_full_epochs_then_fills_budget_in_key_order(spark):
    rows = [
        (doc_id, generate_text(doc_id % 23, doc_id), "aabcdd"[doc_id % 6])
        for doc_id in range(1000, 9000)
    ]
    keyed_df = assign_sampling_keys(
        make_documents(spark, [*rows, *make_edge_case_rows()[:-1]])
    )
    result_rows = sorted(
        apply_plan(keyed_df, plan_mix(keyed_df, RECIPE)).drop("doc").collect(),
        key=lambda row: row.key,
    )
    cumulative_sizes = Counter()
    sampled_sizes = Counter()
    for row in result_rows:
        within_budget = (
            row.epochs * row.source_size + cumulative_sizes[row.source] + row.size / 2
            <= row.target
        )
        assert row.copies == (row.epochs + within_budget if row.size else 0) <= 2
        cumulative_sizes[row.source] += row.size
        sampled_sizes[row.source.name] += row.size * row.copies
    targets = {row.source.name: row.target for row in result_rows}
    assert sum(targets.values()) == pytest.approx(1.5 * cumulative_sizes.total())
    assert all(abs(sampled_sizes[source] - targets[source]) <= 11 for source in "abcd")


def test_weights_sampling_by_quality_and_excludes_unlisted_sources(spark):
    docs_df = make_documents(
        spark,
        [(doc_id, "w", "web" if doc_id < 9000 else "spam") for doc_id in range(10_000)],
    )
    quality = F.when(F.col("doc_id") % 3 == 0, 4.0).when(F.col("doc_id") % 3 == 1, 1.0)
    mixed_rows = mix_sources(
        docs_df, MixConfig(weights_by_name({"web": 1}), volume=0.06), quality=quality
    ).collect()
    sample_counts = Counter(row.doc_id % 3 for row in mixed_rows)
    assert len(mixed_rows) == 600 and {row.source for row in mixed_rows} == {"web"}
    assert 3 < sample_counts[0] / sample_counts[1] < 5 and sample_counts[2] == 0


def test_mix_is_deterministic_regardless_of_partitioning(spark):
    docs_df = make_documents(
        spark,
        [(doc_id, generate_text(9, doc_id), "ab"[doc_id % 2]) for doc_id in range(300)]
        + make_edge_case_rows(),
    )
    assert_same_rows(
        mix_sources(docs_df.repartition(7), RECIPE),
        mix_sources(docs_df.coalesce(1), RECIPE),
    )


def test_repeats_every_document_max_epochs_times_when_volume_exceeds_all_caps(spark):
    docs_df = make_documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    mixed_df = mix_sources(
        docs_df, MixConfig(round_robin_weights(1, 5), volume=9, max_epochs=2)
    )
    assert_same_rows(mixed_df, docs_df.union(docs_df))
