"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm.suffix_buckets import (
    Bucket,
    Passage,
    iter_suffix_batches,
    range_keys,
)
from tarnhouse.llm.suffix_dedup import remove_repeated_passages
from tarnhouse.llm.suffix_sorting import multikey_quicksort
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents, generate_text


def brute_force_dedup(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id, text] = (
            doc_id,
            spans,
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return [results[row[:2]] for row in rows]


def assert_matches_brute_force(spark, rows, min_length=100, **options):
    result = remove_repeated_passages(
        make_documents(spark, rows).repartition(3), min_length, **options
    )
    assert_same_rows(
        result.select("doc_id", "removed", "kept"), brute_force_dedup(rows, min_length)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0" * 8, b"\0" * 7 + b"a", b"\xff" + b"\0" * 7]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_multikey_quicksort_matches_builtin_sort(keys):
    strings = [b"".join(row) for row in keys]
    order = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24)
    )
    assert [strings[i] for i in order] == sorted(strings) and sorted(order) == list(
        range(len(strings))
    )


def test_removes_duplicate_at_min_length_but_not_one_byte_shorter(spark):
    passage = generate_text(60, seed=1).encode("ascii", "ignore").decode()
    rows = [(3, f"<{passage[:100]}>"), (1, passage), (2, f"[{passage[100:199]}]")]
    result = remove_repeated_passages(make_documents(spark, rows)).select(
        "doc_id", "removed", "kept"
    )
    assert_same_rows(
        result,
        [
            (1, [], passage.encode()),
            (2, [], rows[2][1].encode()),
            (3, [(1, 101)], b"<>"),
        ],
    )


def test_handles_duplicates_edits_periodic_text_and_edge_case_rows(spark):
    original = generate_text(400, seed=2)
    rows = [
        (5, original),
        (4, original.replace(" ka ", " KA ")),
        (6, original[:700] + generate_text(30, seed=3) + original[300:900]),
        (7, "a" * 70_000),
        (8, "é" * 300 + "b" + "ab " * 200 + "\0" * 250),
        (9, generate_text(30_000, seed=909)[31_000:99_000]),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, bucket_suffixes=500)


@pytest.mark.parametrize("length", [17, 24, 100])
def test_finds_duplicates_across_multiple_bucket_boundaries(spark, length):
    rng = random.Random(length)
    parts = ["".join(rng.choices("ab\0", k=rng.randint(1, length))) for _ in range(6)]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 9))))
        for doc_id in rng.sample(range(999), 150)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_suffixes=3000 // length)


def test_duplicate_suffixes_are_bucketed_evenly_and_emit_few_boundary_windows():
    text = generate_text(60, seed=4).encode()[:100]
    suffixes = np.concatenate(
        list(
            iter_suffix_batches((Passage(doc, 0, 0, text) for doc in range(3000)), 100)
        )
    )
    splitters = np.sort(range_keys(suffixes))[300::300].copy()
    buckets = np.searchsorted(splitters, range_keys(suffixes))
    assert np.bincount(buckets).max() <= 301
    assert (
        sum(
            len(batch)
            for batch, _, _ in Bucket(suffixes[buckets == 4], 100).boundary_windows(
                splitters[3:5]
            )
        )
        == 1
    )


def test_rejects_length_too_short_for_anchor(spark):
    with pytest.raises(ValueError, match="bytes long"):
        remove_repeated_passages(make_documents(spark, []), length=16)
