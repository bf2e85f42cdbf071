"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tarnhouse.intermediates import materialize
from tarnhouse.llm.components import find_connected_components
from tarnhouse.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tarnhouse.operators import joins
from tests.building import get_final_plan, make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_edge_case_rows, make_documents, generate_text


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
        )
    )


def brute_force_groups(rows):
    fingerprints = [compute_reference_fingerprint(text) for _, text, *_ in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 2:
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    return [
        (row[0], fingerprint, min(ids_by_group[group], default=None))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]


@pytest.fixture(scope="module")
def corpus():
    original = generate_text(1500, seed=1)
    edited = [
        (doc_id, f"{original} {generate_text(doc_id, doc_id)}")
        for doc_id in range(10, 40)
    ]
    unrelated = [(doc_id, generate_text(100, doc_id)) for doc_id in range(40, 70)]
    return [
        (7, original),
        (3, original.replace(" ", "\n ").replace("k", "K")),
        *edited,
        *unrelated,
        *make_edge_case_rows(),
    ]


def test_groups_match_brute_force(spark, corpus):
    expected = brute_force_groups(corpus)
    assert len({fingerprint for _, fingerprint, group in expected if group == 3}) > 3
    assert_same_rows(near_duplicate_groups(make_documents(spark, corpus)), expected)


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    expected = [
        (group,) for group in {group for _, _, group in brute_force_groups(corpus)}
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents(spark, corpus)).select("doc_id"), expected
    )


@pytest.mark.parametrize(
    "max_distance, crowd", [(0, 512), (1, 512), (2, 512), (3, 512), (2, 3), (3, 12)]
)
def test_finds_all_near_duplicate_pairs_regardless_of_segment_skew(
    spark, max_distance, crowd
):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    bit_flips = [
        rng.sample([0, 1, 9, 17, 30, 31, 32, 33, 40, 62, 63], rng.randint(0, 3))
        for _ in range(400)
    ]
    fingerprints = {
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    result = find_near_duplicate_pairs(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), max_distance, crowd
    )
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert set(map(frozenset, collect_rows(result))) == expected


def test_components_span_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 1000) for node in (*range(1001, 3000), 5000)]
    assert_same_rows(
        find_connected_components(make_df(spark, "left bigint, right bigint", edges)),
        expected,
    )


def test_document_text_is_shuffled_once(spark, corpus, without_adaptive_help):
    plan = get_final_plan(drop_near_duplicates(make_documents(spark, corpus[:3])))
    assert len(re.findall(r"\bExchange ", plan)) == 2 and "partial_first" in plan


@pytest.mark.parametrize("crowd", [512, 2])
def test_signature_join_uses_sort_merge_even_for_broadcastable_input(spark, crowd):
    distant_fingerprint = 0x0F0F_0F0F_0F0F_0F0F
    fingerprints = materialize(
        make_df(
            spark,
            "fingerprint bigint",
            zip([0, 3, 15, distant_fingerprint, distant_fingerprint ^ 1]),
        )
    )
    pairs = find_near_duplicate_pairs(fingerprints, 2, crowd)
    assert re.findall(r"(\w+Join) \[signature", get_final_plan(pairs)) == [
        "SortMergeJoin"
    ]
    assert {tuple(sorted(pair)) for pair in collect_rows(pairs)} == {
        (0, 3),
        (3, 15),
        (distant_fingerprint ^ 1, distant_fingerprint),
    }


def test_groups_above_row_limit_are_not_broadcast_regardless_of_file_size(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", 10, raising=False)
    groups = near_duplicate_groups(make_documents(spark, corpus))
    assert "Broadcast" not in get_final_plan(groups)
    assert_same_rows(groups, brute_force_groups(corpus))
