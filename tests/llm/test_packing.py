"""Tests for tokenization against the reference tokenizer and for lossless sequence packing."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarnhouse.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    shortest_pack_first,
    tokenizer_file,
)
from tarnhouse.llm.tokenizing import Encoder
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents, generate_text

FRAGMENTS = [*" \n\t.,!'sa1é×€ɏ  　\x85\x1c\0😀", "  ", "the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    definition = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return Encoder(definition), Tokenizer.from_str(definition)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_added_token_containing_space_is_not_split():
    definition = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    definition["added_tokens"].append(
        {**definition["added_tokens"][0], "id": 50257, "content": "New York"}
    )
    assert Encoder(json.dumps(definition)).encode([b"New York"])[0].tolist() == [50257]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_patterns_match_sequential_greedy_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 20:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = shortest_pack_first(histogram, 20)
    packs = [pattern.lengths for pattern in patterns for _ in range(pattern.packs)]
    assert sorted(map(sum, packs)) == sorted(pack_lengths) and len(patterns) <= 3 * len(
        histogram
    )
    assert Counter(length for pack in packs for length in pack) == histogram


def test_packing_plan_scales_to_large_chunk_counts():
    assert (
        sum(
            pattern.packs
            for pattern in shortest_pack_first({1000: 10**12, 8: 3 * 10**12}, 1024)
        )
        == 10**12
    )


def test_tokens_round_trip_through_packed_sequences(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    capacity = 64
    rows = [
        *((doc_id, generate_text(doc_id % 40, doc_id)) for doc_id in range(200)),
        *make_edge_case_rows(),
    ]
    packed = pack_chunks(
        tokenize_and_chunk(make_documents(spark, rows), path, capacity, end_id=0),
        capacity,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, capacity, pad_id=70_000).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    unpacked_tokens = Counter()
    for chunk in packed.collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset : chunk.offset + chunk.length
        ]
        unpacked_tokens.update(
            (chunk.doc_id, *token) for token in enumerate(ids.tolist(), chunk.start)
        )
    tokenizer = Tokenizer.from_file(path)
    ids = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text, *_ in rows
    ]
    assert unpacked_tokens == Counter(
        (doc_id, *token) for doc_id, tokens in ids for token in enumerate(tokens)
    )
    padding = sum(
        (np.frombuffer(row.ids, "<u4") == 70_000).sum() for row in sequences.values()
    )
    assert (
        padding
        == capacity * len(sequences) - unpacked_tokens.total()
        < 0.01 * unpacked_tokens.total()
    )


def test_packing_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, 3 if doc_id % 2 else doc_id % 9 + 1) for doc_id in range(500)]
    chunks = make_df(spark, "doc_id bigint, start bigint, length bigint", rows)
    assert_same_rows(
        pack_chunks(chunks.repartition(5), 10), pack_chunks(chunks.coalesce(1), 10)
    )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        shortest_pack_first({11: 1}, 10)


def test_chunks_with_null_ids_get_unique_positions_without_partition_skew(
    spark, without_adaptive_help
):
    chunks = spark.range(0, 8000, 1, 40).selectExpr(
        "bigint(NULL) AS doc_id", "0L AS start", "4L AS length"
    )
    positions = (
        pack_chunks(chunks, 8)
        .selectExpr("sequence_id", "offset", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:2] for row in positions) == [
        (i // 2, i % 2 * 4) for i in range(8000)
    ]
    assert np.bincount([row[2] for row in positions]).max() <= 2400
