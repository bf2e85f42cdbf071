"""Tests for the toxicity classifier: feature hashing, sparsity and training. All toxic phrases are synthetic."""

import random

import numpy as np
import pytest

from tarnhouse.llm.ftrl import hashed_features
from tarnhouse.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tests.building import make_df
from tests.llm.corpora import make_edge_case_rows, make_documents, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a labelled corpus where both classes contain both words, so only the skip-gram "you _ turnip" separates them."""
    rng = random.Random(0)
    labels = [(doc_id, int(rng.random() < 0.3)) for doc_id in range(800)]
    phrases = [
        f"you {generate_text(1, -doc_id)} turnip" if toxic else "turnip you"
        for doc_id, toxic in labels
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(20, doc_id)} {phrases[doc_id]} {generate_text(20, doc_id + 800)}",
        )
        for doc_id, _ in labels
    ]
    return make_documents(spark, rows + make_edge_case_rows()), labels


def test_features_ignore_case_and_punctuation_and_deduplicate_ngrams():
    assert np.array_equal(
        *(
            hashed_features(text.encode(), 20)
            for text in ("Öl, “two”—three!", "öl two three")
        )
    )
    assert [
        len(hashed_features(text, 20).slots)
        for text in (b"", b"a", b"a b c d", b"a a a a a a")
    ] == [0, 1, 12, 5]


def test_stems_are_truncated_by_character_and_weighted_by_frequency():
    first_slots, second_slots = (
        hashed_features(word.encode(), 20).slots for word in ("репками", "репкой")
    )
    assert (
        len(first_slots),
        len(second_slots),
        len(np.intersect1d(first_slots, second_slots)),
    ) == (5, 4, 1)
    feature_values = [
        hashed_features(b"xy " * filler_count + b"leek " * term_count, 20).values
        for filler_count, term_count in [(99, 1), (96, 4)]
    ]
    assert [values[-1] for values in feature_values] == [0.5, 1.0]
    assert hashed_features(b"xy " * 999_899 + b"leek", 20).values[-1] == np.float32(
        1e-4
    )


def test_generalizes_to_unseen_forms_of_toxic_word(spark):
    def make_text(doc_id):
        insults = (
            " ".join(f"turnip{doc_id}{suffix}" for suffix in "abc")
            if doc_id % 4 == 0
            else ""
        )
        return f"{generate_text(60, doc_id)} {insults}"

    docs = make_documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    model = train_toxicity_model(docs, make_df(spark, LABEL_SCHEMA, labels[:200]))
    scores = dict(score_toxicity(docs, model).select("doc_id", "toxicity").collect())
    assert all((scores[doc_id] >= 0.5) == toxic for doc_id, toxic in labels[200:])


def test_sparse_model_learns_skip_gram_and_detects_it_at_end_of_long_text(
    spark, corpus
):
    docs, labels = corpus
    edge_case_labels = [(None, 1), (901, 0), (902, None), (903, 7), labels[0]]
    model = train_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, labels[:600] + edge_case_labels)
    )
    long_doc = make_documents(spark, [(1000, "xy " * 500_000 + "you old turnip")])
    scores = dict(
        score_toxicity(docs.union(long_doc), model)
        .select("doc_id", "toxicity")
        .collect()
    )
    assert all(
        (scores[doc_id] >= 0.5) == toxic for doc_id, toxic in [*labels[600:], (1000, 1)]
    )
    assert all(0 <= score <= 1 for score in scores.values()) and len(model.slots) < 100


def test_model_is_independent_of_partitioning(spark, corpus):
    docs = corpus[0]
    labels = make_df(spark, LABEL_SCHEMA, corpus[1])
    first_model, second_model = (
        train_toxicity_model(
            docs.repartition(n), labels.repartition(n), TrainingConfig(300)
        )
        for n in (1, 5)
    )
    assert np.array_equal(first_model.slots, second_model.slots) and np.array_equal(
        first_model.weights, second_model.weights
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents(spark, [(1, "some text"), (2, None)])
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, make_df(spark, LABEL_SCHEMA, []))
    )
    assert [row.toxicity for row in scored_df.collect()] == [0.5, 0.5]


def test_training_examples_are_deduplicated_by_doc_id(spark):
    labels = make_df(spark, LABEL_SCHEMA, [(1, 1)])
    corpora = [
        [(1, "you turnip" + "!" * i) for i in range(row_count)]
        for row_count in (1, 300)
    ]
    single_row_model, multi_row_model = (
        train_toxicity_model(make_documents(spark, rows), labels) for rows in corpora
    )
    assert len(single_row_model.slots) > 1 and np.array_equal(
        single_row_model.weights, multi_row_model.weights
    )
