"""Tests for quality metrics against a Python reference, rule verdicts, and cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tarnhouse.llm.quality_rules import (
    TOO_SHORT,
    WEB_TEXT_RULES,
    Rule,
    build_rule_cascade,
    drop_low_quality,
    judge_quality,
    profile_rules,
)
from tests.building import get_final_plan
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_documents, generate_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

CLEAN_TEXT = f"Sign up\n{generate_text(120, seed=1)}\nSign up"

# Synthetic low-quality texts, keyed by the rule each one is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, seed=2),
    "repeated_phrases": "buy it now " * 30 + generate_text(60, seed=3),
    "repeated_lines": "\n".join(
        f"{generate_text(20, seed)}\nMenu\nHome" for seed in range(6)
    ),
    "odd_word_length": " ".join(word * 7 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "### "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT + " " + " ".join(map(str, range(100, 140))),
}


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "b ",
        "1 ",
        "a\x01 ",
        "a",
        "\n",
        "\r\n",
        " \n",
        "😀 ",
        "<|",
        "\x0b",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 40))))
        for doc_id in range(400)
    ] + make_edge_case_rows()
    result = judge_quality(make_documents(spark, rows), report=COUNT_COLUMNS)
    assert_same_rows(
        result.select("doc_id", *COUNT_COLUMNS),
        [(row[0], *compute_reference_counts(row[1] or "")) for row in rows],
    )
    assert not re.search("Python|Pandas|ArrowEval|Exchange", get_final_plan(result))


def test_each_rule_rejects_only_its_target_text(spark):
    docs = make_documents(
        spark,
        [
            (0, text, name)
            for name, text in {**LOW_QUALITY_TEXTS, "clean": CLEAN_TEXT}.items()
        ],
    )
    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(~build_rule_cascade([rule])["kept"], rule.name)
                for rule in WEB_TEXT_RULES
            )
        )
    )
    assert_same_rows(
        docs.select("source", failed_rules),
        [("clean", []), *((name, [name]) for name in LOW_QUALITY_TEXTS)],
    )
    assert_same_rows(drop_low_quality(docs).select("source"), [("clean",)])


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda metric: F.raise_error(metric("n_words").cast("string")).isNull()
    )
    docs = make_documents(spark, [(1, "short"), (2, None)]).repartition(2)
    assert_same_rows(
        docs.select(build_rule_cascade([TOO_SHORT, raising_rule])["kept"]),
        [(False,), (False,)],
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    noop_rule = Rule("never", lambda metric: metric("n_words") < 0)
    costly_rule = Rule(
        "costly", lambda metric: metric("n_repeat_words") + metric("n_words") < 1000
    )
    cheap_rule = Rule("cheap", lambda metric: metric("n_words") < 1000)
    docs = make_documents(
        spark,
        [
            (doc_id, generate_text(600 + doc_id % 2 * 2000, doc_id))
            for doc_id in range(200)
        ],
    )
    profiles = profile_rules(docs, [noop_rule, costly_rule, cheap_rule])
    assert [(profile.rule, profile.rejection_rate) for profile in profiles] == [
        (cheap_rule, 0.5),
        (costly_rule, 0.5),
        (noop_rule, 0),
    ]
