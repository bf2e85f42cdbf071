"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm.deobfuscation import NormalisedText, standard_transducers
from tarnhouse.llm.personal_data import (
    find_obfuscated_identifiers,
    find_personal_data,
    find_plain_identifiers,
    redact_personal_data,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents

TRANSDUCERS = standard_transducers()

OBFUSCATED_PII = {
    "jo [at] mail [dot] invalid": "email",
    "jo(AT)mail.invalid": "email",
    "jo dot doe at example dot co dot uk": "email",
    "jo AT example.com": "email",
    "jo @ example . com": "email",
    "jo＠ехаmple．com": "email",
    "j​o@​example.com": "email",
    "192 dot 0 dot 2 dot 17": "ip",
    "192[.]0[.]2[.]17": "ip",
    "one nine two dot zero dot two dot one": "ip",
    "٤١١١ ١١١١ ١١١١ ١١١١": "card",
    "four triple one 1111 1111–1111": "card",
    "plus one 202 five five five zero one double four": "phone",
    "null drei null, fünf fünf fünf null eins vier vier": "phone",
    "+𝟏 𝟐𝟎𝟐 𝟓𝟓𝟓 𝟎𝟏𝟒𝟒": "phone",
}

NON_PII_TEXTS = [
    "Meet me at noon. One dot marks the spot, two or three do not.",
    "It is available at example.com for one plus 2 euros.",
    "un " * 12 + "et " + "zero " * 17,
    "Совершенно обычный текст, ﬁne ２０２４.",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(digits):
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


def plain_spans(text):
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn_check(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é",
                "@b.c",
                "1.",
                "0.",
                "255",
                "256",
                "0000",
                "4111",
                "1111",
                "+1 ",
            ]
        )
    )
)
def test_linear_time_detectors_match_reference_regexes(parts):
    assert list(find_plain_identifiers("".join(parts))) == plain_spans("".join(parts))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["X", " ", "​", "ﬁ", "е", "two ", "double ", "plus ", "[at]", " (dot) "]
        )
    )
)
def test_unchanged_characters_map_to_source_offsets(parts):
    source = "".join(parts)
    normalised = NormalisedText(source, TRANSDUCERS)
    source_spans = [
        normalised.source_span(*match.span())
        for match in re.finditer("X", normalised.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("X", source)]


def test_detects_obfuscated_pii_with_exact_source_spans(spark):
    rows = [(0, f"😀 ﬁrst: {identifier}; then") for identifier in OBFUSCATED_PII] + [
        (1, text) for text in NON_PII_TEXTS
    ]
    result = find_personal_data(make_documents(spark, rows)).select("personal_data")
    expected = [
        ([(kind, 8, 8 + len(identifier), True)],)
        for identifier, kind in OBFUSCATED_PII.items()
    ]
    assert_same_rows(result, expected + [([],)] * len(NON_PII_TEXTS))


def test_overlapping_plain_and_obfuscated_spans_are_both_reported_and_redacted_once(
    spark,
):
    docs = make_documents(
        spark,
        [(1, "jоhn@example.com or 192.0.2.1, +1 202 555 0144."), (2, None), (3, "")],
    )
    spans = [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
        ("ip", 20, 29, False),
        ("phone", 31, 46, False),
    ]
    assert_same_rows(
        find_personal_data(docs).select("doc_id", "personal_data"),
        [(1, spans), (2, []), (3, [])],
    )
    assert_same_rows(
        redact_personal_data(docs).select("text"),
        [("[EMAIL] or [IP], [PHONE].",), (None,), ("",)],
    )


def test_redacts_card_adjacent_to_another_number(spark):
    docs = make_documents(
        spark, [(1, "order 20240131 4111111111111111 4111111111111112")]
    )
    assert_same_rows(
        redact_personal_data(docs).select("text"),
        [("order 20240131 [CARD] 4111111111111112",)],
    )


def test_redacts_identifiers_next_to_numbers_and_preserves_adjacent_words(spark):
    redactions = {
        "+1 (202) 555-0144 192.0.2.17 then": "[PHONE] [IP] then",
        "+1 202 555 0144. 20240131": "[PHONE]. 20240131",
        "plus one 202 555 0144 4111111111111111": "[PHONE] [CARD]",
        "5000 4111 1111 1111 1111 12/30": "5000 [CARD] 12/30",
        "+1 (202) 555-0144 un jour": "[PHONE] un jour",
        "+1 202 555 0144. One more": "[PHONE]. One more",
        "1990 1991 1992 1993 1994 1995 1996 1997": "1990 1991 1992 1993 1994 1995 1996 1997",
    }
    redacted = redact_personal_data(
        make_documents(spark, enumerate(redactions))
    ).select("doc_id", "text")
    assert_same_rows(redacted, list(enumerate(redactions.values())))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "+1 ", "a@", "@a.b ", " at a", " dot a", "one "]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    text = unit * 50_000
    start_time = time.process_time()
    spans = [
        *find_plain_identifiers(text),
        *find_obfuscated_identifiers(text, TRANSDUCERS),
    ]
    assert not spans and time.process_time() - start_time < 10
