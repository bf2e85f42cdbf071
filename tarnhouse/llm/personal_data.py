"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the original text and again after deobfuscation. Matches in the normalised text are mapped back to
their original offsets, so a redaction covers the entire obfuscated span.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tarnhouse.llm.deobfuscation import NormalisedText, Transducer, standard_transducers
from tarnhouse.llm.texts import configure_small_batches

PII_TYPES = ("email", "ip", "card", "phone")

# An identifier's PII type, start offset, end offset, and whether it was obfuscated.
Finding = tuple[str, int, int, bool]
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)

# These patterns are written to keep backtracking at most linear on any input.
_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_CARD = re.compile(
    r"(?<![0-9])(?=([0-9]{16,19}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9]))"
)
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){7,14}(?=[.)]? )")
_NON_DIGITS = re.compile(r"[^0-9]+")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `personal_data` column of PII findings, sorted by type and then start, with offsets in code points.

    Identifiers found only after deobfuscation or embedded among other numbers are flagged as `disguised` and may
    overlap a plain match. Null text has no findings. Rows are processed independently, so ids and duplicates do not
    affect the result.
    """
    return configure_small_batches(docs).withColumn(
        "personal_data", _map_findings(lambda _, findings: findings, _FINDINGS_TYPE)
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in `text` with type placeholders such as `[EMAIL]`, merging overlaps and preserving nulls."""
    return configure_small_batches(docs).withColumn(
        "text", _map_findings(_redact_text, pa.string())
    )


def find_plain_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each PII type that pass validation."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _DIGIT_RUN.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def find_obfuscated_identifiers(
    text: str, transducers: Sequence[Transducer]
) -> Iterator[tuple[str, int, int]]:
    """Yield identifiers whose normalised form differs from the original, with their spans in the original text.

    A run of 9 to 15 digits, all spelled out, is treated as a phone number even without a country code. A single
    repeated word is not treated as a number.
    """
    normalised = NormalisedText(text, transducers)
    if normalised.text == text:
        return
    candidates = [
        *find_plain_identifiers(normalised.text),
        *find_number_adjacent_identifiers(normalised.text),
    ]
    end_offsets = {end for _, _, end in candidates}
    for match in _DIGIT_RUN.finditer(normalised.text):
        if 9 <= len(_extract_digits(match[0])) <= 15 and match.end() not in end_offsets:
            if not any(
                map(str.isdigit, text[slice(*normalised.source_span(*match.span()))])
            ):
                candidates.append(("phone", *match.span()))
    for kind, start, end in candidates:
        normalised_value = normalised.text[start:end]
        span = normalised.source_span(start, end)
        raw_value = text[slice(*span)]
        is_obfuscated = (
            normalised_value != raw_value
            and not _is_plain_with_trailing_article(kind, raw_value, normalised_value)
        )
        if is_obfuscated and (
            kind in ("email", "ip") or len(set(_extract_digits(normalised_value))) > 1
        ):
            yield kind, *span


def find_number_adjacent_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield card and phone numbers that the plain patterns miss when another number is adjacent.

    Card numbers must be contiguous or in four groups of four. A phone number ends at the last space within 15 digits.
    """
    for match in _DIGIT_RUN.finditer(text):
        for card in _CARD.finditer(text, *match.span()):
            if _passes_luhn(_extract_digits(card[1])):
                yield "card", *card.span(1)
    for match in _PHONE.finditer(text):
        if len(_extract_digits(match[0])) > 15 and (
            phone := _LEADING_PHONE.match(text, *match.span())
        ):
            yield "phone", *phone.span()


def _is_plain_with_trailing_article(
    kind: str, raw_value: str, normalised_value: str
) -> bool:
    """Check whether the only spelled-out digit is a word for 1, such as "un", following an already valid number."""
    number = raw_value.rpartition(" ")[0]
    return normalised_value == f"{number} 1" and any(
        finding[:2] == (kind, 0) for finding in find_plain_identifiers(number)
    )


def _map_findings(
    transform: Callable[[str | None, list[Finding]], object], result_type: pa.DataType
) -> Column:
    """Apply `transform` to each text and its findings. A fast regex prefilter selects the texts to deobfuscate."""
    transducers = standard_transducers()
    cue_pattern = "|".join(f"(?:{transducer.cue})" for transducer in transducers)

    def process_text(text: str | None, has_cue: bool) -> object:
        findings = dict.fromkeys(
            find_obfuscated_identifiers(text, transducers) if has_cue else (), True
        )
        findings |= dict.fromkeys(find_number_adjacent_identifiers(text or ""), True)
        findings |= dict.fromkeys(find_plain_identifiers(text or ""), False)
        sorted_findings = sorted(
            findings, key=lambda finding: (PII_TYPES.index(finding[0]), finding)
        )
        return transform(
            text, [(*finding, findings[finding]) for finding in sorted_findings]
        )

    def process_batch(texts: pa.Array) -> pa.Array:
        cue_mask = pc.match_substring_regex(texts, cue_pattern).to_pylist()
        return pa.array(
            [
                process_text(text.as_py(), has_cue)
                for text, has_cue in zip(texts, cue_mask)
            ],
            result_type,
        )

    return F.arrow_udf(process_batch, from_arrow_type(result_type))(
        F.make_valid_utf8("text")
    )


def _redact_text(text: str | None, findings: list[Finding]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else text


def _extract_digits(text: str) -> str:
    return _NON_DIGITS.sub("", text)


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
