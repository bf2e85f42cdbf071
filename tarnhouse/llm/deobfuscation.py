"""Transducers that deobfuscate identifiers and track the source offsets of each output character."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Cyrillic and Greek homoglyphs mapped to their Latin equivalents.
_CONFUSABLES = {
    "аеорсухіјѕһ": "aeopcyxijsh",
    "АВЕКМНОРСТХІЈЅ": "ABEKMHOPCTXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "。｡": "..",
}

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    word: str(digit)
    for words in _DIGIT_WORDS
    for digit, word in enumerate(words.split())
}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

_DOMAIN_LABEL = "[a-z0-9-]{1,63}+"
_COMMON_TLD = r"(?:com|org|net|edu|gov|info|biz|io|co|me|us|uk|ca|de|fr|es)\b"


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites matches of `pattern`. `cue` is an RE2 prefilter: text without a match is guaranteed to be unchanged."""

    cue: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


class NormalisedText:
    """The `text` produced by a chain of transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer]):
        self.text, self._steps = source, []
        for transducer in transducers:
            self.text, edits = transducer.apply(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text to the corresponding source span."""
        for edits in reversed(self._steps):
            start = _source_span(start, edits)[0]
            end = _source_span(end - 1, edits)[1]
        return start, end


def standard_transducers() -> list[Transducer]:
    """Return the character, word and separator transducers, in that order, to handle layered obfuscation."""
    return [
        *_homoglyph_transducers(),
        *_spelled_digit_transducers(),
        *_separator_transducers(),
    ]


def _source_span(offset: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the input span of the output character at `offset`."""
    n_prior_edits = bisect_right(edits, offset, key=lambda edit: edit.start)
    edit = edits[n_prior_edits - 1] if n_prior_edits else Edit(0, 0, 0, 0)
    if offset < edit.end:
        return edit.source_start, edit.source_end
    source_offset = offset - edit.end + edit.source_end
    return source_offset, source_offset + 1


def _homoglyph_transducers() -> list[Transducer]:
    """Build homoglyph transducers. 1:1 substitutions run in bulk; invisible characters and ligatures shift offsets."""
    char_map = {
        code: normalised
        for code in range(0x80, 0x20000)
        if (normalised := _normalise_character(chr(code))).isascii()
    }
    for homoglyphs, latin in _CONFUSABLES.items():
        char_map |= zip(map(ord, homoglyphs), latin)
    single_char_map = {
        code: normalised
        for code, normalised in char_map.items()
        if len(normalised) == 1
    }
    length_changing_class = _character_class(char_map.keys() - single_char_map.keys())
    non_latin_pattern = re.compile(r"[^\x00-\x7fÀ-ž]+")
    return [
        Transducer(
            _character_class(single_char_map),
            non_latin_pattern,
            lambda match: match[0].translate(single_char_map),
        ),
        Transducer(
            length_changing_class,
            re.compile(rf"[^\x00-\x7f](?<={length_changing_class})"),
            lambda match: char_map[ord(match[0])],
        ),
    ]


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    return {"Cf": "", "Zs": " ", "Pd": "-"}.get(
        category, unicodedata.normalize("NFKC", character)
    )


def _character_class(code_points) -> str:
    return "[" + "".join(map(chr, sorted(code_points))) + "]"


def _spelled_digit_transducers() -> list[Transducer]:
    """Build transducers that convert spelled-out digits, e.g. "plus four nine, double five" to "+4955"."""
    digit_words = "|".join(_DIGITS)
    repeat_words = "|".join(_REPEAT_COUNTS)
    digit_pattern = rf"(?i)\b(?:({repeat_words}) )?({digit_words})\b(?:(?:,? |-)(?=(?:{repeat_words}|{digit_words})\b))?"

    def convert_to_digits(match: re.Match) -> str:
        return _DIGITS.get(match[2].lower(), match[0]) * _REPEAT_COUNTS.get(
            (match[1] or "").lower(), 1
        )

    return [
        Transducer(
            rf"(?i)\b(?:{digit_words})\b", re.compile(digit_pattern), convert_to_digits
        ),
        Transducer(
            r"(?i)plus \(?[0-9]", re.compile(r"(?i)\bplus (?=\(?[0-9])"), lambda _: "+"
        ),
    ]


def _separator_transducers() -> list[Transducer]:
    """Build "at" and "dot" transducers. Bracketed forms always match; bare words only before a likely host or address."""

    def build_delimited_pattern(word: str, symbol: str) -> str:
        return rf" ?[\[({{<] ?(?:{word}|{symbol}) ?[\])}}>] ?|_{word}_"

    delimited_at = build_delimited_pattern("at", "@")
    delimited_dot = build_delimited_pattern("dot", r"\.")
    bare_dot = r" (?:dot|\.) "
    obfuscated_dot = f"(?:{delimited_dot}|{bare_dot})"
    host_suffix = rf"(?:{_DOMAIN_LABEL}(?:{obfuscated_dot}|\.)){{0,4}}{_COMMON_TLD}"
    at_pattern = rf"(?i){delimited_at}| (?:(?-i:AT)|@) (?={_DOMAIN_LABEL}\.{host_suffix})| (?:at|@) (?={_DOMAIN_LABEL}{obfuscated_dot}{host_suffix})"
    dot_pattern = rf"(?i){delimited_dot}|{bare_dot}(?=[0-9]|{host_suffix}|(?:{_DOMAIN_LABEL}{obfuscated_dot}){{0,3}}{_DOMAIN_LABEL}@)"
    return [
        Transducer(
            f"(?i:{delimited_at})| AT | @ ", re.compile(at_pattern), lambda _: "@"
        ),
        Transducer(f"(?i){obfuscated_dot}", re.compile(dot_pattern), lambda _: "."),
    ]
