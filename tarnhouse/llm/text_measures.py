"""Text and word metrics used by quality rules, implemented with built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.llm.texts import SYMBOL, WORD, let

REPEAT_WINDOW = 3


def _non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words in duplicate n-grams. Sorting n-grams with their positions appended makes duplicates adjacent."""

    def build_ngram(_: Column, pos: Column) -> Column:
        return F.concat_ws(
            " ",
            *(words[pos + offset] for offset in range(REPEAT_WINDOW)),
            pos.cast("string"),
        )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            prefix = F.concat(F.substring_index(ngram, " ", REPEAT_WINDOW), F.lit(" "))
            return F.startswith(F.get(sorted_ngrams, i - 1), prefix) | F.startswith(
                F.get(sorted_ngrams, i + 1), prefix
            )

        return F.filter(sorted_ngrams, has_duplicate)

    def count_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngrams = F.transform(F.slice(words, REPEAT_WINDOW, F.size(words)), build_ngram)
    duplicates = let(F.sort_array(ngrams), find_duplicates)
    return let(
        F.sort_array(
            F.transform(duplicates, lambda x: F.substring_index(x, " ", -1).cast("int"))
        ),
        count_words,
    )


# Each metric takes the text column and its array of words.
TEXT_METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: F.size(words),
    "word_chars": lambda _, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, _: F.regexp_count(text, F.lit(SYMBOL)),
    "n_lines": lambda text, _: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, _: _count_duplicate_lines(text),
    "n_repeat_words": lambda _, words: _words_in_repeated_windows(words),
    "n_capital_runs": lambda text, _: F.regexp_count(text, F.lit(r"\p{Lu}\p{Lu}+")),
    "n_letterless_words": lambda text, _: F.regexp_count(
        F.concat(F.lit(" "), text), F.lit(r"\s[^\s\p{L}]++(?!\S)")
    ),
}
