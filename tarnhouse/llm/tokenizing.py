"""Batch text tokenization using a tokenizer in the `tokenizers` library format."""

from __future__ import annotations

import re
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_ARRAY = 2048

# Leading bytes of non-whitespace characters. C2 and E1 to E3 are excluded because they can also start Unicode spaces.
_BEGINS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_PUNCTUATION = b".,;:!?\n"
_IS_PUNCTUATION = bytes(byte in _PUNCTUATION for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_REMAPPED_BYTES = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_ALPHABET = [_REMAPPED_BYTES.get(byte, byte) for byte in range(256)]


class Encoder:
    """Tokenizer wrapper that caches token IDs per distinct word without changing the output.

    A byte-level tokenizer never merges tokens across a word's leading space, or a letter with trailing punctuation,
    so texts can be split at those boundaries and looked up by word. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._by_word = self._tokenizer.model, _preserves_word_boundaries(
            self._tokenizer
        )
        self._forget()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text, without adding special tokens."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = self._cuts(data, text_offsets)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        encoded = words.dictionary_encode()
        token_ids = self._look_up(encoded.dictionary).take(encoded.indices)
        end_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets[1:])
        ]
        return np.split(token_ids.values.to_numpy(), end_offsets)[:-1]

    def _cuts(self, text: bytes, text_offsets: np.ndarray) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[
                spaces[_BEGINS_WORD[data[1:][spaces]] & ~is_boundary[1:][spaces]]
            ] = True
            before_punctuation = np.flatnonzero(
                np.frombuffer(text.translate(_IS_PUNCTUATION), bool)[1:]
            )
            is_boundary[
                before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
            ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._ask, batched(new_words.to_pylist(), _WORDS_PER_ARRAY)),
            ]
        )
        return self._ids.take(cache_indices)

    def _ask(self, words: tuple[bytes, ...]) -> pa.Array:
        return pa.array(list(map(self._ids_of, words)), _ID_LIST_TYPE)

    def _ids_of(self, word: bytes) -> list[int]:
        """Tokenize one word. Letter-only words need no pre-tokenization, so they go directly to the model."""
        text = word.decode(errors="replace")
        if self._by_word and _LATIN_WORD.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_ALPHABET)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], _ID_LIST_TYPE
        )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word or token.content.isalpha()
            for token in added_tokens
        )
        and all(
            set(token.content.encode()).isdisjoint(b" " + _PUNCTUATION)
            for token in added_tokens
        )
    )
