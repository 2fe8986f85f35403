"""Normalize and encode text so that common obfuscations of a word match the word itself.

Text is lowercased, punctuation inside a word is removed, a leetspeak digit next to a letter is replaced by the letter
it resembles, and s p a c e d letters are joined. Each letter maps to a small symbol set: letters of one alphabet stay
distinct, while letters of different scripts may collide.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pantrylens.llm.arrays import lengths_to_offsets, encode_texts

SPAN_LENGTH = 32

_DROPPED = 1
_SPACE = 2
_FIRST_LATIN = 3
_FIRST_OTHER = 29
_OTHER_SYMBOLS = 97

# Digits commonly substituted for letters.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


class EncodedTexts(NamedTuple):
    """Texts stored as one flat array of ``symbols``. Each starts at its entry in ``offsets`` with a span of padding.

    Offsets are multiples of ``SPAN_LENGTH``, and a span starting anywhere in a text never reaches another's content.
    """

    symbols: np.ndarray
    offsets: np.ndarray


def symbol_of(character: str) -> int:
    """Return the symbol code for a character."""
    letter = character.lower()[0]
    if not letter.isalpha():
        return _SPACE if letter.isspace() else _DROPPED
    return (
        _FIRST_LATIN + ord(letter) - ord("a")
        if letter.isascii()
        else _FIRST_OTHER + ord(letter) % _OTHER_SYMBOLS
    )


def encode_symbols(texts: pa.Array) -> EncodedTexts:
    """Encode each text's words as symbols, with one space before, between and after them. Null is treated as empty."""
    symbols = _extract_letter_symbols(texts)
    symbols = symbols[(symbols != _SPACE) | (np.roll(symbols, 1) > _SPACE)]
    is_blank = symbols <= _SPACE
    is_trailing = np.roll(is_blank, -1)
    between_single_letters = np.roll(is_blank, 2) & np.roll(is_blank, -2)
    symbols = symbols[(symbols != _SPACE) | ~(is_trailing | between_single_letters)]

    boundaries = np.flatnonzero(symbols == 0)
    offsets = lengths_to_offsets((np.diff(boundaries) // SPAN_LENGTH + 2) * SPAN_LENGTH)
    padded = np.zeros(offsets[-1] + SPAN_LENGTH, np.uint8)
    symbols[boundaries] = _SPACE
    for dest, (start, end) in zip(
        (offsets + SPAN_LENGTH).tolist(), pairwise(boundaries.tolist())
    ):
        padded[dest : dest + end + 1 - start] = symbols[start : end + 1]
    return EncodedTexts(padded, offsets)


def _extract_letter_symbols(texts: pa.Array) -> np.ndarray:
    """Return the symbols of all letters and spaces, with a 0 delimiter before each text and after the last."""
    code_points = np.frombuffer(
        encode_texts(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    symbol_lookup = np.zeros(max(code_points.max(initial=0), 127) + 1, np.uint8)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        symbol_lookup[code_point] = symbol_of(chr(code_point))
    symbols = np.pad(symbol_lookup[code_points], 1)

    non_letter_idx = np.flatnonzero(symbols == _DROPPED)
    in_word_idx = non_letter_idx[
        (symbols[non_letter_idx - 1] > _SPACE) | (symbols[non_letter_idx + 1] > _SPACE)
    ]
    for digit, letter in _LEETSPEAK_MAP.items():
        symbol_lookup[ord(digit)] = symbol_of(letter)
    symbols[in_word_idx] = symbol_lookup[code_points[in_word_idx - 1]]
    symbols[
        lengths_to_offsets(
            pc.utf8_length(texts.cast(pa.string())).fill_null(0).to_numpy() + 1
        )
    ] = 0
    return symbols[symbols != _DROPPED][:-1]
