"""Cached subword encoding: texts repeat their words, so most words are looked up, not encoded.

A space that follows a non-space character always starts a new token in the
vocabularies used here, so a text can be cut there and its parts encoded alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_SAFE_SPACE = re.compile(r"(?<=\S) ")
MAX_BYTES = 48_000_000
ENTRY_BYTES = 200  # an entry's share of the table, and what its two objects take besides their content


class WordCache(dict):
    """Token ids (little-endian 32-bit, as bytes) of words that follow a space, in a bounded number of bytes."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode_text = encode
        self.room = MAX_BYTES

    def __missing__(self, word: str) -> bytes:
        ids = self.word_ids(word)
        self.room -= ENTRY_BYTES + 4 * len(word) + len(ids)
        if self.room < 0:
            self.clear()
            self.room = MAX_BYTES
        else:
            self[word] = ids
        return ids

    def word_ids(self, word: str) -> bytes:
        """The ids of a space and a word."""
        return np.asarray(self.encode_text(" " + word), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, equal to encoding it in one call."""
        words = _SAFE_SPACE.split(text) if _SPACE_AFTER_SPACE.search(text) else text.split(" ")
        first = np.asarray(self.encode_text(words[0]), "<u4").tobytes() if words[0] else b""
        return first + b"".join(map(self.__getitem__, words[1:]))
