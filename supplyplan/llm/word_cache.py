"""What tokenizer-based operators share: a bounded word cache and the byte alphabet."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Generic, TypeVar

Value = TypeVar("Value")

#: Words of Latin letters, perhaps with a comma or full stop: the bulk of most texts, and simple to split.
LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def byte_alphabet() -> dict[int, str]:
    """Character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the code points from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + at) for at, byte in enumerate(others)}


_ALPHABET = byte_alphabet()


def spell(text: str) -> str:
    """``text`` in the byte alphabet, one character per UTF-8 byte."""
    # Letters and digits stand for themselves.
    return text if text.isascii() and text.isalnum() else text.encode("utf-8").decode("latin-1").translate(_ALPHABET)


class WordCache(Generic[Value]):
    """Values of words, computed once each while they stay in use.

    Holds at most ``size`` words. When its newer half is full, the older half is forgotten.
    """

    def __init__(self, compute: Callable[[str], Value], size: int = 400_000):
        self._compute, self._half = compute, size // 2
        self._new: dict[str, Value] = {}
        self._old: dict[str, Value] = {}

    def __getitem__(self, word: str) -> Value:
        value = self._new.get(word)
        if value is None:
            value = self._old.get(word)
            if value is None:
                value = self._compute(word)
            if len(self._new) >= self._half:
                self._old, self._new = self._new, {}
            self._new[word] = value
        return value

    def of(self, words: list[str]) -> list[Value]:
        """Values of many words."""
        values = list(map(self._new.get, words))
        for at, value in enumerate(values):
            if value is None:
                values[at] = self[words[at]]
        return values
