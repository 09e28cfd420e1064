"""Words of a text as numbers, for numpy work inside tasks."""

from __future__ import annotations

import re

import numpy as np
import xxhash

#: Table for bytes.translate that lower-cases A-Z and leaves all other bytes.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ALNUM = re.compile(rb"[0-9a-z\x80-\xff]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def blank_words(text: str | None) -> list[bytes]:
    """Words between blanks (space, tab to carriage return), as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters, as UTF-8."""
    return _ALNUM.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER))


class WordCodes(dict):
    """A stable 64-bit code per word, remembered while a task runs.

    The same word has the same code on every machine. The memory is emptied when it
    holds ``limit`` words, so it stays bounded whatever the vocabulary.
    """

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes, so that any of their bits can serve as a random order."""
    codes = (codes ^ (codes >> np.uint64(31))) * _MIX
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(32))


def gram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for each run of ``n`` consecutive words; order matters."""
    size = len(codes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out = codes[:size].copy()
    for i in range(1, n):
        out = mixed(out) + codes[i:i + size]
    return mixed(out)
