"""Hash all words of a text at once with numpy, for operators that run inside Spark tasks.

A word is a maximal run of characters other than space and the controls
0x09-0x0D.  These separators are single bytes in UTF-8, so texts are handled
as byte arrays: a prefix sum of ``byte * BASE**position`` (modulo 2**64) gives
the polynomial hash of every word without a Python loop over words.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_table(base: int, length: int) -> np.ndarray:
    table = np.full(length, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse for at least ``length`` positions."""
    global _powers, _inverse_powers
    if len(_powers) < length:
        size = max(1 << 16, 1 << int(length).bit_length())
        _powers = _power_table(BASE, size)
        _inverse_powers = _power_table(pow(BASE, -1, 1 << 64), size)
    return _powers, _inverse_powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and remainders of them behave as random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_bytes(text: str, fold_case: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``text``, and where its words start and end."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if fold_case:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, edges[::2], edges[1::2]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverse = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def hash_words(text: str | None, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of the words of ``text`` in order; A-Z count as a-z if ``fold_case``."""
    return _hashes(*_word_bytes(text, fold_case)) if text else np.empty(0, np.uint64)


def hash_words_and_endings(text: str | None, n_bytes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of words, without regard to the case of A-Z, and those of their last ``n_bytes`` bytes."""
    if not text:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    data, starts, ends = _word_bytes(text, True)
    return _hashes(data, starts, ends), _hashes(data, np.maximum(starts, ends - n_bytes), ends)


def hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words, in order; a shorter text is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + words[k : len(words) - width + 1 + k]
    return mix(total)
