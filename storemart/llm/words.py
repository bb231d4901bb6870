"""Vectorised word hashing: every word of many texts becomes one 64-bit number."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Texts are hashed together in blocks of about so many bytes, which bounds the
# memory of a task whatever the size of its Arrow batches.
BLOCK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """Value of each byte inside a word, upper case folded; 0 for bytes between words."""
    values = np.zeros(256, np.uint64)
    for byte in range(256):
        folded = bytes([byte]).lower()
        if byte >= 0x80 or folded.isalnum():
            values[byte] = folded[0] + 1
    return values


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=4)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(_BASE, n), powers(pow(_BASE, -1, 1 << 64), n)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each value over all its bits."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def blocks(texts, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 (null: empty) in blocks of about ``limit`` bytes, with each block's first index."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        held.append(data)
        size += len(data)
        if size >= limit:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and for each text the index of its first word (plus the total).

    A word is a maximal run of ASCII letters and digits and non-ASCII
    characters; ASCII letters compare without case.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    values = _byte_values()[data]
    inside = np.concatenate(([False], values != 0))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _power_tables(size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[: len(data)], dtype=np.uint64)))
    hashes = scramble((sums[ends] - sums[starts]) * down[starts])
    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_starts)
