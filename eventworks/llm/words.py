"""Words of a text column as numpy arrays, without a Python object for each word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240301)
#: A random number for each byte; capital letters A-Z have those of small ones.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.empty((2, n), dtype=np.uint64)
        factors[:, 0], factors[0, 1:], factors[1, 1:] = 1, _BASE, pow(_BASE, -1, 1 << 64)
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """All words of some texts in order.  Words differ only in A-Z case if their hashes are equal."""

    hashes: np.ndarray
    text: np.ndarray
    """Index of the text that each word is in."""
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    """The texts' UTF-8 bytes, into which ``start`` and ``end`` point."""
    texts: int

    def word(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def split_words(texts: pa.Array) -> Words:
    """Words are runs without ASCII white space; null texts have none.

    A word's hash is a difference of running sums over the bytes, so the cost per byte is a
    few array operations.
    """
    texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
    _, bounds, raw = texts.buffers()
    offsets = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if bounds else np.zeros(1, np.int64)
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, none, data, len(texts))
    inside = ~_BLANK[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers_up_to(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    return Words(hashes, np.searchsorted(offsets, start, side="right") - 1, start, end, data, len(texts))
