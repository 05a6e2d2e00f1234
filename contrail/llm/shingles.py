"""Hashed word shingles of whole texts, computed on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


#: A random value for every byte; in the second table, A to Z have those of small letters.
_EXACT = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT[[b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)]]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class _Powers:
    """Powers of the hash factor and of its inverse, as many as the longest text needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            size = max(n, 1 << 16)
            cls.up, cls.down = (
                np.cumprod(np.r_[np.ones(1, np.uint64), np.full(size - 1, f, np.uint64)]) for f in (_FACTOR, _INVERSE)
            )


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_sums(data: np.ndarray, values: np.ndarray = _EXACT) -> np.ndarray:
    """Running sums from which ``span_hashes`` hashes any part of the text."""
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _Powers.up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``starts`` to ``ends``, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _Powers.down[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """The hash of every word, in order; ASCII case doesn't count."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return span_hashes(byte_sums(data, _FOLDED), starts, ends)


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of all five-word shingles of a text.

    A text of fewer words is one shingle; one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "replace"))
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    hashes = words[:n] + np.uint64(width)
    for k in range(1, width):
        hashes = mix(hashes) + words[k : n + k]
    return np.unique(mix(hashes))
