"""Suffix order of a text in memory by the difference-cover algorithm."""

from __future__ import annotations

import numpy as np

#: Longest text: three numbers of so many values fit 64 bits.
LONGEST = (1 << 21) - 4


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The rank of every suffix of ``text``, an array of non-negative numbers below ``LONGEST``.

    Suffixes at positions 1 and 2 of every three are the sample.  Sorting their
    first three letters names them; equal names are resolved by ranking the
    string of names.  The other suffixes sort by a letter and a sample rank, and
    both groups merge because any two suffixes reach the sample within two letters.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist())).argsort()
    s = np.zeros(n + 3, np.int64)
    s[:n] = text
    s[:n] += 1  # 0 ends the text
    width = np.int64(1 << 21)
    first, second, third = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3), np.arange(0, n, 3)
    sample = np.concatenate((first, second))
    _, names = np.unique((s[sample] * width + s[np.minimum(sample + 1, n + 2)]) * width + s[np.minimum(sample + 2, n + 2)], return_inverse=True)
    if names.max() + 1 < len(sample):
        names = suffix_ranks(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names + 1

    # The others, and where they stand in the sample: letter by letter until both reach it.
    rest = s[third] * width + rank[third + 1]
    order = np.argsort(rest, kind="stable")
    third, rest = third[order], rest[order]
    rest_far = (s[third] * width + s[third + 1]) * width + rank[third + 2]
    near = s[first] * width + rank[first + 1]
    far = (s[second] * width + s[np.minimum(second + 1, n + 2)]) * width + rank[np.minimum(second + 2, n + 2)]
    ranks = np.empty(n + 1, np.int64)
    ranks[first] = rank[first] - 1 + np.searchsorted(rest, near)
    ranks[second] = rank[second] - 1 + np.searchsorted(rest_far, far)
    ranks[third] = np.arange(len(third)) + np.searchsorted(np.sort(near), rest) + np.searchsorted(np.sort(far), rest_far)
    # The sample may hold the empty suffix at n, which comes first.
    return ranks[:n] - (n % 3 != 0)


def repeats(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` whose next ``length`` letters also follow a smaller one of them.

    Equal prefixes are neighbours in suffix order, so each suffix is compared with the
    one before it.
    """
    order = starts[np.argsort(suffix_ranks(text)[starts])]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 1 << 16):
        rows = order[i - 1 : i + (1 << 16)]
        new[i : i + (1 << 16)] = (windows[rows[1:]] != windows[rows[:-1]]).any(axis=1)
    heads = np.flatnonzero(new)
    earliest = np.minimum.reduceat(order, heads) if len(order) else order
    return np.sort(order[order != np.repeat(earliest, np.diff(np.append(heads, len(order))))])
