"""Suffix arrays by the difference cover of three, on numpy arrays."""

from __future__ import annotations

import numpy as np


def _names(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted order, name) of rows: equal rows share a name, and names follow the order of rows."""
    bits = [int(c.max(initial=0)).bit_length() for c in columns]
    if sum(bits) < 63:
        key = columns[0].astype(np.int64)
        for c, b in zip(columns[1:], bits[1:], strict=True):
            key = (key << b) | c
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
    else:
        order = np.lexsort(columns[::-1])
        new = np.any([np.diff(c[order], prepend=-1) != 0 for c in columns], axis=0)
    name = np.empty(len(order), np.int64)
    name[order] = np.cumsum(new)
    return order, name


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (positive integers) in lexicographic order.

    Suffixes at positions not divisible by three are the sample: their first three symbols
    are sorted and named, and the string of names is sorted in the same way until names are
    unique. The other suffixes sort by one symbol and the sample's ranks, and both are merged.
    """
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(symbols[i:])), np.int64)
    s = np.concatenate([symbols.astype(np.int64), [0, 0, 0]])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    order, name = _names(s[sample], s[sample + 1], s[sample + 2])
    if name.max() < len(sample):
        order = suffix_array(name)
    order = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    order = order[order < n]

    zeros = np.arange(0, n, 3)
    zeros = zeros[np.argsort(s[zeros] * (len(rank) + 1) + rank[zeros + 1])]
    wide, width = len(rank) + 1, int(s.max()) + 1
    one, two = order[order % 3 == 1], order[order % 3 == 2]
    before = np.searchsorted(s[one] * wide + rank[one + 1], s[zeros] * wide + rank[zeros + 1])
    if width * width * wide < 1 << 63:
        pair = lambda i: (s[i] * width + s[i + 1]) * wide + rank[i + 2]
        before += np.searchsorted(pair(two), pair(zeros))
    else:
        both = np.concatenate([two, zeros])
        _, name = _names(s[both], s[both + 1], rank[both + 2])
        before += np.searchsorted(name[: len(two)], name[len(two) :])
    out = np.full(n, -1, np.int64)
    out[before + np.arange(len(zeros))] = zeros
    out[out < 0] = order
    return out
