"""Weighted MinHash signatures by throwing darts, and the word shingles they are made of.

A text is a weighted set: five-word shingles, weighing as often as they occur. Hashing fixes
which darts hit each unit of weight, at which time, and for which coordinate of the
signature; the earliest dart of each coordinate stays. Two texts agree in a coordinate with
the probability of their weighted Jaccard similarity. A text needs about as many darts as
the signature has coordinates, times their logarithm, however long it is.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.llm.ngrams import _WORD, blocks

SHINGLE = 5
BANDS = 30
ROWS = 5  # at similarity 0.8 all bands differ for one pair of texts in 150,000
_U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@cache
def _fixed_powers(base: int) -> np.ndarray:
    return powers(base, 1 << 21)


def _powers(base: int, n: int) -> np.ndarray:
    return _fixed_powers(base)[:n] if n <= 1 << 21 else powers(base, n)


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of each word: runs of letters, digits and non-ASCII characters in lower case."""
    raw = [t.lower().encode("utf-8", "replace") + b" " for t in texts]
    data = _WORD[np.frombuffer(b"".join(raw), np.uint8)]
    solid = np.concatenate([[False], data != 32])
    edge = np.flatnonzero(solid[1:] != solid[:-1])
    start, end = edge[::2], edge[1::2]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(_FACTOR, len(data)), dtype=np.uint64)])
    code = (total[end] - total[start]) * _powers(_INVERSE, len(data))[start]
    return np.searchsorted(np.cumsum([len(x) for x in raw]), start, side="right"), mix(code + (end - start).astype(np.uint64))


def shingles(owner: np.ndarray, word: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of each unit of weight: the n-th occurrence of a shingle is a unit of its own.

    A text of one to four words has one shingle of all its words.
    """
    n = np.bincount(owner, minlength=texts)
    first = np.cumsum(n) - n
    code = word.copy()
    short = np.where(n > 0, word[np.minimum(first, max(len(word) - 1, 0))], _U(0)) if len(word) else np.zeros(texts, np.uint64)
    for i in range(1, SHINGLE):
        code = code[:-1] * _U(_FACTOR) + word[i:] if len(code) else code
        more = n > i
        short[more] = short[more] * _U(_FACTOR) + word[first[more] + i]
    whole = owner[: len(code)] == owner[SHINGLE - 1 :] if len(code) else np.zeros(0, bool)
    brief = np.flatnonzero((n > 0) & (n < SHINGLE))
    text = np.concatenate([owner[: len(code)][whole], brief])
    code = mix(np.concatenate([code[whole], short[brief] + n[brief].astype(np.uint64)]))
    key = mix(code + text.astype(np.uint64) * _U(_FACTOR))
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    nth = np.arange(len(key)) - np.repeat(new, np.diff(np.append(new, len(key))))
    return text[order], mix(code[order] + nth.astype(np.uint64) * _U(_INVERSE))


@cache
def _poisson(mean: float) -> np.ndarray:
    """Cumulated probabilities of 0, 1, 2, ... darts."""
    n = np.arange(int(mean + 12 * mean**0.5 + 20))
    return np.cumsum(np.exp(n * np.log(mean) - mean - np.concatenate([[0], np.cumsum(np.log(n[1:]))])))


def signatures(text: np.ndarray, unit: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """A row for each text with its earliest dart for each coordinate; zeros for texts without units.

    Darts come in spans of time that double. A text is done after the span in which its last
    coordinate was hit.
    """
    best = np.full(texts * size, np.iinfo(np.uint64).max, np.uint64)
    open_ = np.bincount(text, minlength=texts) > 0
    span, width = 0, 1 / 256
    while open_.any():
        live = open_[text]
        text, unit = text[live], unit[live]
        draw = mix(unit + _U((2 * span + 1) * _INVERSE % (1 << 64)))
        chance = _poisson(width)
        darts = np.searchsorted(chance, (draw >> _U(11)).astype(np.float64) / (1 << 53), side="right")
        hit = np.flatnonzero(darts)
        darts = darts[hit]
        nth = np.arange(darts.sum()) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(np.repeat(draw[hit], darts) + (nth + 1).astype(np.uint64) * _U(_FACTOR))
        at = np.repeat(text[hit], darts) * size + ((dart >> _U(32)) % _U(size)).astype(np.int64)
        fresh = best[at] == np.iinfo(np.uint64).max
        np.minimum.at(best, at[fresh], mix(dart[fresh]) >> _U(1))
        open_ &= (best.reshape(texts, size) == np.iinfo(np.uint64).max).any(axis=1)
        span, width = span + 1, width if not span else width * 2
    best[best == np.iinfo(np.uint64).max] = 0
    return best.reshape(texts, size)


def bands(signature: np.ndarray) -> np.ndarray:
    """A hash for each band of ROWS coordinates, different from band to band."""
    parts = signature.reshape(len(signature), -1, ROWS)
    code = np.zeros(parts.shape[:2], np.uint64) + np.arange(parts.shape[1], dtype=np.uint64)
    for i in range(ROWS):
        code = mix(code * _U(_FACTOR) + parts[:, :, i])
    return code.view(np.int64)


def signed(text: Column) -> Column:
    """Struct (key, bands) of the whole text: a digest of its words in order, and its band hashes.

    Both are null for a text without words.
    """

    @F.pandas_udf("key string, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        keys, found = np.full(len(texts), None, object), np.full(len(texts), None, object)
        for first, end in blocks(texts):
            owner, word = words(texts[first:end])
            edges = np.searchsorted(owner, np.arange(end - first + 1))
            rows = bands(signatures(*shingles(owner, word, end - first), end - first))
            for i in np.flatnonzero(np.diff(edges)):
                keys[first + i] = hashlib.blake2b(word[edges[i] : edges[i + 1]].tobytes(), digest_size=16).hexdigest()
                found[first + i] = rows[i]
        return pd.DataFrame({"key": keys, "bands": found})

    return sign(text)


def units(text: Column) -> Column:
    """Array of the text's units of weight; shared ones over all of two texts give their weighted Jaccard similarity."""

    @F.pandas_udf("array<long>")
    def cut(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        found = np.full(len(texts), None, object)
        for first, end in blocks(texts):
            owner, unit = shingles(*words(texts[first:end]), end - first)
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(end - first + 1))
            values = unit[order].view(np.int64)
            for i in range(end - first):
                found[first + i] = values[edges[i] : edges[i + 1]]
        return pd.Series(found, dtype=object)

    return cut(text)
