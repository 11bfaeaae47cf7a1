"""Hashed character n-gram counts of whole texts, computed with numpy over packed bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are packed into blocks of about this many characters; longer texts are counted block by block.
BLOCK = 1 << 20
ROWS = 256

_WORD = np.full(256, 32, np.uint8)  # digits, letters and non-ASCII bytes stay, the rest separates words
for _lo, _hi in ((48, 58), (97, 123), (128, 256)):
    _WORD[_lo:_hi] = np.arange(_lo, _hi)


def blocks(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that together stay within a block, or hold one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > BLOCK or i - start == ROWS):
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def pieces(text: str) -> Iterator[str]:
    """Cut a text longer than a block after white space; a longer run without any is cut at the block size."""
    at = 0
    while len(text) - at > BLOCK:
        cut = text.rfind(" ", at, at + BLOCK) + 1
        cut = cut if cut > at else at + BLOCK
        yield text[at:cut]
        at = cut
    yield text[at:]


def _add(counts: np.ndarray, texts: Sequence[str], sizes: Sequence[int], words: bool) -> None:
    rows, dims = counts.shape
    raw = [b" " + t.lower().encode("utf-8", "replace") + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    owner = np.repeat(np.arange(rows, dtype=np.int64) * dims, [len(x) for x in raw])
    data = _WORD[data] if words else data
    solid = data != 32
    code = data.astype(np.uint32)
    inner = np.ones(len(data), bool)
    for n in range(1, max(sizes) + 1):
        if n > 1:
            code = code[:-1] * np.uint32(0x01000193) + data[n - 1 :]
            inner = inner[:-1] & solid[n - 2 : len(data) - 1] if n > 2 else solid[:-1] | solid[1:]
        if n not in sizes or not len(code):
            continue
        keep = (inner if n > 1 else solid) & (owner[: len(code)] == owner[n - 1 :])
        mixed = (code ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        bucket = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(33 - dims.bit_length())
        counts += np.bincount((owner[: len(code)] + bucket)[keep], minlength=rows * dims).reshape(rows, dims)


def ngram_counts(texts: Sequence[str], dims: int, sizes: Sequence[int], words: bool = True) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (first, end, counts): for texts[first:end], how often each of ``dims`` hashed n-grams occurs.

    ``dims`` is a power of two. N-grams have ``sizes`` bytes of the lower-cased UTF-8 text and
    may begin or end, but not continue, across a word boundary. With ``words`` all characters
    but letters, digits and non-ASCII ones count as boundaries; otherwise only spaces do.
    """
    for first, end in blocks(texts):
        counts = np.zeros((end - first, dims), np.float32)
        if end - first == 1:
            for piece in pieces(texts[first]):
                _add(counts, [piece], sizes, words)
        else:
            _add(counts, texts[first:end], sizes, words)
        yield first, end, counts


def shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of each row's n-gram shares: rows of unit length, zero for texts without n-grams."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
