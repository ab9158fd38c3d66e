"""Hashes of words and shingles, computed for many texts at once.

Texts arrive as Arrow string arrays. Words are found and hashed with numpy
straight from the UTF-8 bytes, so no Python string is made per word. Equal
words have equal 64-bit hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_BYTES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z as a-z

SPACED = np.ones(256, bool)  # every byte but ASCII white space belongs to a word
SPACED[[9, 10, 11, 12, 13, 32]] = False

LETTERS = np.zeros(256, bool)  # letters and digits only; punctuation separates words too
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


class Words(NamedTuple):
    """Words of several texts, in order. Text ``i`` has the words from
    ``first[i]`` up to ``first[i + 1]``; ``start`` and ``end`` are byte
    positions in the joined texts."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's first byte."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def hash_words(texts: pa.Array, alphabet: np.ndarray = SPACED, fold: bool = False) -> Words:
    """Hash every word of ``texts``. ``alphabet`` says which bytes make words;
    ``fold`` takes A-Z as a-z."""
    data, at = joined_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(at), np.int64), none, none)
    inside = alphabet[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < n)]  # a word ends with its text
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTES[_FOLD[data] if fold else data] * _power(_STEP, n), out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power(pow(_STEP, -1, 2**64), n)[start]
    return Words(mix(hashes + (end - start).astype(np.uint64)), np.searchsorted(start, at), start, end)


def shingle(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` neighbouring words. Fewer words than that
    make one shingle, no words make none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = mix(total * GOLDEN + hashes[i : i + n])
    return total


def multiset_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of hashes: the shared
    occurrences over all occurrences. Two empty ones are equal."""
    if not len(a) and not len(b):
        return 1.0
    va, na = np.unique(a, return_counts=True)
    vb, nb = np.unique(b, return_counts=True)
    _, ia, ib = np.intersect1d(va, vb, assume_unique=True, return_indices=True)
    both = int(np.minimum(na[ia], nb[ib]).sum())
    return both / (len(a) + len(b) - both)


def row_ranges(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into ranges of at most ``limit`` bytes of text each, to bound
    memory; a longer text is a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield row, stop
        row = stop
