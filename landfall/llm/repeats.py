"""Stretches of text that repeat themselves: periodic runs of words.

A run is a stretch of neighbouring words with a smallest period, that is, each word
equals the one a period before. It holds at least four periods and six words, and no
neighbouring word continues it.

Runs are found on a compressed text. Neighbouring symbols that often stand together
are replaced by a new symbol, round after round, until no pair repeats; each symbol
then stands for a piece of text that occurs in several places. A run that crosses the
border between a symbol's two halves is looked for once, where the piece occurs first,
and carried to all its other places. Runs that cross the borders left in the
compressed text are looked for in place. Of overlapping finds with the same period
the longest are the runs. Words outside any repeated sequence of five can't be part of
a run, so they are left out before all this.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import text_of
from landfall.llm.words import GOLDEN, hash_words, mix, row_ranges

PERIODS, WORDS = 4, 6
_SEQUENCE = 5  # two places in every run hold the same five words
_APART = np.iinfo(np.int64).max


class Border(NamedTuple):
    """Where two halves meet, the piece around it, and its kind. Equal pieces have
    the same kind."""

    low: np.ndarray
    at: np.ndarray
    high: np.ndarray
    kind: np.ndarray


def _repeated(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words covered by sequences that occur twice in their text."""
    n = len(words) - _SEQUENCE + 1
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = text[:n].copy()
    for i in range(_SEQUENCE):
        total = total * GOLDEN + words[i : i + n]
    total = mix(total)
    order = np.argsort(total)
    same = total[order[1:]] == total[order[:-1]]
    twice = np.zeros(n + 2, bool)
    twice[1 + order[1:][same]] = twice[1 + order[:-1][same]] = True
    twice[1:-1] &= text[:n] == text[_SEQUENCE - 1 :]
    edge = np.flatnonzero(twice[1:] != twice[:-1])
    begin, end = edge[::2], edge[1::2] + _SEQUENCE - 1
    enough = end - begin >= WORDS
    return begin[enough], end[enough]


def compress(words: np.ndarray, stretch: np.ndarray) -> Border:
    """Replace pairs that occur at least twice in rounds, frequent ones first, and
    return all borders within symbols and between the ones left."""
    symbol, at, end = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    low, high = np.searchsorted(stretch, stretch), np.searchsorted(stretch, stretch, side="right")
    found: list[tuple[np.ndarray, ...]] = []
    fresh = int(symbol.max(initial=0)) + 1
    kinds = 0
    while len(symbol) > 1:
        inner = np.flatnonzero(stretch[at[1:]] == stretch[at[:-1]])
        pair, which, count = np.unique(symbol[inner] * (fresh + 1) + symbol[inner + 1], return_inverse=True, return_counts=True)
        often = count >= 2
        if not often.any():
            break
        order = np.lexsort((mix(np.arange(len(pair), dtype=np.uint64)), -count))
        turn = np.empty(len(pair), np.int64)
        turn[order] = np.arange(len(pair))
        turns = np.full(len(symbol) + 1, _APART)  # with a border before and behind
        turns[inner + 1] = np.where(often, turn, _APART)[which]
        turns = np.append(turns, _APART)
        here = turns[1:-1]
        begins = np.concatenate([[True], here[1:] != here[:-1]])
        place = np.arange(len(here))
        even = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
        chosen = np.flatnonzero((here < _APART) & even & (here <= turns[:-2]) & (here <= turns[2:]))
        found.append((at[chosen], at[chosen + 1], end[chosen + 1], kinds + turns[1 + chosen]))
        kinds += len(pair)
        symbol[chosen] = fresh + turns[1 + chosen]
        fresh += len(pair)
        end[chosen] = end[chosen + 1]
        left = np.ones(len(symbol), bool)
        left[chosen + 1] = False
        symbol, at, end = symbol[left], at[left], end[left]
        if fresh > 2**31 - 2:
            known, symbol = np.unique(symbol, return_inverse=True)
            fresh = len(known)
    rest = at[1:][stretch[at[1:]] == stretch[at[:-1]]] if len(at) > 1 else np.zeros(0, np.int64)
    found.append((low[rest], rest, high[rest], kinds + np.arange(len(rest))))
    return Border(*(np.concatenate(x) for x in zip(*found)))


class Names:
    """A name for every sequence of 1, 2, 4, ... words: equal sequences of a stretch
    have equal names. A sequence that leaves its stretch has a name of its own."""

    def __init__(self, words: np.ndarray, stretch: np.ndarray):
        n = len(words)
        self.names, self.places = [], []
        high = np.searchsorted(stretch, stretch, side="right")
        longest = int(np.bincount(stretch).max(initial=0))
        inside = np.arange(n)
        key = words.astype(np.int64)
        size = 1
        while True:
            order = np.argsort(key, kind="stable")
            name = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            names = -1 - np.arange(n)
            names[inside[order]] = name
            self.names.append(names)
            self.places.append(name * n + inside[order])
            if 2 * size > longest:
                return
            inside = np.flatnonzero(np.arange(n) + 2 * size <= high)
            key = names[inside] * (n + 1) + names[inside + size]
            size *= 2

    def onward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on."""
        n, length = len(self.names[0]), np.zeros(len(a), np.int64)
        for level in [len(self.names) - 1, *range(len(self.names) - 1, -1, -1)]:
            names = self.names[level]
            i, j = np.minimum(a + length, n - 1), np.minimum(b + length, n - 1)
            length += (names[i] == names[j]) * ((a + length < n) & (b + length < n)) << level
        return length

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal before ``a`` and ``b``."""
        length = np.zeros(len(a), np.int64)
        for level in [len(self.names) - 1, *range(len(self.names) - 1, -1, -1)]:
            names = self.names[level]
            i, j = a - length - (1 << level), b - length - (1 << level)
            length += (names[np.maximum(i, 0)] == names[np.maximum(j, 0)]) * ((i >= 0) & (j >= 0)) << level
        return length


def _crossing(names: Names, low: np.ndarray, at: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs within ``low`` to ``high`` that touch ``at``: border, start, end, period.

    At least two periods lie on one side of the border. So as many words as the
    greatest power of two in the period stand beside it, and again a period away.
    """
    n = len(names.names[0])
    found = []
    for level, (own, places) in enumerate(zip(names.names, names.places)):
        size = 1 << level
        for side in (-1, 1):
            some = np.flatnonzero(at - 2 * size >= low if side < 0 else at + 2 * size <= high)
            if not len(some):
                continue
            here = at[some] - size if side < 0 else at[some]
            some, here = some[own[here] >= 0], here[own[here] >= 0]
            near, far = (here - 2 * size + 1, here - size) if side < 0 else (here + size, here + 2 * size - 1)
            a = np.searchsorted(places, own[here] * n + np.maximum(near, 0))
            b = np.searchsorted(places, own[here] * n + np.minimum(far, n - 1), side="right")
            many = np.maximum(b - a, 0)
            which = np.repeat(np.arange(len(some)), many)
            other = places[np.repeat(a - np.cumsum(many) + many, many) + np.arange(len(which))] % n
            period = np.abs(here[which] - other)
            border = some[which]
            middle = at[border] + (period if side > 0 else 0)
            before = np.minimum(names.backward(middle, middle - period), middle - period - low[border])
            after = np.minimum(names.onward(middle, middle - period), high[border] - middle)
            start, end = middle - period - before, middle + after
            good = (before >= 0) & (after >= 0) & (end - start >= np.maximum(WORDS, PERIODS * period))
            found.append((border[good], start[good], end[good], period[good]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _first_of(keys: tuple[np.ndarray, ...], *values: np.ndarray) -> list[np.ndarray]:
    """The first row of each group of equal ``keys``, by ascending last value."""
    order = np.lexsort((values[-1], *keys))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return [v[order[new]] for v in values]


def runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of several texts, given the hashes of their words and where each text
    begins: text, start in the text, length and period, by text, start and period."""
    begin, end = _repeated(hashes, first)
    none = (np.zeros(0, np.int64),) * 4
    if not len(begin):
        return none
    size = end - begin
    stretch = np.repeat(np.arange(len(begin)), size)
    source = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
    words = np.unique(hashes[source], return_inverse=True)[1]
    border = compress(words, stretch)
    names = Names(words, stretch)

    order = np.lexsort((border.low, border.kind))
    low, at, high, kind = (x[order] for x in border)
    head = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]])) if len(kind) else np.zeros(0, np.int64)
    which, start, end, period = _crossing(names, low[head], at[head], high[head])
    which, start, end, period = _first_of((end, start, which), which, start, end, period)
    places = np.diff(np.append(head, len(kind)))[which]
    row = np.repeat(np.arange(len(which)), places)
    place = np.arange(len(row)) - np.repeat(np.cumsum(places) - places, places) + head[which][row]
    shift = low[place] - low[head[which[row]]]
    start, end, period = _first_of((end[row] + shift, start[row] + shift), start[row] + shift, end[row] + shift, period[row])

    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.ones(len(start), bool)
    whole[1:] = reach[1:] > reach[:-1]
    start, length, period = source[start[whole]], (end - start)[whole], period[whole]
    text = np.searchsorted(first, start, side="right") - 1
    order = np.lexsort((period, start))
    return text[order], (start - first[text])[order], length[order], period[order]


def find(docs: DataFrame) -> DataFrame:
    """Runs of every document: its columns without ``text`` in the struct ``row``,
    ``runs`` by start (a word's number, from 0) and period, and ``collapsed``, the words
    joined by single spaces, with only the first period left of each run.

    Missing and empty texts have no runs and collapse to an empty text. Repeated rows
    are treated alike. Other columns pass through whatever their names.
    """
    columns = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*(docs[f"`{c}`"] for c in columns)).alias("row"), text_of().alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in row_ranges(batch["text"]):
                texts = batch["text"][low:high]
                words = hash_words(texts)
                text, start, length, period = runs(words.hashes, words.first)
                ends = np.searchsorted(text, np.arange(high - low + 1))
                collapsed = []
                for value, a, b in zip(texts, ends[:-1].tolist(), ends[1:].tolist()):
                    own = value.as_py().encode().split()  # at ASCII white space only
                    if b > a:
                        drop = np.zeros(len(own) + 1, np.int64)
                        np.add.at(drop, start[a:b] + period[a:b], 1)
                        np.add.at(drop, start[a:b] + length[a:b], -1)
                        own = [own[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist()]
                    collapsed.append(b" ".join(own).decode())
                found = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch["row"][low:high], pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found), pa.array(collapsed, pa.string())],
                    ["row", "runs", "collapsed"],
                )

    row = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(run, f"row {row}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
