"""Benchmark passages in documents.

Documents are searched with windows as long as each benchmark item; a shorter
document is a single window. A window
and an item match when their multisets of five-word shingles have a weighted
Jaccard similarity of at least 0.8. Case and punctuation don't count.

A 64-bit SimHash of its words stands for every window and item. Item
fingerprints are indexed by 16 blocks of four bits: two fingerprints that
differ in at most 15 bits agree in one whole block, so the index finds all
items within that radius. Each find is then compared exactly.

A similarity of 0.8 needs shared shingles, so only windows that hold enough
shingles of the benchmark get a fingerprint. That count is cheap and leaves
out no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stage, text_key, text_of
from landfall.llm.words import LETTERS, hash_words, multiset_similarity, row_ranges, shingle

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS = 16
RADIUS = BLOCKS - 1
#: Benchmark items held in memory at once. Documents are read once for every
#: so many items.
ITEMS_AT_ONCE = 50_000
#: Windows and items compared by fingerprint at once, to bound memory.
PAIRS_AT_ONCE = 1 << 20

_SHIFTS = np.arange(0, 64, 64 // BLOCKS, dtype=np.uint64)


class Index(NamedTuple):
    """Items of one length, to be found by any block of their fingerprint."""

    order: np.ndarray  # the items sorted by each block's value
    bounds: np.ndarray  # where each value of each block begins in ``order``


class Items(NamedTuple):
    """Benchmark items, prepared for search."""

    ids: np.ndarray
    lengths: np.ndarray  # in words
    shingles: list[np.ndarray]
    known: np.ndarray  # all shingles, sorted
    prints: np.ndarray  # SimHash fingerprints
    by_length: dict[int, Index]


def fingerprints(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` words from each start on; a word counts as
    often as it occurs."""
    bits = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.zeros((len(words) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = 2 * (sums[starts + length] - sums[starts]) > length
    return np.packbits(ones, axis=1).view(np.uint64).ravel()


def _blocks(prints: np.ndarray) -> np.ndarray:
    """The value of every block of every fingerprint."""
    return ((prints[:, None] >> _SHIFTS) & np.uint64(15)).astype(np.int64)


def _index(items: np.ndarray, prints: np.ndarray) -> Index:
    """Index some items by the blocks of their fingerprints."""
    blocks = _blocks(prints[items]).T
    order = np.argsort(blocks, axis=1, kind="stable")
    bounds = [np.searchsorted(block[o], np.arange(17)) for block, o in zip(blocks, order)]
    return Index(items[order], np.array(bounds))


def prepare(table: pa.Table) -> Items:
    """Index benchmark items (``item_id`` and ``text``). Items without words are
    left out; items of fewer than five words match by all their words."""
    words = hash_words(table["text"].combine_chunks(), LETTERS, fold=True)
    spans = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    rows = [i for i, w in enumerate(spans) if len(w)]
    spans = [spans[i] for i in rows]
    prints = np.array([fingerprints(w, np.zeros(1, np.int64), len(w))[0] for w in spans], np.uint64)
    shingles = [shingle(w, SHINGLE_WORDS) for w in spans]
    lengths = np.array([len(w) for w in spans], np.int64)
    return Items(
        table["item_id"].to_numpy()[rows] if rows else np.zeros(0, np.int64),
        lengths,
        shingles,
        np.unique(np.concatenate(shingles)) if rows else np.zeros(0, np.uint64),
        prints,
        {int(n): _index(np.flatnonzero(lengths == n), prints) for n in np.unique(lengths)},
    )


def _within_radius(items: Items, prints: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Every window and item of this length whose fingerprints differ in at
    most ``RADIUS`` bits, through the index of blocks, in the windows' order."""
    index, values, block = items.by_length[length], _blocks(prints), np.arange(BLOCKS)
    first = index.bounds[block, values]
    count = index.bounds[block, values + 1] - first
    sums = np.cumsum(count.sum(1))
    low = 0
    while low < len(prints):
        before = sums[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sums, before + PAIRS_AT_ONCE, side="right")))
        found = count[low:high].ravel()
        cell = np.repeat(np.arange(len(found)), found)  # a window's block
        place = np.arange(len(cell)) - (np.cumsum(found) - found - first[low:high].ravel())[cell]
        window, item = low + cell // BLOCKS, index.order[cell % BLOCKS, place]
        near = np.bitwise_count(items.prints[item] ^ prints[window]) <= RADIUS
        yield from sorted(set(zip(window[near].tolist(), item[near].tolist())))
        low = high


def passages(words: np.ndarray, items: Items) -> dict[int, tuple[float, int]]:
    """The items in one document, each with its best similarity and the word
    where it begins there."""
    found: dict[int, tuple[float, int]] = {}
    if not len(items.ids) or not len(words):
        return found
    for size in sorted({min(SHINGLE_WORDS, int(n)) for n in items.lengths}):
        if len(words) < size:
            continue
        own = shingle(words, size)
        at = np.minimum(np.searchsorted(items.known, own), len(items.known) - 1)
        hits = np.concatenate([[0], np.cumsum(items.known[at] == own)])
        if not hits[-1]:
            continue
        lengths = items.lengths[np.minimum(items.lengths, SHINGLE_WORDS) == size]
        for length in np.unique(lengths[lengths > len(words)]):
            n = length - size + 1
            # Shared shingles that a similarity needs, as a part of both texts' shingles.
            if len(own) < SIMILARITY * n or hits[-1] < SIMILARITY / (1 + SIMILARITY) * (len(own) + n) - 1e-6:
                continue
            whole = fingerprints(words, np.zeros(1, np.int64), len(words))
            for _, item in _within_radius(items, whole, int(length)):
                same = multiset_similarity(own, items.shingles[item])
                if same >= SIMILARITY:
                    found[item] = (same, 0)
        for length in np.unique(lengths[lengths <= len(words)]):
            n = length - size + 1
            starts = np.flatnonzero(hits[n:] - hits[:-n] >= SIMILARITY * n)
            if not len(starts):
                continue
            low = starts[0]
            prints = fingerprints(words[low : starts[-1] + length], starts - low, int(length))
            for window, item in _within_radius(items, prints, int(length)):
                start = int(starts[window])
                same = multiset_similarity(own[start : start + n], items.shingles[item])
                if same >= SIMILARITY and same > found.get(item, (0.0, 0))[0]:
                    found[item] = (same, start)
    return found


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``key`` (of the text, see
    ``text_key``), ``item_id``, ``similarity`` and ``start``, the first word of
    the passage.

    Missing and empty texts hold nothing, and such items are never found.
    Repeated documents and items are reported one by one. Other columns are
    ignored. A benchmark of any size is searched for in parts that fit in
    memory.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_key().alias("key"), text_of().alias("text"))
    items = benchmark.select("item_id", text_of().alias("text"))
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    schema = "doc_id long, key binary, item_id long, similarity double, start long"
    found = None
    for part in range(parts):
        known = spark.sparkContext.broadcast(prepare(items.where(part_of == part).toArrow()))

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            items = known.value
            for batch in batches:
                rows: list[tuple] = []
                for start, stop in row_ranges(batch["text"]):
                    words = hash_words(batch["text"][start:stop], LETTERS, fold=True)
                    for i in range(stop - start):
                        own = words.hashes[words.first[i] : words.first[i + 1]]
                        rows += [(start + i, items.ids[k], *v) for k, v in passages(own, items).items()]
                row, item, similarity, begin = zip(*rows) if rows else ((), (), (), ())
                at = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(at),
                        batch["key"].take(at),
                        pa.array(item, pa.int64()),
                        pa.array(similarity, pa.float64()),
                        pa.array(begin, pa.int64()),
                    ],
                    ["doc_id", "key", "item_id", "similarity", "start"],
                )

        one = texts.mapInArrow(search, schema)
        found = one if found is None else found.unionByName(one)
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    bad = stage(leaks(docs, benchmark).select("key").distinct(), "leaked-texts")
    keyed = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), text_key().alias("key"))
    return keyed.join(bad, "key", "left_anti").select("row.*")
