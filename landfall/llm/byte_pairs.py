"""Encoding texts with a byte-level vocabulary of merges, and decoding the ids.

A text is cut by the vocabulary's split pattern, and each match is merged apart
from the others: of all neighbouring pairs that make a token, the one of lowest
rank goes first, the leftmost of equal ones. The merging runs on many matches at
once. Matches of similar length are the rows of a padded matrix of ids; in each
round every row merges its own next pair and closes the gap. Ranks of pairs come
from a hash table held in numpy arrays.

White space never ends inside a match, so a text falls into chunks that are
encoded alike wherever they stand. A task remembers short chunks.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import text_of
from landfall.llm.words import row_ranges

NONE = np.int32(2**31 - 1)
#: Matches of more bytes are merged one by one with a heap, in time that grows
#: with their length rather than its square.
LONG = 256
CELLS = 1 << 20
#: Chunks that a task remembers, and their greatest length in characters.
REMEMBERED, SHORT = 400_000, 32

#: How texts are cut before merging; the vocabularies' own pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters with Unicode's property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Pairs:
    """Ranks of pairs of ids in an open hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        bits = max(4, int(len(keys)).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        self.keys = np.full((1 << bits) + len(keys) + 1, 2**64 - 1, np.uint64)
        self.ranks = np.full(len(self.keys), NONE, np.int32)
        self.probes = 1
        slot = (keys * _MIX >> self.shift).astype(np.int64)
        todo = np.arange(len(keys))
        while len(todo):
            free = todo[self.ranks[slot[todo]] == NONE]
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.ranks[slot[put]] = keys[put], rank[put]
            todo = np.setdiff1d(todo, put, assume_unique=True)
            slot[todo] += 1
            self.probes += bool(len(todo))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NONE. Padding (-1) makes no pair."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint32).astype(np.uint64)
        slot = (keys * _MIX >> self.shift).astype(np.int64)
        found = np.where(self.keys[slot] == keys, self.ranks[slot], NONE)
        open_ = np.flatnonzero((found == NONE) & (self.ranks[slot] != NONE))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = slot.flat[open_] + step
            hit = self.keys[at] == keys.flat[open_]
            found.flat[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.ranks[at] != NONE)]
        return found


class Vocabulary:
    """Tokens by rank, which is also their id, and a memory of encoded chunks."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.split = regex.compile(SPLIT).findall
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        if self.single.min() < 0:
            raise ValueError("the vocabulary has no tokens for single bytes")
        ranks, pairs = self.ranks, []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left, right, rank))
        self.pairs = Pairs(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.chunks: dict[str, bytes] = {}

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, each merged by itself, as packed 32-bit integers."""
        found: list[bytes] = [b""] * len(pieces)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        low = 0
        while low < len(order):
            size = len(pieces[order[low]])
            if size > LONG:
                for i in order[low:]:
                    found[i] = self._merge_long(pieces[i])
                break
            widest, high = size + max(2, size // 4), low
            while high < len(order) and len(pieces[order[high]]) <= widest and (high - low) * widest < CELLS:
                high += 1
            self._merge_rows(pieces, order[low:high], found)
            low = high
        return found

    def _merge_rows(self, pieces: list[bytes], rows: list[int], found: list[bytes]) -> None:
        """Merge pieces of similar length together, a pair of each in every round."""
        lengths = np.array([len(pieces[i]) for i in rows])
        ids = np.full((len(rows), max(2, int(lengths.max()))), -1, np.int32)
        inside = np.arange(ids.shape[1]) < lengths[:, None]
        ids[inside] = self.single[np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)]
        ranks = self.pairs.look_up(ids[:, :-1], ids[:, 1:])
        owner = np.array(rows)
        while len(owner):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(owner)), at]
            done = best == NONE
            if done.any():
                data = ids[done].astype("<u4")
                for i, row, n in zip(owner[done].tolist(), data, (data != 2**32 - 1).sum(1).tolist()):
                    found[i] = row[:n].tobytes()
                ids, ranks, owner, at, best = (x[~done] for x in (ids, ranks, owner, at, best))
                if not len(owner):
                    return
            line = np.arange(len(owner))
            ids[line, at] = best
            behind = np.arange(ids.shape[1] - 1) > at[:, None]
            ids = np.where(behind, ids[:, 1:], ids[:, :-1])  # every row is a place shorter now
            if ids.shape[1] == 1:
                ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
                ranks = np.full((len(owner), 1), NONE, np.int32)
                continue
            ranks = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            for near in (at - 1, at):
                some = np.flatnonzero((near >= 0) & (near < ranks.shape[1]))
                column = near[some]
                ranks[some, column] = self.pairs.look_up(ids[some, column], ids[some, column + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one piece, with a heap of pairs."""
        ranks, tokens = self.ranks, self.tokens
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after = [*range(1, len(ids)), -1]
        before = list(range(-1, len(ids) - 1))

        def pair(at: int) -> int | None:
            return ranks.get(tokens[ids[at]] + tokens[ids[after[at]]]) if after[at] >= 0 else None

        heap = [(rank, at) for at in range(len(ids)) if (rank := pair(at)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            if ids[at] < 0 or pair(at) != rank:
                continue
            gone = after[at]
            ids[at], ids[gone], after[at] = rank, -1, after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            for near in (before[at], at):
                if near >= 0 and (new := pair(near)) is not None:
                    heapq.heappush(heap, (new, near))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian 32-bit integers."""
        parts = [_CHUNK.findall(text) for text in texts]
        used = set().union(*parts)
        new = list(used.difference(self.chunks))
        if len(self.chunks) + len(new) > REMEMBERED:
            self.chunks.clear()
            new = list(used)
        self._learn(new)
        ids = [b"".join(map(self.chunks.__getitem__, part)) for part in parts]
        for chunk in new:
            if len(chunk) > SHORT:
                del self.chunks[chunk]
        return ids

    def _learn(self, chunks: list[str]) -> None:
        matches = [self.split(chunk) for chunk in chunks]
        ids: dict[str, bytes] = {}
        apart: dict[str, bytes] = {}
        for match in set().union(*matches):
            data = match.encode()
            if (whole := self.ranks.get(data)) is None:
                apart[match] = data
            else:
                ids[match] = whole.to_bytes(4, "little")
        ids.update(zip(apart, self.merge(list(apart.values()))))
        for chunk, found in zip(chunks, matches):
            self.chunks[chunk] = b"".join([ids[m] for m in found])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def vocabulary(ranks_file: str) -> Vocabulary:
    """The vocabulary of this process, which keeps its memory from task to task."""
    return Vocabulary(ranks_file)


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode every document: its columns without ``text`` in the struct ``row``, and
    ``ids``, packed as little-endian 32-bit integers.

    Missing texts count as empty and have no ids. Repeated rows are encoded one by
    one. Other columns pass through whatever their names. Special tokens named in a
    text are ordinary text.
    """
    columns = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*(docs[f"`{c}`"] for c in columns)).alias("row"), text_of().alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(ranks_file)
        for batch in batches:
            for low, high in row_ranges(batch["text"]):
                ids = own.encode_all(batch["text"][low:high].to_pylist())
                yield pa.RecordBatch.from_arrays([batch["row"][low:high], pa.array(ids, pa.binary())], ["row", "ids"])

    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``data``, the UTF-8 bytes that ``ids`` stand for. Missing ids give none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(ranks_file)
        for batch in batches:
            for low, high in row_ranges(batch["ids"]):
                part = batch.slice(low, high - low)
                data = [ids and own.decode(ids) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], [*part.schema.names, "data"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, data binary")
