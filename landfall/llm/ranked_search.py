"""Ranked search: the documents that match a text best by its terms.

Terms and documents span a grid whose points are the terms' impacts, that is, how
much an occurrence counts in a document of that length. The grid is kept in blocks
of documents, each a quadtree that stores only cells with points, their children
as bit maps, and the greatest impact in every cell. A query walks down the tree with
the rows of all its terms at once. For a range of documents, the greatest impacts in
its cells give a bound of the score; the most promising ranges are halved first,
and ranges that can't reach the best documents found so far are left out.

A term's weight is ``floor(1000 * ln((2N + 2) / (2 df + 1)))``, and its impact
``10**9 * tf div (1000 * tf + 8 * m)`` with ``m = 10 + 90 n N div L``: N documents
hold terms, L terms in all, n in the document, and df documents hold the term. A
score is the sum of weight times impact over the query's different terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.common import stage, text_of
from landfall.llm.words import LETTERS, hash_words, row_ranges

#: Documents in a block, and points from which on a block is closed.
BLOCK_DOCUMENTS, BLOCK_POINTS = 8192, 4 << 20
#: Bytes of queries' term hashes that are searched together; more queries take more passes.
QUERY_BYTES = 32 << 20
#: Ranges of documents that are halved at once.
AHEAD = 512

_CHILDREN = np.array([bin(mask).count("1") for mask in range(16)], np.int32)


class Tree(NamedTuple):
    """All levels of a quadtree, the points first. Cell 0 is an empty one, which
    stands for every cell without points."""

    height: int
    root: int
    best: np.ndarray  # greatest impact
    mask: np.ndarray  # which quarters hold points
    first: np.ndarray  # the first of them


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of numbers under 2**31."""
    x = x.astype(np.uint64)
    for shift, keep in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(keep)
    return x


def plant(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, side: int) -> Tree:
    """The quadtree of points on a square grid of at least ``side`` rows."""
    height = max(1, (side - 1).bit_length())
    code = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(code)
    code, best = code[order], impacts[order].astype(np.float64)
    bests, masks, firsts = [np.zeros(1), best], [np.zeros(1 + len(best), np.uint8)], [np.zeros(1 + len(best), np.int32)]
    start = 1
    for _ in range(height):
        parent = code >> np.uint64(2)
        begin = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]])) if len(code) else np.zeros(0, np.int64)
        masks.append(np.bitwise_or.reduceat(np.uint8(1) << (code & np.uint64(3)).astype(np.uint8), begin) if len(begin) else np.zeros(0, np.uint8))
        firsts.append((start + begin).astype(np.int32))
        start += len(code)
        best = np.maximum.reduceat(best, begin) if len(begin) else best
        bests.append(best)
        code = parent[begin]
    return Tree(height, start if len(code) else 0, np.concatenate(bests), np.concatenate(masks), np.concatenate(firsts))


def descend(tree: Tree, rows: np.ndarray, weights: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Columns whose score can be among the ``k`` greatest and is above 0, and their
    scores. Scores under ``least`` don't count; equal ones all do."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    top = np.zeros(0)
    bound = np.array([tree.best[tree.root] * weights.sum()])
    column, level = np.zeros(1, np.int64), np.array([tree.height])
    cells = np.full((1, len(rows)), tree.root, np.int32)
    while len(bound):
        some = np.argpartition(-bound, AHEAD)[:AHEAD] if len(bound) > AHEAD else np.arange(len(bound))
        down, at = level[some] - 1, cells[some]
        half = ((rows >> down[:, None]) & 1).astype(np.uint8) * np.uint8(2)
        mask, first = tree.mask[at], tree.first[at]
        parts = []
        for side in (0, 1):
            quarter = half + np.uint8(side)
            child = first + _CHILDREN[mask & ((np.uint8(1) << quarter) - np.uint8(1))]
            child = np.where(mask >> quarter & np.uint8(1), child, 0)
            parts.append((tree.best[child] @ weights, 2 * column[some] + side, down, child))
        rest = np.ones(len(bound), bool)
        rest[some] = False
        new = [np.concatenate(p) for p in zip(*parts)]
        single = new[2] == 0
        hits = single & (new[0] >= max(least, 1))
        if hits.any():
            found.append((new[1][hits], new[0][hits]))
            top = np.concatenate([top, new[0][hits]])
            if len(top) >= k:
                top = np.partition(top, len(top) - k)[-k:]
                least = max(least, top.min())
        old = rest & (bound >= least)
        good = ~single & (new[0] >= max(least, 1))
        bound, column, level, cells = (np.concatenate([a[old], b[good]]) for a, b in zip((bound, column, level, cells), new))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0)
    columns, scores = (np.concatenate(p) for p in zip(*found))
    return columns[scores >= least], scores[scores >= least]


def _grid(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Blocks of documents with the points of ``terms``, sorted hashes: where they
    stand, and how often. Documents without any term of their own are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        held: list[tuple[np.ndarray, ...]] = []

        def block() -> pa.RecordBatch:
            ids, lengths, rows, columns, counts = (np.concatenate(p) for p in zip(*held))
            values = [len(ids), int(lengths.sum()), *(x.tobytes() for x in (ids, lengths, rows, columns, counts))]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["n_docs", "n_terms", "ids", "lengths", "rows", "columns", "counts"])

        for batch in batches:
            for low, high in row_ranges(batch["text"]):
                words = hash_words(batch["text"][low:high], LETTERS, fold=True)
                n = np.diff(words.first)
                document = np.repeat(np.cumsum(n > 0) - 1, n)
                row = np.searchsorted(wanted, words.hashes)
                hit = wanted[np.minimum(row, len(wanted) - 1)] == words.hashes if len(wanted) else np.zeros(len(row), bool)
                point, count = np.unique(document[hit] * max(1, len(wanted)) + row[hit], return_counts=True)
                before = sum(len(h[0]) for h in held)
                ids = batch["doc_id"][low:high].to_numpy(zero_copy_only=False)[n > 0]
                column, row = np.divmod(point, max(1, len(wanted)))
                held.append((ids.astype(np.int64), n[n > 0].astype(np.int64), row.astype(np.int32), (column + before).astype(np.int32), count.astype(np.int32)))
                if before + len(ids) >= BLOCK_DOCUMENTS or sum(len(h[2]) for h in held) >= BLOCK_POINTS:
                    yield block()
        if held:
            yield block()

    schema = "n_docs long, n_terms long, ids binary, lengths binary, rows binary, columns binary, counts binary"
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text_of().alias("text"))
    return stage(texts.mapInArrow(run, schema), "term-grid")


def _held_by(grid: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            for rows in batch["rows"]:
                total += np.bincount(np.frombuffer(rows.as_py(), np.int32), minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "df"])

    counted = grid.select("rows").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    held = np.zeros(n_terms, np.int64)
    held[counted["term"].to_numpy()] = counted["df"].to_numpy()
    return held


def _answer(grid: DataFrame, queries: pa.Table, terms: np.ndarray, k: int, id_type: str) -> DataFrame:
    """The best documents of each block's task for every query."""
    totals = grid.agg(F.sum("n_docs").alias("n"), F.sum("n_terms").alias("l")).first()
    n, length = totals["n"] or 0, totals["l"] or 0
    held = _held_by(grid, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.float64)
    place = np.empty(len(terms), np.int32)  # frequent terms share cells with frequent ones
    place[np.argsort(-held, kind="stable")] = np.arange(len(terms))
    own = [np.searchsorted(terms, np.unique(np.frombuffer(h, np.uint64))) for h in queries["terms"].to_pylist()]
    asked = [(place[rows].astype(np.int64), weights[rows]) for rows in own]
    shared = grid.sparkSession.sparkContext.broadcast((asked, queries["item_id"].combine_chunks(), place))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, item_ids, place = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(asked)
        for batch in batches:
            for block in batch.to_pylist():
                ids, lengths = (np.frombuffer(block[c], np.int64) for c in ("ids", "lengths"))
                rows, columns, counts = (np.frombuffer(block[c], np.int32) for c in ("rows", "columns", "counts"))
                order = np.argsort(lengths, kind="stable")  # documents of like length have like impacts
                column = np.empty(len(order), np.int64)
                column[order] = np.arange(len(order))
                m = 10 + 90 * lengths * n // max(1, length)
                tf = counts.astype(np.int64)
                impacts = 1_000_000_000 * tf // (1000 * tf + 8 * m[columns])
                tree = plant(place[rows], column[columns], impacts, max(len(place), len(ids), 1))
                if not tree.root:
                    continue
                for i, (rows, weights) in enumerate(asked):
                    if not len(rows):
                        continue
                    least = best[i][1][k - 1] if len(best[i][1]) >= k else 0.0
                    found, scores = descend(tree, rows, weights, k, least)
                    found = np.concatenate([best[i][0], ids[order[found]]])
                    scores = np.concatenate([best[i][1], scores])
                    first = np.lexsort((found, -scores))[:k]
                    best[i] = found[first], scores[first]
        number = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(number),
                item_ids.take(pa.array(number)),
                pa.array(np.concatenate([b[0] for b in best]) if best else np.zeros(0, np.int64)),
                pa.array(np.concatenate([b[1] for b in best]).astype(np.int64) if best else np.zeros(0, np.int64)),
            ],
            ["number", "item_id", "doc_id", "score"],
        )

    found = grid.mapInArrow(run, f"number long, item_id {id_type}, doc_id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the ``text`` of every item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; equal scores by ascending ``doc_id``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower
    case. Missing and empty texts have no terms, so they find nothing and are not
    found; neither are documents without an id. Items that are equal in id and text
    count once. Other columns are ignored.
    """
    id_type = items.schema["item_id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for low, high in row_ranges(batch["text"]):
                words = hash_words(batch["text"][low:high], LETTERS, fold=True)
                found += [np.unique(words.hashes[a:b]).tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(found, pa.binary())], ["item_id", "terms"])

    asked = items.select("item_id", text_of().alias("text")).distinct()
    asked = stage(asked.mapInArrow(hashes, f"item_id {id_type}, terms binary"), "query-terms")
    size = asked.agg(F.sum(F.octet_length("terms"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    answers = []
    for i in range(passes):
        queries = asked.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(passes)) == i).toArrow()
        terms = np.unique(np.frombuffer(b"".join(queries["terms"].to_pylist()), np.uint64))
        answers.append(_answer(_grid(docs, terms), queries, terms, k, id_type))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found
