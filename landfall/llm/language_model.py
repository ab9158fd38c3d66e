"""Log-probabilities of texts under a model of words and word pairs.

The chance of a word mixes three estimates: how often it followed the word
before it, how often it occurs at all, and an even share for unknown words.
By deleted interpolation, the mixture depends on how often the earlier word
was seen, and expectation-maximisation finds it on counts from training texts
that are left out of the estimates meanwhile.

Counting covers all texts, and the counts grow with them, so they are never
brought together in one place. Texts are kept in blocks. Each block asks for the
counts of its distinct words and pairs; the requests are dealt out by hash, added
up, and the totals go back to the blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stage, text_of
from landfall.llm.words import GOLDEN, hash_words, mix, row_ranges

BLOCK_BYTES = 8 << 20
#: One part of the counts for so many blocks, so that parts don't grow with the input.
PART_BLOCKS = 8
#: One in so many training texts is left out while the mixture is found.
LEFT_OUT = 8
LEARN, LEFT, SCORE_ONLY = 0, 1, 2  # what a block's texts are for
STEPS = 50
END = np.uint64(0x5851F42D4C957F2D)

BLOCKS = "block string, use int, doc_ids array<long>, texts array<string>"
ASKED = "part int, block string, use int, words binary, word_counts binary, pairs binary, pair_counts binary"
TOLD = "block string, use int, part int, words binary, pairs binary, tokens array<long>, types array<long>"


class Terms(NamedTuple):
    """The distinct words and pairs of a block, and where each token has them."""

    words: np.ndarray
    word: np.ndarray
    before: np.ndarray  # the word before each token; an end before the first
    pairs: np.ndarray
    pair: np.ndarray
    first: np.ndarray  # each text's first token


def terms(texts: pa.Array) -> Terms:
    hashes, counts = [], []
    for low, high in row_ranges(texts):
        found = hash_words(texts[low:high], fold=True)
        hashes.append(np.insert(found.hashes, found.first[1:], END))
        counts.append(np.diff(found.first) + 1)
    tokens = np.concatenate(hashes)
    words, word = np.unique(tokens, return_inverse=True)
    before = np.concatenate([[np.searchsorted(words, END)], word[:-1]])
    pairs, pair = np.unique(mix(words[before] * GOLDEN + tokens), return_inverse=True)
    return Terms(words, word, before, pairs, pair, np.cumsum(np.concatenate([[0], *counts]))[:-1])


def _six(keys: np.ndarray) -> np.ndarray:
    """The upper 48 bits of each key, as rows of bytes."""
    return (keys >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def _unsix(raw: bytes) -> np.ndarray:
    rows = np.zeros((len(raw) // 6, 8), np.uint8)
    rows[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return rows.view("<u8").ravel()


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of keys by their part, and where each part begins in it."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts of one use into blocks."""
    held: dict[int, list] = {}
    size: dict[int, int] = {}

    def block(use: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held.pop(use)).combine_chunks()
        size.pop(use)
        row = [[uuid.uuid4().hex], [use], [rows["doc_id"].to_pylist()], [rows["text"].to_pylist()]]
        kinds = (pa.string(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row, kinds)], ["block", "use", "doc_ids", "texts"])

    for batch in batches:
        for low, high in row_ranges(batch["text"], 1 << 20):
            part = batch.slice(low, high - low)
            uses = part["use"].to_numpy()
            for use in np.unique(uses).tolist():
                own = part.filter(pa.array(uses == use))
                held.setdefault(use, []).append(own)
                size[use] = size.get(use, 0) + own["text"].nbytes
                if size[use] >= BLOCK_BYTES:
                    yield block(use)
    for use in list(held):
        yield block(use)


def _total(rows: list[np.ndarray], counts: list[np.ndarray], uses: list[int]) -> tuple[list[bytes], list[int], list[int]]:
    """Add up counts of equal keys. For each row its totals, and for rows of
    texts left out also the totals without those; tokens and types of both."""
    values, at = np.unique(np.concatenate(rows), return_inverse=True)
    own = np.concatenate(counts)
    use = np.repeat(np.array(uses), [len(r) for r in rows])
    everything = np.bincount(at, own * (use != SCORE_ONLY), len(values)).astype("<i8")
    kept = np.bincount(at, own * (use == LEARN), len(values)).astype("<i8")
    ends = np.cumsum([0, *(len(r) for r in rows)])
    told = []
    for low, high, u in zip(ends[:-1], ends[1:], uses):
        both = [everything[at[low:high]], kept[at[low:high]]] if u == LEFT else [everything[at[low:high]]]
        told.append(_narrow(np.concatenate(both)))
    return told, [int(everything.sum()), int(kept.sum())], [int((everything > 0).sum()), int((kept > 0).sum())]


def _narrow(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs, and that width."""
    width = next(w for w in (1, 2, 4, 8) if not len(numbers) or numbers.max() < 1 << (8 * w - 1) or w == 8)
    return bytes([width]) + numbers.astype(f"<i{width}").tobytes()


def _widen(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, f"<i{raw[0]}", offset=1).astype(np.int64)


def _add_up(table: pa.Table) -> pa.Table:
    """The totals of one part, for each block that asked."""
    rows = table.to_pylist()
    uses = [r["use"] for r in rows]
    words, tokens, types = _total(
        [np.frombuffer(r["words"], "<u8") for r in rows], [_widen(r["word_counts"]) for r in rows], uses
    )
    pairs, _, _ = _total([_unsix(r["pairs"]) for r in rows], [_widen(r["pair_counts"]) for r in rows], uses)
    told = [
        {"block": r["block"], "use": r["use"], "part": r["part"], "words": w, "pairs": p, "tokens": [0, 0], "types": [0, 0]}
        for r, w, p in zip(rows, words, pairs)
    ]
    told[0] |= {"tokens": tokens, "types": types}  # once for the part
    lists = pa.list_(pa.int64())
    return pa.Table.from_pylist(
        told,
        pa.schema(
            [("block", pa.string()), ("use", pa.int32()), ("part", pa.int32()), ("words", pa.binary())]
            + [("pairs", pa.binary()), ("tokens", lists), ("types", lists)]
        ),
    )


class Counts(NamedTuple):
    """A block's tokens with the counts of their word, of the word before, and of
    both together."""

    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    first: np.ndarray


def _counts(texts: pa.Array, told: pa.Table, parts: int, kept: bool) -> Counts:
    own = terms(texts)
    told = told.sort_by("part")
    found = []
    for keys, column in ((own.words, "words"), (own.pairs, "pairs")):
        order, ends = _dealt(keys, parts)
        counts = np.zeros(len(keys), np.int64)
        for part, raw in zip(told["part"].to_pylist(), told[column].to_pylist()):
            at = order[ends[part] : ends[part + 1]]
            numbers = _widen(raw)
            counts[at] = numbers[len(at) :] if kept else numbers[: len(at)]
        found.append(counts)
    return Counts(found[0][own.word], found[0][own.before], found[1][own.pair], own.first)


def _bucket(before: np.ndarray) -> np.ndarray:
    """Contexts by how often they were seen, in powers of two; 0 for never."""
    return np.where(before > 0, np.log2(np.maximum(before, 1)).astype(np.int64) + 1, 0)


def mixture(cells: list[tuple[int, float, float, float]], even: float) -> np.ndarray:
    """Weights of the three estimates for each bucket of contexts, by
    expectation-maximisation.

    ``cells`` hold a bucket, the chance by pair and by word, and how many tokens
    have them; ``even`` is the even share.
    """
    weights = np.tile([0.4, 0.4, 0.2], (65, 1))
    weights[0] = [0.0, 0.8, 0.2]
    if not cells:
        return weights
    bucket, pair, word, n = map(np.array, zip(*cells))
    chances = np.stack([pair, word, np.full(len(n), even)], 1)
    for _ in range(STEPS):
        share = weights[bucket] * chances
        share *= (n / share.sum(1))[:, None]
        total = np.stack([np.bincount(bucket, share[:, i], 65) for i in range(3)], 1) + 1e-3 * weights
        weights = total / total.sum(1, keepdims=True)
    return weights


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text by a model learnt from those for which ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words, A-Z as a-z, and one end), ``n_known``
    of them seen in learning, ``train_tokens`` learnt from, ``base_score`` (the
    log10 probability with one added to each word's count) and ``score``, that of
    the model.

    Missing texts count as empty and hold just the end. Repeated rows count one
    by one. Other columns are ignored. Without texts to learn from, all words are
    unknown.
    """
    spark = docs.sparkSession
    left = F.pmod(F.xxhash64(text_of()), F.lit(LEFT_OUT)) == 0
    use = F.when(~F.coalesce(learn, F.lit(False)), SCORE_ONLY).when(left, LEFT).otherwise(LEARN)
    blocks = stage(
        docs.select("doc_id", text_of().alias("text"), use.cast("int").alias("use")).mapInArrow(_pack, BLOCKS), "text-blocks"
    )
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.count() // PART_BLOCKS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = terms(batch["texts"][i].values)
                (words, w), (pairs, p) = _dealt(own.words, parts), _dealt(own.pairs, parts)
                n_words, n_pairs = np.bincount(own.word), np.bincount(own.pair)
                asked = [
                    {
                        "part": part,
                        "block": batch["block"][i].as_py(),
                        "use": batch["use"][i].as_py(),
                        "words": own.words[a := words[w[part] : w[part + 1]]].astype("<u8").tobytes(),
                        "word_counts": _narrow(n_words[a]),
                        "pairs": _six(own.pairs[b := pairs[p[part] : p[part + 1]]]).tobytes(),
                        "pair_counts": _narrow(n_pairs[b]),
                    }
                    for part in range(parts)
                ]
                kinds = [("part", pa.int32()), ("block", pa.string()), ("use", pa.int32())]
                names = ("words", "word_counts", "pairs", "pair_counts")
                yield pa.RecordBatch.from_pylist(asked, pa.schema(kinds + [(n, pa.binary()) for n in names]))

    told = stage(blocks.mapInArrow(ask, ASKED).groupBy("part").applyInArrow(_add_up, TOLD), "counts")
    sums = told.select(*(F.sum(F.col(c)[i]) for i in (0, 1) for c in ("tokens", "types"))).first()
    tokens, types, kept_tokens, kept_types = (n or 0 for n in sums)

    def cells(key, block: pa.Table, told: pa.Table) -> pa.Table:
        counts = _counts(block["texts"].combine_chunks()[0].values, told, parts, kept=True)
        rough = lambda a, b: np.where(a > 0, np.round(8 * np.log2(np.maximum(a, 1) / np.maximum(b, 1))), 1).astype(np.int64)
        rows = np.stack([_bucket(counts.before), rough(counts.pair, counts.before), rough(counts.word, kept_tokens)], 1)
        values, n = np.unique(rows, axis=0, return_counts=True)
        return pa.table([*map(pa.array, values.T), pa.array(n)], ["bucket", "pair", "word", "n"])

    left_out = F.col("use") == LEFT
    together = lambda b, t: b.groupBy("block").cogroup(t.groupBy("block"))
    found = (
        together(blocks.where(left_out), told.where(left_out))
        .applyInArrow(cells, "bucket long, pair long, word long, n long")
        .groupBy("bucket", "pair", "word")
        .agg(F.sum("n").alias("n"))
        .collect()  # bounded by the steps of the logarithms
    )
    chance = lambda step: 0.0 if step > 0 else 2.0 ** (step / 8)
    weights = mixture([(r.bucket, chance(r.pair), chance(r.word), r.n) for r in found], 1 / (kept_types + 1))

    def scores(key, block: pa.Table, told: pa.Table) -> pa.Table:
        counts = _counts(block["texts"].combine_chunks()[0].values, told, parts, kept=False)
        w = weights[_bucket(counts.before)]
        likely = w[:, 0] * counts.pair / np.maximum(counts.before, 1) + w[:, 1] * counts.word / max(tokens, 1)
        total = lambda x: np.add.reduceat(x, counts.first)
        n = np.diff(np.append(counts.first, len(counts.word)))
        return pa.table(
            {
                "doc_id": block["doc_ids"].combine_chunks()[0].values,
                "n_tokens": n,
                "n_known": total((counts.word > 0).astype(np.int64)),
                "train_tokens": np.full(len(n), tokens),
                "base_score": total(np.log10((counts.word + 1) / (tokens + types + 1))),
                "score": total(np.log10(likely + w[:, 2] / (types + 1))),
            }
        )

    return together(blocks, told).applyInArrow(
        scores, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
