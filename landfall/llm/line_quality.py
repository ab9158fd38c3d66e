"""Quality of documents from labels of their lines.

A linear-chain conditional random field labels each line good or bad. A line's
evidence is its own form and that of its neighbours, and lines influence each
other through the chain. The share of good lines, weighted by length and taken
from the forward-backward marginals, is the document's quality.

The field is fitted to labelled documents, whose label holds for all their
lines. Only the text counts; language, source and ids are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import text_key, text_of
from landfall.llm.words import hash_words, joined_bytes, row_ranges

#: Different labelled texts the field is fitted to, as many of each label at most.
TRAINING_DOCUMENTS = 3000
STEPS = 300
PENALTY = 1e-3


class Field(NamedTuple):
    """Weights of the features for "good", and of the chain's transitions."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # the last one stands alone
    transition: np.ndarray  # from, to


def _count(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[end] - sums[start]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of several texts, their lengths in bytes plus one,
    and where each text's lines begin. An empty text has one empty line."""
    data, at = joined_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(at, breaks, side="right") - 1
    start = np.concatenate([at[:-1], breaks + 1])
    end = np.concatenate([at[1:], breaks])
    text = np.concatenate([np.arange(len(at) - 1), owner])
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    ends = np.sort(np.rec.fromarrays([np.concatenate([np.arange(len(at) - 1), owner]), end]), order=["f0", "f1"])
    end = ends["f1"].astype(np.int64)
    first = np.searchsorted(text, np.arange(len(at)))

    words = hash_words(texts)
    w0, w1 = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    n_words = np.maximum(w1 - w0, 1)
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    near = same.copy()
    near[2:] |= words.hashes[2:] == words.hashes[:-2]
    size = np.maximum(end - start, 1)
    kinds = np.zeros(256, np.int64)
    kinds[65:91], kinds[97:123], kinds[48:58] = 1, 2, 3
    kinds[[ord(c) for c in "#*$%&|<>@^~_=+{}[]\\/"]] = 4
    kinds[[ord(c) for c in "!?"]] = 5
    kinds[[ord(c) for c in ".,;:"]] = 6
    kind = kinds[data]
    share = [_count(kind == k, start, end) / size for k in (1, 3, 4, 5, 6)]
    own = np.column_stack(
        [
            *share,
            _count(same, w0, w1) / n_words,
            _count(near, w0, w1) / n_words,
            np.log1p(size),
            np.log1p(w1 - w0),
            np.minimum(size / n_words, 40.0),
            (w1 == w0).astype(float),
        ]
    )
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before[:, :7], after[:, :7]]), size.astype(float), first


def marginals(
    evidence: np.ndarray, ends: np.ndarray, transition: np.ndarray, worth: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once, a line of each at a time.

    Chain ``i`` has the lines from ``ends[i]`` up to ``ends[i + 1]``. Returns each
    line's probability of being good, and the expected transitions, each chain
    weighted by its ``worth``.
    """
    lengths = np.diff(ends)
    step = np.exp(transition)
    emit = np.stack([np.exp(-np.maximum(evidence, 0)), np.exp(np.minimum(evidence, 0))], 1)
    ahead, back, scale = np.empty_like(emit), np.ones_like(emit), np.empty(len(emit))
    order = np.argsort(-lengths, kind="stable")
    begin, sizes = ends[:-1][order], lengths[order]
    live = [begin[: np.searchsorted(-sizes, -i, side="left")] + i for i in range(int(lengths.max()))]
    for i, at in enumerate(live):
        state = emit[at] if not i else (ahead[at - 1] @ step) * emit[at]
        scale[at] = state.sum(1)
        ahead[at] = state / scale[at][:, None]
    pairs = np.zeros((2, 2))
    weight = worth[order]
    for at in reversed(live[1:]):
        onward = emit[at] * back[at] / scale[at][:, None]
        back[at - 1] = onward @ step.T
        pairs += step * ((ahead[at - 1] * weight[: len(at), None]).T @ onward)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


def fit(features: list[np.ndarray], labels: list[int]) -> Field:
    """Fit the field by gradient steps on the likelihood of the labels; both
    labels weigh the same, and each document counts once."""
    lines = np.vstack(features)
    middle, spread = lines.mean(0), lines.std(0) + 1e-6
    x = [np.hstack([(f - middle) / spread, np.ones((len(f), 1))]) for f in features]
    count = np.bincount(labels, minlength=2)
    worth = np.array([1 / (2 * max(1, count[y]) * len(f)) for f, y in zip(features, labels)])
    theta = np.zeros(x[0].shape[1] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    rows, ends = np.vstack(x), np.cumsum([0, *map(len, x)])
    target = np.repeat(np.array(labels, float), np.diff(ends))
    long = np.repeat(worth, np.diff(ends))
    lengths = np.diff(ends)
    for t in range(1, STEPS + 1):
        evidence = rows @ theta[:-4]
        good, pairs = marginals(evidence, ends, theta[-4:].reshape(2, 2), worth)
        seen = np.zeros((2, 2))
        for y in (0, 1):
            seen[y, y] = (worth * (lengths - 1))[np.array(labels) == y].sum()
        gradient = np.concatenate([rows.T @ (long * (target - good)), (seen - pairs).ravel()]) - PENALTY * theta
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        theta += 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return Field(middle, spread, theta[:-4], theta[-4:].reshape(2, 2))


def _training_texts(docs: DataFrame, labels: DataFrame) -> list[pa.Array]:
    """Different texts of labels 0 and 1. They are chosen by their keys, so only the
    chosen ones are moved."""
    quality = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    keys = docs.select("doc_id", text_key().alias("key")).join(quality, "doc_id")
    chosen = []
    for label in (0, 1):
        different = keys.where(F.col("quality") == label).groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        chosen += [(r["doc_id"], bytes(r["key"]), label) for r in different.orderBy("key").limit(TRAINING_DOCUMENTS).collect()]
    wanted = docs.sparkSession.createDataFrame(chosen, "doc_id long, key binary, label int")
    own = docs.join(F.broadcast(wanted), "doc_id").where(text_key() == F.col("key")).select("label", "key", "text").toArrow()
    own = own.group_by(["label", "key"], use_threads=False).aggregate([("text", "first")]).sort_by([("label", "ascending"), ("key", "ascending")])
    return [own.filter(pc.equal(own["label"], label))["text_first"].combine_chunks() for label in (0, 1)]


def learn(docs: DataFrame, labels: DataFrame, usable: Column) -> Field | None:
    """Fit the field to labelled documents for which ``usable`` holds; None
    without documents of both labels."""
    texts_of = _training_texts(docs.where(usable).select("doc_id", text_of().alias("text")), labels)
    features, found = [], []
    for label, texts in enumerate(texts_of):
        for low, high in row_ranges(texts):
            rows, _, first = line_features(texts[low:high])
            features += [rows[a:b] for a, b in zip(first[:-1], first[1:])]
        found += [label] * len(texts)
    return fit(features, found) if len(set(found)) == 2 else None


def score(docs: DataFrame, field: Field | None) -> DataFrame:
    """The quality of every document, from 0 to 1: ``doc_id`` and ``score``.

    Missing texts count as empty and are judged as one empty line. Repeated rows
    are scored alike. Other columns are ignored. Without a field, every score is
    one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = []
            for low, high in row_ranges(batch["text"]):
                if own is None:
                    scores += [0.5] * (high - low)
                    continue
                rows, size, first = line_features(batch["text"][low:high])
                evidence = (rows - own.middle) / own.spread @ own.weights[:-1] + own.weights[-1]
                good, _ = marginals(evidence, first, own.transition, np.ones(high - low))
                scores += (np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1])).tolist()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", text_of().alias("text")).mapInArrow(run, "doc_id long, score double")
