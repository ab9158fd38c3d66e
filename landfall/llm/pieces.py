"""Encoding texts with a SentencePiece vocabulary, with the best few segmentations.

The best segmentation is always the model's own, as the sentencepiece library
gives it. The next best come from a lattice of the vocabulary's pieces, by their
log probabilities. Going forward, the best score up to each position is found;
going backward, these scores are an exact estimate for an A* search, which
therefore finds the segmentations in order of their score without a detour.
Characters that no piece covers become bytes, so decoding gives back every text
exactly.

A model made of merges scores its pieces by the turn in which they were merged.
Frequent pairs are merged first, so a piece's probability is taken as
proportional to one over its rank. Such a model's own segmentation need not be
the likeliest; one that is likelier counts as equally good, not as better.

No piece spans the border before a space, so a text's words can be segmented
apart from each other. The lattice takes all new words of many texts at once and
tells what each word's second best segmentation loses. Only the
words that lose least can differ in the text's best few, and only they are searched.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from bisect import insort
from collections.abc import Iterator
from functools import cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import text_of
from landfall.llm.lattice import Lattice

MARK = "▁"  # stands for a space in pieces
BEST = 3
#: Words that a task remembers; beyond that it forgets all but the quarter met most often.
#: Longer words than SHORT are kept for the texts at hand only: without spaces, a word can
#: be a whole paragraph.
REMEMBERED, SHORT = 400_000, 64

_WORD = re.compile(" *[^ ]+| +")


def log_probabilities(scores: list[float]) -> list[float]:
    """Log probabilities of pieces from a model's scores. Whole numbers are the
    ranks of merges; other scores are log probabilities already."""
    if any(score != int(score) for score in scores):
        return scores
    rank = np.empty(len(scores))
    rank[np.argsort(-np.array(scores), kind="stable")] = np.arange(1, len(scores) + 1)
    return (-np.log(rank) - np.log((1 / rank).sum())).tolist()


class Vocabulary:
    """The pieces of a SentencePiece model with their log probabilities, and a
    memory of segmented words. These are numbered; by number, arrays hold the ids of the
    model's own segmentation, its score, what the next best loses, and how often the word
    was met."""

    def __init__(self, model_file: str, best: int = BEST):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.model, self.best = model, best
        own = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = [b""] * model.get_piece_size()
        for i, score in zip(own, log_probabilities([model.get_score(i) for i in own])):
            piece = model.id_to_piece(i)
            if MARK in piece.lstrip(MARK):
                raise ValueError("pieces that hold a space after other characters are not supported")
            self.pieces[piece.replace(MARK, " ")] = (i, score)
            self.text[i] = piece.replace(MARK, " ").encode()
        if model.unk_id() in self.bytes:
            raise ValueError("the vocabulary has no pieces for single bytes")
        for b, i in enumerate(self.bytes):
            self.text[i] = bytes([b])
        #: Every beginning of a piece; those that are no piece themselves lead to None.
        self.begun: dict[str, tuple[int, float] | None] = {p[:i]: None for p in self.pieces for i in range(1, len(p))}
        self.begun.update(self.pieces)
        self.lowest = min(score for _, score in self.pieces.values()) - 10.0
        self.scores = np.full(len(self.text), self.lowest)
        for i, score in self.pieces.values():
            self.scores[i] = score
        self.lattice = Lattice(self.pieces, self.bytes, self.lowest)
        self.words: dict[str, int] = {}
        self.long: list[str] = []
        self.ids, self.ends = np.zeros(0, "<i4"), np.zeros(1, np.int64)
        self.score, self.loss, self.met = np.zeros(0), np.zeros(0), np.zeros(0, np.int64)

    def search(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations of a word with their scores, best first."""
        begun, n = self.begun, len(word)
        reach = [0.0] + [-1e300] * n  # the best score up to each position
        arcs: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(n + 1)]
        for start in range(n):
            base = reach[start]
            if word[start] not in self.pieces:
                raw = tuple(self.bytes[b] for b in word[start].encode())
                arcs[start + 1].append((start, self.lowest * len(raw), raw))
                reach[start + 1] = max(reach[start + 1], base + self.lowest * len(raw))
            for end in range(start + 1, n + 1):
                piece = begun.get(word[start:end], 0)
                if piece:
                    arcs[end].append((start, piece[1], piece[:1]))
                    if base + piece[1] > reach[end]:
                        reach[end] = base + piece[1]
                elif piece == 0:
                    break
        # Every open state is the end of at least one segmentation with just its
        # estimate, so a state behind the best few of them can be left out.
        found, order, ahead = [], 0, [-reach[n]]
        queue = [(-reach[n], 0, n, 0.0, None)]
        while queue and len(found) < self.best:
            total, _, at, behind, path = heapq.heappop(queue)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-total, tuple(ids)))
                continue
            carried = False
            for start, score, ids in arcs[at]:
                cost = -(reach[start] + score + behind)
                if not carried and cost - total < 1e-6:
                    carried = True  # the same segmentation, one piece further
                elif len(ahead) < self.best or cost < ahead[-1]:
                    insort(ahead, cost)
                    del ahead[self.best :]
                else:
                    continue
                order += 1
                heapq.heappush(queue, (cost, order, start, score + behind, (ids, path)))
        return found

    def own(self, words: list[str]) -> list[list[int]]:
        """The model's own segmentations of words that follow a space."""
        found = self.model.encode([w.replace(MARK, self._stand_in(w)) if MARK in w else w for w in words])
        for i, word in enumerate(words):
            if not word:
                found[i] = [self.pieces[" "][0]]
            elif MARK in word:
                other, mark = ([self.bytes[b] for b in c.encode()] for c in (self._stand_in(word), MARK))
                ids, at = found[i], 0
                while at < len(ids):
                    if ids[at : at + len(other)] == other:
                        ids[at : at + len(other)] = mark
                        at += len(mark)
                    else:
                        at += 1
        return found

    def _stand_in(self, word: str) -> str:
        """A character that neither the word nor any piece holds. The model takes
        the mark itself for a space, so this one is encoded in its place."""
        return next(c for c in map(chr, range(0xE000, 0xF900)) if c not in word and c not in self.begun)

    def _learn(self, words: list[str]) -> None:
        """Segment words that follow a space, and remember them."""
        if not words:
            return
        own = self.own(words)
        ends = np.cumsum([0, *map(len, own)])
        flat = np.fromiter(chain.from_iterable(own), "<i4", ends[-1])
        scores = np.add.reduceat(self.scores[flat], ends[:-1])
        data = flat.tobytes()
        spaced = [" " + w for w in words]
        fits = [self.lattice.fits(w) for w in spaced]
        likeliest = iter(self.lattice.best([w for w, fit in zip(spaced, fits) if fit]))
        others = []
        for word, fit, a, b in zip(words, fits, (4 * ends).tolist(), (4 * ends[1:]).tolist()):
            ids = data[a:b]
            if fit:
                best, other, loss = next(likeliest)
                if best == ids:
                    other -= loss
            else:
                other = next((s for s, way in self.search(" " + word) if array("i", way).tobytes() != ids), -math.inf)
            others.append(other)
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends[1:]])
        self.score = np.concatenate([self.score, scores])
        self.loss = np.concatenate([self.loss, np.maximum(scores - others, 0.0)])
        self.met = np.concatenate([self.met, np.zeros(len(words), np.int64)])

    def _forget_long(self) -> None:
        """Forget the long words, which have the last numbers."""
        for word in self.long:
            del self.words[word]
        n, self.long = len(self.words), []
        self.ids, self.ends = self.ids[: self.ends[n]], self.ends[: n + 1]
        self.score, self.loss, self.met = self.score[:n], self.loss[:n], self.met[:n]

    def _keep_frequent(self, most: int) -> None:
        """Forget all words but the ``most`` that were met most often."""
        kept = np.zeros(len(self.words), bool)
        kept[np.argsort(-self.met, kind="stable")[:most]] = True
        self.words = {word: i for i, word in enumerate(compress(self.words, kept.tolist()))}
        lengths = np.diff(self.ends)
        self.ids, self.ends = self.ids[np.repeat(kept, lengths)], np.append(0, np.cumsum(lengths[kept]))
        self.score, self.loss, self.met = self.score[kept], self.loss[kept], self.met[kept] // 2

    def _others(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The next best segmentations of a word, with what they lose."""
        i = self.words[word]
        score, best = float(self.score[i]), tuple(self.ids[self.ends[i] : self.ends[i + 1]].tolist())
        return [(max(0.0, score - s), ids) for s, ids in self.search(" " + word) if ids != best][: self.best - 1]

    def encode_all(self, texts: list[str]) -> Iterator[tuple[bytes, float, list[dict]]]:
        """For each text the ids of the model's own segmentation, its score, and the next
        best ones as changes to it: ``length`` ids from ``at`` on are replaced by
        ``ids``."""
        parts = []
        for text in texts:
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                parts.append([w[1:] for w in _WORD.findall(" " + text)])  # a word takes all spaces before it
            else:
                parts.append(text.split(" ") if text else [])
        self._forget_long()
        used = set().union(*parts)
        new = used.difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            self._keep_frequent(max(0, min(REMEMBERED // 4, REMEMBERED - len(used))))
            new = used.difference(self.words)
        self.long = sorted(w for w in new if len(w) > SHORT)
        self._learn(sorted(new.difference(self.long)) + self.long)
        ends = np.cumsum([0, *map(len, parts)])
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(parts)), np.int64, ends[-1])
        self.met += np.bincount(numbers, minlength=len(self.words))
        return map(self._encode, parts, np.split(numbers, ends[1:-1]))

    def _encode(self, parts: list[str], numbers: np.ndarray) -> tuple[bytes, float, list[dict]]:
        if not parts:
            return b"", 0.0, []
        first = self.ends[numbers]
        lengths = self.ends[numbers + 1] - first
        at = np.cumsum(lengths) - lengths
        ids = self.ids[np.repeat(first - at, lengths) + np.arange(at[-1] + lengths[-1])]
        score = float(sum(self.score[numbers].tolist()))
        some = np.argsort(self.loss[numbers], kind="stable")[: self.best - 1].tolist()
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for i in some:
            own_others = self._others(parts[i])
            changed = [(lost + own, (*path, (i, new))) for lost, path in ways for own, new in own_others]
            ways = heapq.nsmallest(self.best, ways + changed)
        others = []
        for lost, path in ways[1:]:
            changes = [
                {"at": int(at[i]), "length": int(lengths[i]), "ids": list(new)}
                for i, new in sorted(path)
            ]
            others.append({"score": score - lost, "changes": changes})
        return ids.tobytes(), score, others

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@cache
def vocabulary(model_file: str, best: int) -> Vocabulary:
    """The vocabulary of this process, which keeps its memory from task to task."""
    return Vocabulary(model_file, best)


OTHERS = "array<struct<score:double,changes:array<struct<at:int,length:int,ids:array<int>>>>>"


def encode(docs: DataFrame, model_file: str, best: int = BEST) -> DataFrame:
    """Encode every document: its columns without ``text`` in the struct ``row``,
    ``ids`` and ``score`` of the model's own segmentation, the next best as ``others``,
    and ``exact``, whether decoding the ids gives back the text.

    Missing texts count as empty and have no ids. Repeated rows are encoded one
    by one. Other columns pass through whatever their names.
    """
    columns = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*(docs[f"`{c}`"] for c in columns)).alias("row"), text_of().alias("text"))
    schema = f"row {packed.schema['row'].dataType.simpleString()}, ids array<int>, score double, others {OTHERS}, exact boolean"
    change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    others_type = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_words = vocabulary(model_file, best)
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch = whole.slice(low, 500)
                ids, scores, others, exact = [], [], [], []
                texts = batch["text"].to_pylist()
                for text, (own, score, more) in zip(texts, own_words.encode_all(texts)):
                    flat = np.frombuffer(own, "<i4")
                    ids.append(flat)
                    scores.append(score)
                    others.append(more)
                    exact.append(own_words.decode(flat.tolist()) == text)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"],
                        pa.ListArray.from_arrays(pa.array(ends), flat),
                        pa.array(scores, pa.float64()),
                        pa.array(others, others_type),
                        pa.array(exact, pa.bool_()),
                    ],
                    ["row", "ids", "score", "others", "exact"],
                )

    return packed.mapInArrow(run, schema)
