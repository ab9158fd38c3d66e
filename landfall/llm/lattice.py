"""Best segmentations of many words at once.

The words lie side by side in a matrix, a position a row, so that each step of
the forward and backward passes is done for all of them together.
"""

from __future__ import annotations

import numpy as np

#: Longer words are left to a search of their own.
LONGEST = 48
#: Words in a matrix.
WIDTH = 4096


def _utf8_length(chars: np.ndarray) -> np.ndarray:
    return 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF)


class Lattice:
    """Pieces as a tree of characters, each node with the id and score of its piece.

    Characters that are no piece become the ids in ``raw``, one for each of their
    bytes, with the score ``lowest``.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], raw: list[int], lowest: float):
        self.raw, self.lowest = np.array(raw, np.int32), lowest
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        edges = sorted((nodes[text[:-1]] << 21 | ord(text[-1]), node) for text, node in nodes.items() if node)
        self.edges, self.targets = np.array(edges, np.int64).reshape(-1, 2).T.copy()
        self.ids = np.zeros(len(nodes), np.int32)
        self.scores = np.full(len(nodes), -np.inf)
        for piece, (i, score) in pieces.items():
            self.ids[nodes[piece]], self.scores[nodes[piece]] = i, score
        self.deepest = max(map(len, pieces), default=1)

    def fits(self, word: str) -> bool:
        """Whether ``best`` can take the word."""
        return len(word) <= LONGEST and "\0" not in word

    def best(self, words: list[str]) -> list[tuple[bytes, float, float]]:
        """For each word the ids of its best segmentation as bytes, its score, and
        what the second best loses against it (infinite if there is none)."""
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        found: list[tuple[bytes, float, float]] = [(b"", 0.0, np.inf)] * len(words)
        for low in range(0, len(order), WIDTH):
            part = order[low : low + WIDTH]
            for i, own in zip(part, self._side_by_side([words[i] for i in part])):
                found[i] = own
        return found

    def _nodes(self, chars: np.ndarray, height: int) -> np.ndarray:
        """The tree's node for the text of each length (less one) from each position; 0 where no piece begins so."""
        width = chars.shape[1]
        flat = chars.ravel()
        deepest = min(self.deepest, height)  # no piece is longer than the longest word
        nodes = np.zeros((deepest, height, width), np.int32)
        at = np.flatnonzero(flat[: height * width])
        node = np.zeros(len(at), np.int64)
        for depth in range(deepest):
            key = node << 21 | flat[at + depth * width]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[edge] == key
            at, node = at[known], self.targets[edge[known]]
            nodes[depth].ravel()[at] = node
        return nodes

    def _side_by_side(self, words: list[str]) -> zip:
        width, lengths = len(words), np.array([len(w) for w in words])
        height, every = int(lengths.max()), np.arange(width)
        chars = np.zeros((height + self.deepest, width), np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        owner = np.repeat(every, lengths)
        chars[np.arange(len(letters)) - (np.cumsum(lengths) - lengths)[owner], owner] = letters
        nodes = self._nodes(chars, height)
        deepest = len(nodes)
        scores = self.scores[nodes]
        bare = (scores[0] == -np.inf) & (chars[:height] > 0)
        scores[0][bare] = self.lowest * _utf8_length(chars[:height][bare])

        before = np.full((height + 1, width), -np.inf)  # best score up to each position
        before[0] = 0.0
        last = np.zeros((height + 1, width), np.int64)  # length of the piece that ends there, less one
        for end in range(1, height + 1):
            n = min(end, deepest)
            ways = np.stack([before[end - 1 - d] + scores[d, end - 1 - d] for d in range(n)])
            last[end] = ways.argmax(0)
            before[end] = ways.max(0)
        after = np.full((height + deepest + 1, width), -np.inf)  # and from there on
        after[lengths, every] = 0.0
        for start in range(height - 1, -1, -1):
            ways = scores[:, start] + after[start + 1 : start + 1 + deepest]
            after[start] = np.maximum(after[start], ways.max(0))

        total = before[lengths, every]
        end, row, steps = lengths.copy(), every, []
        while len(row):
            depth = last[end[row], row]
            end[row] -= depth + 1
            at = end[row], row
            single = bare[at] & (depth == 0)
            steps.append((row, np.where(single, -chars[at], self.ids[nodes[(depth, *at)]])))
            scores[depth, end[row], row] = -np.inf  # what is left are pieces of other segmentations
            row = row[end[row] > 0]
        other = np.full(width, -np.inf)
        for depth in range(deepest):
            through = before[:height] + scores[depth] + after[depth + 1 : depth + 1 + height]
            np.maximum(other, through.max(0), out=other)

        rows, ids = (np.concatenate(x[::-1]) for x in zip(*steps))
        order = np.argsort(rows, kind="stable")
        rows, ids = rows[order], ids[order]
        if (single := ids < 0).any():
            count = np.ones(len(ids), np.int64)
            count[single] = _utf8_length(-ids[single])
            letters = np.frombuffer("".join(map(chr, -ids[single])).encode(), np.uint8)
            rows, ids, single = (np.repeat(x, count) for x in (rows, ids, single))
            ids[single] = self.raw[letters]
        data = ids.astype("<i4").tobytes()
        ends = (np.cumsum(np.bincount(rows, minlength=width)) * 4).tolist()
        own = [data[a:b] for a, b in zip([0, *ends], ends)]
        return zip(own, total.tolist(), np.maximum(total - other, 0.0).tolist())
