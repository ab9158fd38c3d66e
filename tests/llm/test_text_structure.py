"""Byte-level encoding, ranked search and periodic runs against plain versions, on
small rows made up here."""

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from landfall.llm import byte_pairs, ranked_search, repeats

SCHEMA = "doc_id long, text string, row string, `ids` int, lang string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "\n \n", "a  b\n\n\tc 日本 😀", "x" * 3000, "don't  stop\x1c\x85 1234 ²½", "ab " * 40, "A b a B"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["ka", "lo", "MI", "te", "ru2", "é", "san", "vel", "dor", "in"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[-1], texts[-1]]
    return [(i, t, "r", 3, None) for i, t in enumerate(texts)] + [(4, ODD[4], "r", 3, None)]


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_byte_pair_ids_equal_the_library_and_decode_to_the_text(spark, rows, reference):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).collect()
    got = sorted((r["row"]["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["data"])) for r in found)
    assert got == sorted((r[0], reference.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in rows)
    assert found[0]["row"].asDict().keys() == {"doc_id", "row", "ids", "lang"}
    assert byte_pairs.encode(docs.limit(0), RANKS).count() == 0


def test_long_matches_merge_like_short_ones(reference):
    rng = random.Random(2)
    own = byte_pairs.vocabulary(RANKS)
    texts = ["".join(rng.choices("abehtinsg", k=k)) for k in (2, 3, 255, 256, 257, 5000)] + ["a" * 4000]
    texts += ["".join(rng.choices("ab1!_' \n\r\x1c²é̀🙂　", k=rng.randint(0, 40))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text), text


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, k):
    held = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    held = {i: c for i, c in held.items() if c}
    n, length = len(held), sum(map(Counter.total, held.values()))
    df = Counter(t for c in held.values() for t in c)
    found = []
    for item, text in set(items):
        scores = []
        for i, counts in held.items():
            m = 10 + 90 * counts.total() * n // length
            score = 0
            for t in set(TERM.findall((text or "").translate(LOWER))) & counts.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_ranked_search_equals_scoring_every_document(spark, rows, monkeypatch):
    items = [(1, "ka te zz"), (1, "ka te zz"), (2, None), (3, "mi! SAN\nvel"), (4, "unknown"), (5, "日本"), (6, "ab a b")]
    unique = {r[0]: r for r in rows}.values()
    docs = spark.createDataFrame(list(unique), SCHEMA)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = plain_search([r[:2] for r in unique], items, 5)
    assert sorted(map(tuple, ranked_search.search(docs.repartition(3), queries, 5).collect())) == want
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 40)  # several passes
    monkeypatch.setattr(ranked_search, "AHEAD", 2)
    assert sorted(map(tuple, ranked_search.search(docs, queries, 5).collect())) == want
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at - period, end), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_trying_every_period():
    rng = random.Random(11)
    value = [rng.getrandbits(63) for _ in range(60)]
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 20)):
            letters, words = rng.choice([1, 2, 3, 50]), []
            while len(words) < rng.randint(0, 120):
                piece = rng.choices(range(letters), k=rng.randint(1, 14)) * rng.randint(1, 6)
                words += piece + piece[: rng.randint(0, len(piece))]
            texts.append(words)
        hashes = np.array([value[w] for t in texts for w in t], np.uint64)
        found = repeats.runs(hashes, np.cumsum([0, *map(len, texts)]))
        got = [[] for _ in texts]
        for text, *run in zip(*(x.tolist() for x in found)):
            got[text].append(tuple(run))
        assert got == [plain_runs(t) for t in texts]


def test_collapsed_texts_keep_the_first_period(spark, rows):
    more = [(900, "a b\tc " * 5 + "a x　y", "r", 1, None), (901, "go " * 6 + "on", "r", 1, None)]
    docs = spark.createDataFrame(rows + more, SCHEMA)
    found = {r["row"]["doc_id"]: r for r in repeats.find(docs).collect()}
    assert found[900]["collapsed"] == "a b c x　y" and [tuple(r) for r in found[900]["runs"]] == [(0, 16, 3)]
    assert found[901]["collapsed"] == "go on" and [tuple(r) for r in found[901]["runs"]] == [(0, 6, 1)]
    assert found[0]["collapsed"] == "" and found[0]["runs"] == []
    assert found[4]["collapsed"] == "a b c 日本 😀"
    assert repeats.find(docs).count() == len(rows) + 2 and repeats.find(docs.limit(0)).count() == 0
