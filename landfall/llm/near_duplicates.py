"""Groups of near-duplicate documents.

Two texts are near duplicates when their multisets of five-word shingles have
a weighted Jaccard similarity of at least 0.8. Signatures that agree in a
place with just that probability are cut into bands; texts that share a band
are compared exactly, and links join into groups.

The signatures follow BagMinHash: each shingle's weight range is covered by
doubling intervals, each with a Poisson process of its own whose points carry
a signature place and a weight mark. Points above a text's weight don't
count. A process is followed only until no later point could matter, so a
shingle that occurs a thousand times costs about as much as ten single ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import stage, text_key, text_of
from landfall.llm.components import components
from landfall.llm.words import GOLDEN, hash_words, mix, multiset_similarity, row_ranges, shingle

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts at the least similarity share one of 30 bands of 5 places with
#: probability 1 - (1 - 0.8**5)**30, all but 7 in a million.
BANDS = 30
PLACES = 5
BLOCK = 500
POINTS = 1000
#: A text is sent out once for so many of its pairs.
PAIRS = 1000
STRIDE = np.array([GOLDEN])  # as an array, so that products wrap around silently


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit values."""
    return ((bits >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def signature(shingles: np.ndarray, places: int = BANDS * PLACES) -> np.ndarray:
    """The BagMinHash signature of a multiset of shingle hashes: the identity of
    the earliest point in each place."""
    value, count = np.unique(shingles, return_counts=True)
    seeds, rates, below, weight = [value], [np.ones(len(value))], [np.zeros(len(value))], [count]
    low = 1
    while (more := count > low).any():  # the interval (low, 2 * low]
        seeds.append(mix(value[more] + np.uint64(low) * STRIDE))
        rates.append(np.full(more.sum(), float(low)))
        below.append(rates[-1])
        weight.append(count[more])
        low *= 2
    seed, rate, floor, top = map(np.concatenate, (seeds, rates, below, weight))
    time = np.zeros(len(seed))
    first = np.full(places, np.inf)
    identity = np.zeros(places, np.uint64)
    step = 0
    while len(seed):
        # Few processes must fill all places: take more points of each at once.
        steps = np.arange(step + 1, step + 2 + POINTS // len(seed), dtype=np.uint64)
        step += len(steps)
        points = mix(seed[:, None] + steps * GOLDEN)
        times = time[:, None] + np.cumsum(-np.log(_uniform(points)), axis=1) / rate[:, None]
        which = mix(points ^ GOLDEN)
        places_of = (which % np.uint64(places)).astype(np.int64)
        good = times < first[places_of]
        if low > 1:
            good &= floor[:, None] + np.ceil(_uniform(mix(which)) * rate[:, None]) <= top[:, None]
        at, place, point = times[good], places_of[good], points[good]
        order = np.argsort(-at, kind="stable")  # of several in one place, the earliest is written last
        first[place[order]] = at[order]
        identity[place[order]] = point[order]
        time = times[:, -1]
        going = time < first.max()
        seed, rate, floor, top, time = seed[going], rate[going], floor[going], top[going], time[going]
    return identity


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salt = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for start, stop in row_ranges(batch["text"]):
            part = batch.slice(start, stop - start)
            words = hash_words(part["text"])
            rows, bands = [], []
            for i in range(len(part)):
                found = shingle(words.hashes[words.first[i] : words.first[i + 1]], SHINGLE_WORDS)
                if len(found):
                    total = salt
                    for column in signature(found).reshape(BANDS, PLACES).T:
                        total = mix(total * GOLDEN + column)
                    rows.append(i)
                    bands.append(total)
            keys = part["key"].take(pa.array(np.repeat(np.array(rows, np.int64), BANDS)))
            flat = np.concatenate(bands).view(np.int64) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat), keys], ["band", "key"])


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in row_ranges(batch["text_a"], 1 << 20):
            part = batch.slice(start, stop - start)
            a, b = hash_words(part["text_a"]), hash_words(part["text_b"])
            found = [
                multiset_similarity(
                    shingle(a.hashes[a.first[i] : a.first[i + 1]], SHINGLE_WORDS),
                    shingle(b.hashes[b.first[i] : b.first[i + 1]], SHINGLE_WORDS),
                )
                for i in range(len(part))
            ]
            yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(found, pa.float64())], ["a", "b", "s"])


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose shingle multisets are similar enough. The pairs of a text that has
    very many are dealt out over copies of it, so that they don't meet in one task."""
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / PAIRS).cast("int").alias("copies")).where(F.col("copies") > 1)
    copies = F.coalesce("copies", F.lit(1))
    a = texts.withColumnsRenamed({"key": "a", "text": "text_a"}).join(many, "a", "left")
    a = a.select("a", "text_a", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    b = texts.withColumnsRenamed({"key": "b", "text": "text_b"})
    return (
        pairs.join(many, "a", "left")
        .select("a", "b", F.pmod(F.hash("b"), copies).alias("copy"))
        .join(a, ["a", "copy"])
        .join(b, "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_similarities, "a binary, b binary, s double")
        .where(F.col("s") >= SIMILARITY)
        .select("a", "b")
    )


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared elements of every two sets, by multiplying their incidence matrix
    with itself, a range of elements at a time."""
    sizes = [len(x) for x in sets]
    values, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    number = np.cumsum(count > 1) - 1  # what only one set has is never shared
    several = count[element] > 1
    owner, element = owner[several], number[element[several]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        a, b = np.searchsorted(element, (low, low + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], element[a:b] - low] = 1
        shared += part @ part.T
    return shared


def _numbered(shingles: np.ndarray) -> np.ndarray:
    """A multiset as a set: the n-th occurrence of a shingle is an element of its own."""
    ordered = np.sort(shingles)
    at = np.arange(len(ordered))
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return mix(ordered + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64) * STRIDE)


def _spanning_links(table: pa.Table) -> pa.Table:
    """Compare all texts of a block with each other, and return enough links to
    connect those that are connected."""
    keys = table["key"].combine_chunks()
    sets = []
    for start, stop in row_ranges(texts := table["text"].combine_chunks()):
        words = hash_words(texts[start:stop])
        sets += [
            _numbered(shingle(words.hashes[a:b], SHINGLE_WORDS)) for a, b in zip(words.first[:-1], words.first[1:])
        ]
    sizes = np.array([len(x) for x in sets])
    shared = _overlaps(sets)
    near = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared)
    a, b, waiting = [], [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        stack = [root] if waiting[root] else []
        waiting[root] = False
        while stack:
            at = stack.pop()
            new = np.flatnonzero(near[at] & waiting)
            waiting[new] = False
            a += [at] * len(new)
            b += new.tolist()
            stack += new.tolist()
    take = lambda rows: keys.take(pa.array(rows, pa.int64()))
    return pa.table({"a": take(a), "b": take(b)})


def groups(docs: DataFrame) -> DataFrame:
    """The group of every text that has a near duplicate: ``key`` (of the text,
    see ``text_key``) and ``group``, the smallest key in it.

    Candidates are texts that share a band. First, each is compared with the
    smallest one in its band, which settles most groups of copies. Bands whose
    texts these links, taken together, leave in several groups are then compared in full, in blocks of
    bounded size: a matrix product gives all similarities of a block, and only
    the links that connect it are returned. So no link between candidates is
    lost, and no band becomes a list of all its pairs.
    """
    texts = docs.select(text_key().alias("key"), text_of().alias("text"))
    bands = stage(texts.mapInArrow(_bands, "band long, key binary"), "bands")
    several = stage(
        bands.groupBy("band")
        .agg(F.min("key").alias("least"), F.max("key").alias("most"))
        .where(F.col("least") != F.col("most"))
        .select("band", "least"),
        "bands-of-several",
    )
    shared = stage(bands.join(several, "band").select("band", "key", "least").distinct(), "shared-bands")
    # Copies of a text go before the join, which would bring them together.
    texts = stage(texts.dropDuplicates(["key"]).join(shared.select("key").distinct(), "key"), "candidate-texts")
    pairs = shared.where(F.col("key") != F.col("least")).select(F.col("least").alias("a"), F.col("key").alias("b"))
    links = stage(_similar(stage(pairs.distinct(), "pairs"), texts), "links")
    settled = components(links).select(F.col("node").alias("key"), F.col("component").alias("group"))

    grouped = stage(
        shared.join(settled, "key", "left").select("band", "key", F.coalesce("group", "key").alias("group")), "grouped"
    )
    members = F.struct(F.count("*"), F.bit_xor(F.xxhash64("key")), F.sum(F.xxhash64("key") % (1 << 40)))
    open_bands = (
        grouped.groupBy("band")
        .agg(F.count("*").alias("n"), members.alias("members"), F.min("group").alias("g"), F.max("group").alias("h"))
        .where(F.col("g") != F.col("h"))
        .groupBy("members")  # bands with the same texts need one comparison
        .agg(F.min("band").alias("band"), F.min("n").alias("n"))
        .select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    own = F.pmod(F.hash("key"), F.col("blocks"))
    blocks = (
        grouped.join(open_bands, "band")
        .select("band", "key", own.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
        .select("band", "key", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
    )
    more = (
        blocks.join(texts, "key").groupBy("band", "i", "j").applyInArrow(_spanning_links, "a binary, b binary").distinct()
    )
    found = components(links.unionByName(more))
    return found.select(F.col("node").alias("key"), F.col("component").alias("group"))


def classes(docs: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` among its equal and near-duplicate texts) and ``class_size``.

    Repeated rows count one by one. Missing texts count as empty, and empty
    texts form one class. A class without any ``doc_id`` has a null id. Texts of
    fewer than five words are compared by all their words. Other columns of
    ``docs`` are ignored.
    """
    keyed = stage(docs.select("doc_id", text_key().alias("key")), "document-keys")
    per_text = keyed.groupBy("key").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    joined = stage(
        per_text.join(groups(docs), "key", "left").select("key", "id", "n", F.coalesce("group", "key").alias("group")),
        "text-groups",
    )
    per_group = joined.groupBy("group").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    of_text = joined.join(per_group, "group").select("key", "class_id", "class_size")
    return keyed.join(of_text, "key").select("doc_id", "class_id", "class_size")


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of every class, with its own columns: that of the smallest
    ``doc_id``, and of the smallest text key among those."""
    columns = docs.columns
    keyed = docs.select(F.struct(*(docs[f"`{c}`"] for c in columns)).alias("row"), "doc_id", text_key().alias("key"))
    per_text = keyed.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    found = groups(docs)
    chosen = (
        per_text.join(found, "key", "left")
        .groupBy(F.coalesce("group", "key").alias("group"))
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("best"))
        .select("best.key", F.col("best.doc_id").alias("id"))
    )
    kept = keyed.join(chosen, (keyed["key"] == chosen["key"]) & keyed["doc_id"].eqNullSafe(chosen["id"]), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")
