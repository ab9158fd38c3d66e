"""Shards of equal size for training workers.

Documents with equal texts form a group that stays together. By the rule of
the longest processing time, groups are dealt out from the largest to the
smallest, each to the shard that holds least so far.

Groups of one size are alike to that rule, so a heap deals out sizes with
their counts instead of single groups: what reaches the driver is a table of
sizes, bounded by rounding sizes to 12 significant bits. Spark then numbers the
groups of each size and gives them to the shards in that order.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.common import stage, text_key, text_of

#: Rows of one group or shard are numbered in so many parts at once.
PARTS = 512


def deal(sizes: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Deal out ``sizes`` (how many groups there are of each size) to shards.

    Returns rows (size, shard, first, last): groups number ``first`` up to but
    not including ``last`` of that size go to that shard. Equals handing out the
    groups one by one, largest first, to the least loaded shard: while many
    equal groups are left, every shard's full rounds are dealt at once.
    """
    heap = [(0, shard) for shard in range(shards)]
    rows = []
    for size in sorted(sizes, reverse=True):
        left, taken = sizes[size], [0] * shards
        spread = max(heap)[0] - heap[0][0]
        level = sum(-(-(heap[0][0] + spread - load) // size) for load, _ in heap)
        if left > level + shards:  # fill up to the fullest shard, then whole rounds
            rounds = (left - level) // shards
            top = heap[0][0] + spread
            loads = []
            for load, shard in heap:
                n = -(-(top - load) // size) + rounds
                taken[shard] += n
                left -= n
                loads.append((load + n * size, shard))
            heap = loads
            heapq.heapify(heap)
        for _ in range(left):
            load, shard = heap[0]
            taken[shard] += 1
            heapq.heapreplace(heap, (load + size, shard))
        first = 0
        for shard, n in enumerate(taken):
            if n:
                rows.append((size, shard, first, first + n))
            first += n
    return rows


def _rounded(size: Column) -> Column:
    """``size`` to 12 significant bits; sizes under 4096 stay exact."""
    step = F.pow(2.0, F.greatest(F.floor(F.log2(size.cast("double"))) - 11, F.lit(0))).cast("long")
    return (F.round(size / step) * step).cast("long")


def _numbered(rows: DataFrame, by: str, name: str, *order: str) -> DataFrame:
    """Number the rows of each value of ``by`` from 0 on, without a gap.

    Each value's rows are numbered in many parts; a small table of the parts'
    sizes says where each part begins.
    """
    parted = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    counts = parted.groupBy(by, "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(by).orderBy("part")) - F.col("n")
    begins = counts.select(by, "part", before.alias("begin"))
    own = F.row_number().over(Window.partitionBy(by, "part").orderBy(*order)) - 1
    return (
        parted.withColumn("own", own)
        .join(begins, [by, "part"])
        .withColumn(name, (F.col("begin") + F.col("own")).cast("long"))
        .drop("part", "own", "begin")
    )


def assign(docs: DataFrame, shards: int) -> DataFrame:
    """The shard of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``,
    ``shard`` and ``slot``, the document's place in its shard, from 0 without a
    gap. Missing texts count as empty, and all empty texts are one group.
    Repeated rows each get a slot. Other columns of ``docs`` are ignored.
    """
    text = text_of()
    rows = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            text_key().alias("key"),
        ),
        "document-sizes",
    )
    groups = stage(
        rows.groupBy("key").agg(F.sum("size").alias("total")).select("key", _rounded(F.col("total")).alias("total")),
        "text-groups",
    )
    sizes = {r["total"]: r["n"] for r in groups.groupBy("total").agg(F.count("*").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(deal(sizes, shards), "total long, shard int, first long, last long")
    numbered = _numbered(groups, "total", "number", "key").alias("g")
    inside = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    placed = numbered.join(plan, (F.col("g.total") == plan["total"]) & inside).select("key", "shard")
    dealt = stage(rows.join(placed, "key"), "dealt-documents")
    return _numbered(dealt, "shard", "slot", "key", "doc_id").drop("key")
