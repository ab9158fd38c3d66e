"""The item table kept from change feeds, and its history.

A change holds an item's whole state; ``op`` ``D`` deletes the item. Changes of an item
are ordered by their second, then by where they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.plans.evolving import PLACE
from landfall.sources.latest import LatestTable

ORDER = ["changed_s", *PLACE]
VALUES = ["title", "qty", "price", "grade"]
#: Seconds of an item's history that are put in order together.
CHUNK = 86_400


def item_table(spark: SparkSession, folder: str) -> LatestTable:
    """The stored table of items' latest changes."""
    return LatestTable(spark, folder, ["item_id"], ORDER)


def current_items(table: LatestTable) -> DataFrame:
    """Items that aren't deleted, as their latest change left them."""
    alive = table.read().where(~F.col("op").eqNullSafe("D"))
    return alive.select("item_id", "changed_s", *VALUES)


def _beside(rows: DataFrame, value: Column, ahead: bool) -> DataFrame:
    """Add ``beside``: ``value`` of the item's next or previous row.

    An item's rows are ordered within chunks of time, and only the rows at a chunk's
    edge are passed on to the next chunk, so no task orders all rows of a hot item.
    """
    rows = rows.withColumn("own", F.struct(value.alias("v"))).checkpoint()  # read twice below
    inside = Window.partitionBy("item_id", "chunk").orderBy("changed_s")
    across = Window.partitionBy("item_id").orderBy("chunk")
    edge = (F.min_by if ahead else F.max_by)("own", "changed_s").alias("edge")
    edges = rows.groupBy("item_id", "chunk").agg(edge)
    edges = edges.select("item_id", "chunk", (F.lead if ahead else F.lag)("edge").over(across).alias("carried"))
    near = (F.lead if ahead else F.lag)("own").over(inside)
    rows = rows.withColumn("near", near).join(edges, ["item_id", "chunk"])
    return rows.withColumn("beside", F.coalesce("near", "carried")["v"]).drop("own", "near", "carried")


def item_periods(changes: DataFrame) -> DataFrame:
    """Periods of validity: ``item_id``, ``valid_from_s``, ``valid_to_s`` (exclusive, null
    while it lasts) and the item's values. Neighbouring periods of equal values are one."""
    last = F.max_by(F.struct("op", *VALUES), F.struct(*ORDER)).alias("last")
    rows = changes.groupBy("item_id", "changed_s").agg(last).select("item_id", "changed_s", "last.*")
    state = F.when(~F.col("op").eqNullSafe("D"), F.struct(*VALUES))  # null: there is no such item
    rows = rows.withColumn("state", state).withColumn("chunk", F.floor(F.col("changed_s") / CHUNK))
    turns = _beside(rows, F.col("state"), ahead=False).where(~F.col("state").eqNullSafe(F.col("beside"))).drop("beside")
    ended = _beside(turns, F.col("changed_s"), ahead=True).where(F.col("state").isNotNull())
    return ended.select("item_id", F.col("changed_s").alias("valid_from_s"), F.col("beside").alias("valid_to_s"), *VALUES)
