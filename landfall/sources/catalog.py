"""The feed catalog: one job specification per feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.avro_schema import RecordSchema, resolve_schema


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    layout: str
    store: str
    schema_json: str
    target: str
    delimiter: str = "|"
    header_lines: int | None = None
    trailer_lines: int | None = None
    header_prefix: str | None = None
    trailer_prefix: str | None = None
    align: str | None = None

    def schema(self, spark: SparkSession) -> RecordSchema:
        return resolve_schema(spark, self.schema_json)


def load_spec(specs: DataFrame, feed: str) -> FeedSpec:
    """The catalog entry of one feed (a single small row)."""
    rows = specs.where(F.col("feed") == feed).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"feed {feed!r} is not in the catalog exactly once")
    r = rows[0].asDict()
    return FeedSpec(**{k: r.get(k) for k in FeedSpec.__dataclass_fields__})


def list_feeds(specs: DataFrame) -> list[FeedSpec]:
    """Every catalog entry.  The catalog holds one row per feed, so it is
    small by construction; jobs iterate over it to plan per-feed writes."""
    return [
        FeedSpec(**{k: r.asDict().get(k) for k in FeedSpec.__dataclass_fields__})
        for r in specs.orderBy("feed").collect()
    ]
