"""Marker layout: header and trailer lines recognised by a text prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_PREFIX = '"H'
TRAILER_PREFIX = '"T'


def is_marked(line: Column, header_prefix, trailer_prefix) -> Column:
    """True when the raw line starts with either prefix (exact characters,
    case-sensitive, before any splitting).  Prefixes may be strings or
    per-row columns; a null prefix matches nothing."""
    h = F.coalesce(line.startswith(header_prefix), F.lit(False))
    t = F.coalesce(line.startswith(trailer_prefix), F.lit(False))
    return h | t


def drop_marked(
    lines: DataFrame,
    header_prefix: str = HEADER_PREFIX,
    trailer_prefix: str = TRAILER_PREFIX,
    line_col: str = "line",
) -> DataFrame:
    """Lines that are neither header nor trailer lines, wherever they sit.

    A plain filter: it sits directly on the scan and needs no shuffle.
    Blank lines are kept (they are detail lines).
    """
    return lines.where(~is_marked(F.col(line_col), header_prefix, trailer_prefix))


def drop_marked_by_catalog(lines: DataFrame, specs: DataFrame, line_col: str = "line") -> DataFrame:
    """``drop_marked`` over many marker feeds at once, each with the prefixes
    from its catalog entry.  The catalog has one row per feed, so it is
    broadcast and the lines are never shuffled."""
    prefixes = specs.where(F.col("layout") == "marker").select(
        "feed", F.col("header_prefix").alias("_hp"), F.col("trailer_prefix").alias("_tp")
    )
    joined = lines.join(F.broadcast(prefixes), "feed")
    kept = joined.where(~is_marked(F.col(line_col), F.col("_hp"), F.col("_tp")))
    return kept.select(*lines.columns)
