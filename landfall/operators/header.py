"""Header layout: the first non-blank line of each file is its header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.sources.storage import bounded_broadcast

BLANK = r"^\s*\z"


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK)


def header_keys(lines: DataFrame, path_col: str = "path", order_col: str = "byte_offset") -> DataFrame:
    """``(path, byte_offset)`` of each file's header line: its first line that
    is not empty or white space only.  A partial aggregation, so a file of any
    size contributes one row per task before the shuffle."""
    return (
        lines.where(~is_blank(F.col("line")))
        .groupBy(path_col)
        .agg(F.min(order_col).alias(order_col))
    )


def skip_header(lines: DataFrame, path_col: str = "path", order_col: str = "byte_offset") -> DataFrame:
    """Data lines of header-layout files: blank lines and each file's own
    header line removed.  Later copies of the header and ``#`` lines stay.

    The header keys (one per file) are written to the shared checkpoint
    folder and measured; when they fit the broadcast limit the anti join on
    ``(path, byte_offset)`` leaves the lines unshuffled, and beyond it that
    key spreads a big file's lines evenly over the shuffle.
    """
    data = lines.where(~is_blank(F.col("line")))
    keys = bounded_broadcast(header_keys(lines, path_col, order_col), [path_col])
    return data.join(keys, [path_col, order_col], "left_anti")
