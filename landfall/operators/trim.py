"""Per-file trimming of leading (header) and trailing (trailer) records.

A file of ``n`` records keeps positions ``h`` .. ``n-t-1`` when ``h + t < n``.
A file too short for that (``n <= h + t``) passes through untrimmed under
``short_file="keep"`` and yields nothing under ``short_file="drop"``.
Trimming never crosses files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.storage import bounded_broadcast

SHORT_FILE_MODES = ("keep", "drop")


def check_counts(h, t, short_file: str = "keep") -> None:
    for name, v in (("header count", h), ("trailer count", t)):
        if isinstance(v, int) and v < 0:
            raise ValueError(f"{name} must not be negative, got {v}")
    if short_file not in SHORT_FILE_MODES:
        raise ValueError(f"short_file must be one of {SHORT_FILE_MODES}, not {short_file!r}")


def check_catalog_counts(specs: DataFrame) -> None:
    """Reject negative counts held in a catalog before any data is read."""
    bad = specs.where((F.col("header_lines") < 0) | (F.col("trailer_lines") < 0)).select("feed").collect()
    if bad:
        raise ValueError(f"negative header or trailer count for feeds {sorted(r.feed for r in bad)}")


def keep_position(pos: Column, n: Column, h, t, short_file: str = "keep") -> Column:
    """Predicate for a record at ``pos`` of a file of ``n`` records.  ``h`` and
    ``t`` are ints or per-row columns (null counts as 0)."""
    check_counts(h, t, short_file)
    h = F.coalesce(F.lit(h) if isinstance(h, int) else h, F.lit(0))
    t = F.coalesce(F.lit(t) if isinstance(t, int) else t, F.lit(0))
    trimmable = h + t < n
    inside = (pos >= h) & (pos < n - t)
    if short_file == "keep":
        return ~trimmable | inside
    return trimmable & inside


def trim_records(records: DataFrame, h=0, t=0, short_file: str = "keep") -> DataFrame:
    """Trim exploded records (columns ``pos`` and ``n``, as produced by
    :func:`landfall.operators.records.explode_records`).  Each row already
    knows its position and its file's size, so this is a plain filter."""
    return records.where(keep_position(F.col("pos"), F.col("n"), h, t, short_file))


def _edge_keys(keys: DataFrame, k: int, path_col: str, order_col: str, last: bool) -> DataFrame:
    order = F.col(order_col).desc() if last else F.col(order_col).asc()
    w = Window.partitionBy(path_col).orderBy(order)
    # row_number() <= k is planned as a per-partition top-k before the
    # shuffle, so at most k keys per file and task are exchanged.
    return keys.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).select(
        path_col, order_col
    )


def trim_lines(
    lines: DataFrame,
    h: int = 0,
    t: int = 0,
    short_file: str = "keep",
    path_col: str = "path",
    order_col: str = "byte_offset",
) -> DataFrame:
    """Trim files held one line per row (a line's position is the rank of its
    ``order_col`` within its file), without reading any file as one string.

    Only the keys of the at most ``h + t`` lines to drop per file are
    computed (bounded per-file top-k plus a per-file count, both partially
    aggregated before any shuffle).  They are removed with an anti join on
    ``(path, offset)``.  The drop set is written to the shared checkpoint
    folder and measured first: when it fits the broadcast limit the lines are
    never shuffled; beyond it the join key spreads even a very large file
    evenly over the shuffle.
    """
    check_counts(h, t, short_file)
    if h == 0 and t == 0:
        return lines
    keys = lines.select(path_col, order_col)
    parts = []
    if h > 0:
        parts.append(_edge_keys(keys, h, path_col, order_col, last=False))
    if t > 0:
        parts.append(_edge_keys(keys, t, path_col, order_col, last=True))
    drop = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if short_file == "keep":
        long_files = keys.groupBy(path_col).agg(F.count(F.lit(1)).alias("__n")).where(
            F.col("__n") > h + t
        )
        drop = drop.join(long_files.select(path_col), path_col, "left_semi")
    # Under "drop", a short file's lines are all among its first h and last t.
    drop = bounded_broadcast(drop, [path_col])
    return lines.join(drop, [path_col, order_col], "left_anti")


def trim_lines_by_column(
    lines: DataFrame,
    h_col: str,
    t_col: str,
    max_h: int,
    max_t: int,
    short_file: str = "keep",
    path_col: str = "path",
    order_col: str = "byte_offset",
) -> DataFrame:
    """:func:`trim_lines` with each row carrying its file's ``h`` and ``t``
    (columns, e.g. from the feed catalog), so one plan trims files of many
    feeds.  ``max_h`` and ``max_t`` bound the counts and size the per-file
    top-k."""
    check_counts(max_h, max_t, short_file)
    if max_h == 0 and max_t == 0:
        return lines
    h = F.coalesce(F.col(h_col), F.lit(0))
    t = F.coalesce(F.col(t_col), F.lit(0))
    keys = lines.select(path_col, order_col, h.alias("__h"), t.alias("__t"))
    parts = []
    for k, col, last in ((max_h, "__h", False), (max_t, "__t", True)):
        if k > 0:
            order = F.col(order_col).desc() if last else F.col(order_col).asc()
            w = Window.partitionBy(path_col).orderBy(order)
            ranked = keys.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k)
            parts.append(ranked.where(F.col("__rn") <= F.col(col)).select(path_col, order_col))
    drop = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if short_file == "keep":
        long_files = (
            keys.groupBy(path_col)
            .agg(F.count(F.lit(1)).alias("__n"), F.max(F.col("__h") + F.col("__t")).alias("__ht"))
            .where(F.col("__n") > F.col("__ht"))
        )
        drop = drop.join(long_files.select(path_col), path_col, "left_semi")
    drop = bounded_broadcast(drop, [path_col])
    return lines.join(drop, [path_col, order_col], "left_anti")
