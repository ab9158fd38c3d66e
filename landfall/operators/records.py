"""Whole files <-> ordered records and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import text


def cut_records(files: DataFrame, content_col: str = "content", delimiter: str = "|") -> DataFrame:
    """Add ``records``: the file's records in order (terminators removed, a
    leading byte-order mark dropped), null when the file cannot be cut
    (unclosed quote, text after a closing quote).  Row-local: no shuffle."""
    body = "__body"
    tok = "__rtokens"
    df = files.withColumn(body, text.strip_bom(F.col(content_col)))
    df = df.withColumn(tok, text.raw_record_tokens(F.col(body), delimiter))
    return df.select(
        *files.columns, text.records_from_tokens(F.col(body), F.col(tok)).alias("records")
    )


def explode_records(
    files: DataFrame, content_col: str = "content", delimiter: str = "|", keep: list[str] | None = None
) -> DataFrame:
    """One row per record: ``path, pos`` (0-based), ``n`` (records in the
    file) and ``record`` (its text).  Files that cannot be cut give no rows;
    quoted newlines do not end a record."""
    keep = keep if keep is not None else [c for c in files.columns if c not in (content_col,)]
    cut = cut_records(files, content_col, delimiter).where(F.col("records").isNotNull())
    return cut.select(
        *keep,
        F.size("records").cast("bigint").alias("n"),
        F.posexplode("records").alias("pos", "record"),
    ).select(*keep, F.col("pos").cast("bigint").alias("pos"), "n", "record")


def scan_lines(files: DataFrame, content_col: str = "content", keep: list[str] | None = None) -> DataFrame:
    """One row per physical line of each file: ``line_no`` (0-based) and
    ``line``.  Lines end at LF, CRLF or a lone CR, quotes ignored; a
    byte-order mark at the start is removed."""
    keep = keep if keep is not None else [c for c in files.columns if c != content_col]
    body = text.strip_bom(F.col(content_col))
    return files.select(*keep, F.posexplode(text.split_lines(body)).alias("line_no", "line")).select(
        *keep, F.col("line_no").cast("bigint").alias("line_no"), "line"
    )


def scan_files(lines: DataFrame, path_col: str = "path", order_col: str = "byte_offset") -> DataFrame:
    """Rebuild whole files from their lines: ``path, feed, content`` (lines in
    offset order joined by LF, no final terminator) and ``lines``.

    One row per file is the point of this operator, so each file's lines meet
    in one group; the aggregate carries only (offset, line) pairs and sorts
    them once per file.
    """
    return lines.groupBy(path_col).agg(
        F.first("feed").alias("feed"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct(order_col, "line"))), lambda x: x["line"]
            ),
            "\n",
        ).alias("content"),
        F.count(F.lit(1)).alias("lines"),
    )
