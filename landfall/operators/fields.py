"""Splitting lines into fields, aligning widths and joining fields back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import text


def with_fields(
    df: DataFrame, line_col: str = "line", out: str = "fields", delimiter: str = "|"
) -> DataFrame:
    """Add ``out``: the quote-aware split of ``line_col`` (null when malformed).

    The raw tokens are computed in their own projection so the split regex
    runs once per line; Catalyst keeps that projection because the tokens
    are used twice.
    """
    tok = "__tokens"
    line = F.col(line_col)
    return df.withColumn(tok, text.raw_field_tokens(line, delimiter)).select(
        *[c for c in df.columns if c != out],
        text.fields_from_tokens(line, F.col(tok), delimiter).alias(out),
    )


def with_tokens(
    df: DataFrame, line_col: str = "line", out: str = "tokens", delimiter: str = "|"
) -> DataFrame:
    """Add ``out``: the raw (still quoted) field tokens of ``line_col``, null
    when the line is malformed.  Typed loads unquote only the fields they
    keep, with scalar expressions, so the whole path stays in generated
    code."""
    tok = "__tokens"
    line = F.col(line_col)
    return df.withColumn(tok, text.raw_field_tokens(line, delimiter)).select(
        *[c for c in df.columns if c != out],
        text.checked_tokens(line, F.col(tok), delimiter).alias(out),
    )


def keep_last(fields: Column, n: int) -> Column:
    """The last ``n`` fields when there are at least ``n``, else null."""
    return F.when(F.size(fields) >= n, F.slice(fields, -n, n))


def keep_first(fields: Column, n: int) -> Column:
    """The first ``n`` fields when there are at least ``n``, else null."""
    return F.when(F.size(fields) >= n, F.slice(fields, 1, n))


def align(fields: Column, n: int, side: str) -> Column:
    if side == "left":
        return keep_first(fields, n)
    if side == "right":
        return keep_last(fields, n)
    raise ValueError(f"align must be 'left' or 'right', not {side!r}")


def keep_fields(
    df: DataFrame, n: int = 3, side: str = "right", fields_col: str = "fields"
) -> DataFrame:
    """Rows of parsed fields with ``width`` and ``kept`` (null when too narrow);
    malformed rows (null fields) are left out."""
    f = F.col(fields_col)
    return df.where(f.isNotNull()).select(
        *[c for c in df.columns if c != fields_col],
        F.size(f).cast("int").alias("width"),
        align(f, n, side).alias("kept"),
    )


def join_fields(
    df: DataFrame,
    fields_col: str = "fields",
    out: str = "text",
    delimiter: str = "|",
    quote: str = "minimal",
) -> DataFrame:
    return df.withColumn(out, text.join_fields(F.col(fields_col), delimiter, quote))
