"""Typed scan of header-layout text under an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators import header
from landfall.operators.fields import with_fields


def scan_delimited(
    lines: DataFrame, names: list[str], delimiter: str = "|", keep: list[str] | None = None
) -> DataFrame:
    """Header feeds read as all-string columns ``names``: each file's header
    dropped and blank lines skipped, fields bound by position, extra fields
    ignored, missing or empty fields null.  A malformed line gives a row of
    nulls (the permissive behaviour of a delimited-text reader)."""
    keep = keep if keep is not None else ["path", "byte_offset"]
    data = with_fields(header.skip_header(lines), "line", "fields", delimiter)
    cols = []
    for i, n in enumerate(names):
        v = F.get(F.col("fields"), i)
        cols.append(F.when(v != "", v).alias(n))
    return data.select(*keep, *cols)
