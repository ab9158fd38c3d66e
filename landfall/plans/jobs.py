"""The three load jobs: marker, positional and header layouts.

Each returns the strictly typed rows as a lazy DataFrame, so a feed can be queried
without being written. :func:`landfall.sources.avro.write_avro` writes them; a job
that fails keeps the target's earlier output.

Strictness: a malformed, too narrow or undecodable record fails the whole
job with an error naming the file and the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.avro_schema import RecordSchema, resolve_schema
from landfall.operators import header, line_records, markers, records, trim
from landfall.operators.fields import with_tokens
from landfall.operators.typing import apply_schema
from landfall.sources import text


def _schema(spark: SparkSession, schema: str | RecordSchema) -> RecordSchema:
    return schema if isinstance(schema, RecordSchema) else resolve_schema(spark, schema)


def read_marked(
    lines: DataFrame,
    schema: str | RecordSchema,
    header_prefix: str = markers.HEADER_PREFIX,
    trailer_prefix: str = markers.TRAILER_PREFIX,
    delimiter: str = "|",
    keep: list[str] | None = None,
    line_col: str = "line",
) -> DataFrame:
    """Marker layout: drop lines starting with either prefix anywhere in the
    input, split the rest and decode each line's last N fields.

    Needs only ``path`` and ``line``; every step is row-local, so the whole
    job is one scan-filter-project stage with no shuffle.
    """
    s = _schema(lines.sparkSession, schema)
    detail = markers.drop_marked(lines, header_prefix, trailer_prefix, line_col)
    parsed = with_tokens(detail, line_col, "tokens", delimiter)
    return apply_schema(parsed, s, align_side="right", keep=keep, text_col=line_col)


def read_marked_line_records(
    lines: DataFrame,
    schema: str | RecordSchema,
    header_prefix: str = markers.HEADER_PREFIX,
    trailer_prefix: str = markers.TRAILER_PREFIX,
    delimiter: str = "|",
    keep: list[str] | None = None,
) -> DataFrame:
    """Marker layout over whole records of files held one line per row
    (``path, byte_offset, line``): quoted fields may span lines, and no file
    is rebuilt as one string (see :mod:`landfall.operators.line_records`).
    A file that cannot be cut fails the job."""
    s = _schema(lines.sparkSession, schema)
    recs, bad = line_records.cut_line_records(lines, delimiter)
    # The message uses the per-file reason, an aggregate result, so no
    # filter over the records can be pushed below that aggregate and raise
    # for files that are fine.
    guard = bad.select(
        "path",
        F.raise_error(
            F.concat(F.lit("cannot cut records in "), F.col("path"), F.lit(": "), F.col("reason"))
        ).cast("string").alias("record"),
    )
    recs = recs.select("path", "record").unionByName(guard)
    detail = markers.drop_marked(recs, header_prefix, trailer_prefix, "record")
    parsed = with_tokens(detail, "record", "tokens", delimiter)
    return apply_schema(parsed, s, align_side="right", keep=keep, text_col="record")


def read_positional(
    files: DataFrame,
    schema: str | RecordSchema,
    h: int = 0,
    t: int = 0,
    align: str = "left",
    short_file: str = "keep",
    delimiter: str = "|",
    keep: list[str] | None = None,
) -> DataFrame:
    """Positional layout over whole files (``path, content``): cut each file
    into records honouring quoted newlines, drop its first ``h`` and last
    ``t`` records, keep N fields from the ``align`` side and decode them.

    Row-local per file (positions come from the cut itself), so there is no
    shuffle; a file must fit in one string.  A file that cannot be cut fails
    the job.
    """
    trim.check_counts(h, t, short_file)
    s = _schema(files.sparkSession, schema)
    cut = records.cut_records(files, delimiter=delimiter)
    cut = cut.withColumn(
        "records",
        F.when(F.col("records").isNotNull(), F.col("records")).otherwise(
            F.raise_error(F.concat(F.lit("cannot cut records in "), F.col("path")))
        ),
    )
    recs = cut.select(
        "path",
        F.size("records").cast("bigint").alias("n"),
        F.posexplode("records").alias("pos", "record"),
    )
    kept = trim.trim_records(recs, h, t, short_file)
    parsed = with_tokens(kept, "record", "tokens", delimiter)
    return apply_schema(parsed, s, align_side=align, keep=keep, text_col="record")


def read_positional_lines(
    lines: DataFrame,
    schema: str | RecordSchema,
    h: int = 0,
    t: int = 0,
    align: str = "left",
    short_file: str = "keep",
    delimiter: str = "|",
    keep: list[str] | None = None,
) -> DataFrame:
    """Positional layout over files held one line per row (``path,
    byte_offset, line``): records are lines in offset order.  No file is ever
    held as one string; see :func:`landfall.operators.trim.trim_lines`."""
    trim.check_counts(h, t, short_file)
    s = _schema(lines.sparkSession, schema)
    kept = trim.trim_lines(lines, h, t, short_file)
    parsed = with_tokens(kept, "line", "tokens", delimiter)
    return apply_schema(parsed, s, align_side=align, keep=keep)


def read_headered(
    lines: DataFrame,
    schema: str | RecordSchema,
    delimiter: str = "|",
    keep: list[str] | None = None,
    order_col: str = "byte_offset",
) -> DataFrame:
    """Header layout: each file loses its first non-blank line; blank lines
    are skipped; fields bind to the schema by position, short rows are padded
    with nulls, extra fields ignored, and empty fields are null."""
    s = _schema(lines.sparkSession, schema)
    data = header.skip_header(lines, order_col=order_col)
    parsed = with_tokens(data, "line", "tokens", delimiter)
    return apply_schema(parsed, s, align_side=None, keep=keep)


def read_headered_files(
    spark: SparkSession, paths: str | Sequence[str], schema: str | RecordSchema, delimiter: str = "|"
) -> DataFrame:
    """Header layout straight from text files of any size, which are read in parts;
    see :func:`read_headered` for the rules."""
    lines = text.scan_text_numbered_lines(spark, paths)
    data = lines.where(~header.is_blank(F.col("line")) & (F.col("line_no") > F.col("head")))
    return apply_schema(with_tokens(data, "line", "tokens", delimiter), _schema(spark, schema), align_side=None)


def read_positional_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | RecordSchema,
    h: int = 0,
    t: int = 0,
    align: str = "left",
    short_file: str = "keep",
    delimiter: str = "|",
) -> DataFrame:
    """Positional layout straight from text files of any size, which are read in parts
    and trimmed by line; see :func:`read_positional_lines` for the rules."""
    trim.check_counts(h, t, short_file)
    lines = text.scan_text_numbered_lines(spark, paths).withColumnRenamed("line_no", "pos")
    kept = with_tokens(trim.trim_records(lines, h, t, short_file), "line", "tokens", delimiter)
    return apply_schema(kept, _schema(spark, schema), align_side=align)


def apply_schema_of(
    rows: DataFrame,
    schema: str | RecordSchema,
    text_col: str = "line",
    align: str = "left",
    delimiter: str = "|",
    keep: list[str] | None = None,
) -> DataFrame:
    """Split ``text_col`` of every row and decode the first (``align="left"``)
    or last N fields strictly by ``schema``."""
    s = _schema(rows.sparkSession, schema)
    parsed = with_tokens(rows, text_col, "tokens", delimiter)
    return apply_schema(parsed, s, align_side=align, keep=keep, text_col=text_col)
