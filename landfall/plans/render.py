"""Rendering typed rows back into a header-layout delimited feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import text


def field_text(c: Column) -> Column:
    """A value as feed text: strings as they are, booleans ``true``/``false``,
    numbers as decimal text that decodes back to the same value (Spark's
    shortest round-trip form), null as null (an empty field)."""
    return c.cast("string")


def feed_lines_of(rows: DataFrame, delimiter: str = "|") -> DataFrame:
    """``line`` per row: the row's columns in order, minimally quoted."""
    arr = F.array(*[field_text(F.col(f"`{c}`")) for c in rows.columns])
    return rows.select(text.join_fields(arr, delimiter, "minimal").alias("line"))


def header_line(names: list[str], delimiter: str = "|") -> str:
    out = []
    for n in names:
        if any(ch in n for ch in (delimiter, '"', "\r", "\n")):
            n = '"' + n.replace('"', '""') + '"'
        out.append(n)
    return delimiter.join(out)


def render_headered(rows: DataFrame, folder: str, delimiter: str = "|", num_files: int = 1) -> str:
    """Write ``rows`` as a header-layout feed under ``folder``: every output
    file starts with a header of the column names, then one minimally quoted
    line per row.

    Rows are spread over ``num_files`` buckets; each bucket is written by one
    task as one file (``bucket=<i>/`` sub-folders when ``num_files > 1``), with
    its header sorted first.
    """
    spark = rows.sparkSession
    body = feed_lines_of(rows, delimiter)
    head = header_line(rows.columns, delimiter)
    if num_files == 1:
        lines = body.select(F.lit(1).alias("_k"), "line").unionByName(
            spark.createDataFrame([(0, head)], "_k int, line string")
        )
        lines.repartition(1).sortWithinPartitions("_k").select("line").write.text(folder)
        return folder
    k = num_files
    data = body.select(F.pmod(F.xxhash64("line"), F.lit(k)).cast("int").alias("bucket"), F.lit(1).alias("_k"), "line")
    heads = spark.range(k).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("_k"), F.lit(head).alias("line"))
    out = data.unionByName(heads).repartition(k, "bucket").sortWithinPartitions("bucket", "_k")
    out.write.partitionBy("bucket").text(folder)
    return folder
