"""Scans of raw delimited text files into the landing shapes.

``scan_text_lines`` gives one row per physical line (splittable, so a big file
is read by many tasks), ``scan_text_numbered_lines`` adds each line's place in its
file; ``scan_text_files`` gives one row per file with its
whole text (a file must fit in one string, but record cutting can then honour
quoted newlines and positions).  Paths may be files, folders or globs, given
as a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.operators.header import is_blank
from landfall.sources.storage import bounded_broadcast


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, line`` for every line of the files (order not kept)."""
    df = spark.read.text(_paths(paths))
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def scan_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, content`` with each file's whole text (empty files give no row)."""
    df = spark.read.text(_paths(paths), wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def _steady(spark: SparkSession) -> SparkSession:
    """A session with the same settings that always cuts files into the same parts.
    Otherwise the parts depend on how many cores the cluster has at the moment."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    if not own.conf.get("spark.sql.files.minPartitionNum", None):
        own.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    return own


def scan_text_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``path, line_no, line`` with each line's number in its file, from 0 on, and the
    file's number of lines ``n`` and its first line that isn't blank, ``head``.

    Big files are read in parts. A first pass counts the lines of each part, which
    gives the number of the part's first line; no file is read whole.
    """
    lines = _steady(spark).read.text(_paths(paths)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    parts = lines.groupBy("path", "part").agg(
        F.min("row").alias("first"),
        F.count("*").alias("lines"),
        F.min(F.when(~is_blank(F.col("line")), F.col("row"))).alias("filled"),
    )
    of_file = Window.partitionBy("path")
    before = F.sum("lines").over(of_file.orderBy("part")) - F.col("lines")
    parts = parts.select("*", before.alias("before"), F.sum("lines").over(of_file).alias("n"))
    head = F.min(F.col("before") + F.col("filled") - F.col("first")).over(of_file)
    parts = parts.select("path", "part", (F.col("before") - F.col("first")).alias("shift"), "n", head.alias("head"))
    numbered = lines.join(bounded_broadcast(parts, ["path"], 48), ["path", "part"])
    return numbered.select("path", (F.col("row") + F.col("shift")).alias("line_no"), "line", "n", "head")
