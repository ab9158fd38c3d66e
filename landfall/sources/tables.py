"""Readers for the landing-zone tables.

The landing zone is described by these tables, each a Parquet dataset:

* ``feed_specs``  the job catalog, one row per feed.
* ``feed_lines``  physical lines of line-oriented files: path, byte_offset,
  line, feed.  A file's lines ordered by byte_offset are the file.
* ``feed_files``  whole files: path, content, feed.
* ``deliveries``  the transfer log.
* ``feed_layouts``  dated schemas of feeds whose layout changes over time.
* ``change_lines``  the lines of those feeds, as in ``feed_lines``.

Readers take the folder holding the tables; filters and projections applied
by callers are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread(df: DataFrame, tasks: int | None) -> DataFrame:
    """Spread the rows of a scan over ``tasks`` tasks, or leave it as it is for None.

    Worth asking for when a table is stored as a few large row groups: parsing
    is CPU-bound and row-local, but a scan has no more tasks than row groups.
    Rows are dealt in turn by their place in the scan, which is the same each time it
    is read. A plain ``repartition`` would sort all rows of a task first, in memory.
    """
    if tasks is None:
        return df
    return df.repartitionById(tasks, F.pmod(F.monotonically_increasing_id(), F.lit(tasks)).cast("int"))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def feed_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_specs")


def feed_lines(spark: SparkSession, folder: str, feed: str | None = None, tasks: int | None = None) -> DataFrame:
    df = read_table(spark, folder, "feed_lines")
    return spread(df if feed is None else df.where(df.feed == feed), tasks)


def feed_files(spark: SparkSession, folder: str, feed: str | None = None, tasks: int | None = None) -> DataFrame:
    df = read_table(spark, folder, "feed_files")
    return spread(df if feed is None else df.where(df.feed == feed), tasks)


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def feed_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_layouts")


def change_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_lines")
