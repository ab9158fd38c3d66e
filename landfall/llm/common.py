"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.storage import new_run_folder
from landfall.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the cluster's shared work folder and
    read it back.

    Later steps then share one result that no lost executor can take away.
    """
    folder = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_of(column: str = "text") -> Column:
    """The text of a row; a missing text counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(column: str = "text") -> Column:
    """A 128-bit key that equal texts share."""
    return F.unhex(F.md5(text_of(column).cast("binary")))
