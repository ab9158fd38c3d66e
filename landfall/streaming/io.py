"""Streaming sources over landing folders and idempotent batch commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import storage
from landfall.sources.avro import AVRO_FORMAT, read_avro
from landfall.sources.tables import table_path

BATCH_PREFIX = "batch-"


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a table as they arrive: the part files of
    the folder ``<name>.parquet`` if there is one, else the files named
    ``<name>*.parquet`` in ``folder``.  The schema is taken from the files
    already there."""
    glob = f"{name}*.parquet"
    if storage.is_folder(spark, table_path(folder, name)):
        folder, glob = table_path(folder, name), "*.parquet"
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def commit_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = AVRO_FORMAT) -> bool:
    """Write one micro-batch's rows to ``folder/batch-<id>`` exactly once.

    The rows go to a hidden staging folder that is renamed into place, so a
    batch is either fully visible or absent.  A batch replayed after a
    restart finds its folder and is skipped.  Returns whether it wrote.
    """
    spark = df.sparkSession
    dest = batch_folder(folder, batch_id)
    if storage.exists(spark, dest):
        return False
    staging = storage.sibling(dest, "staging")
    try:
        df.write.format(fmt).save(staging)
    except Exception:
        storage.delete_own(spark, staging)
        raise
    if not storage.rename(spark, staging, dest):
        raise OSError(f"could not commit {dest}")
    return True


def read_batches(spark: SparkSession, folder: str, fmt: str = AVRO_FORMAT) -> DataFrame:
    """All committed batches of a ``commit_batch`` target."""
    if fmt == AVRO_FORMAT:
        return read_avro(spark, folder, recursive=True)
    return spark.read.format(fmt).option("recursiveFileLookup", "true").load(folder)


def run_available(writer, checkpoint: str):
    """Start a streaming write that processes everything available now and
    stops; progress is kept in ``checkpoint`` so a rerun resumes."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
