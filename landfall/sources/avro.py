"""Avro datasets: reading, failure-safe writing and compaction.

Spark ships its Avro file format inside ``spark-sql``; addressing it by class
name works without the separate ``spark-avro`` package or the ``avro`` short
name being registered.

Writes never leave a target half-replaced:

* ``overwrite`` writes the new rows to a hidden staging folder next to the
  target and swaps it in only after every task succeeded, so a job that fails
  on bad data keeps the earlier output. Readers never move anything; between
  the two renames of a swap they read the earlier output where it lies.
* ``append`` relies on Spark's commit protocol: task output is promoted only
  when the whole job commits, so a failed append adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.sources import storage

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str, recursive: bool = False, schema: str | None = None) -> DataFrame:
    """The rows of an Avro dataset. While an overwrite is under way, these are the
    earlier ones."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(storage.current(spark, path))


def compact(df: DataFrame, num_files: int | None = 1) -> DataFrame:
    """Arrange ``df`` so that writing it produces ``num_files`` files.

    The work upstream of the write keeps its parallelism and only the final
    rows move; ``None`` leaves the partitioning alone and every task writes its
    own file. For several files, the rows are kept in a checkpoint, numbered
    and dealt out by their numbers, so no file stays empty as long as there
    are enough rows.
    """
    if num_files is None:
        return df
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    if num_files == 1:
        return df.repartition(1)
    kept = df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row")).checkpoint()
    in_part = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # the upper bits hold the partition
    numbered = kept.select("row", F.spark_partition_id().alias("part"), in_part.alias("at"))
    counts = numbered.groupBy("part").agg(F.count("*").alias("n"))  # a row per partition
    before = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    number = F.pmod(F.col("before") + F.col("at"), F.lit(num_files)).cast("int")
    return numbered.join(F.broadcast(before), "part").repartitionById(num_files, number).select("row.*")


@dataclass(frozen=True)
class WriteResult:
    path: str
    rows: int


def _writer(df: DataFrame, avro_schema: str | None, partition_by: str | None):
    w = df.write.format(AVRO_FORMAT)
    if partition_by:
        w = w.partitionBy(partition_by)
    if avro_schema:
        w = w.option("avroSchema", avro_schema)
    return w


def write_avro(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    num_files: int | None = 1,
    avro_schema: str | None = None,
    partition_by: str | None = None,
    mark: str | None = None,
) -> WriteResult:
    """Write ``df`` as Avro container files under ``path``.

    ``num_files`` fixes the number of output files (``None``: one per task).
    ``avro_schema`` (JSON) keeps a record name, namespace and docs in the file
    header; without it Spark names the record ``topLevelRecord``.  ``partition_by``
    names a column by whose values the files are split.  An overwrite can leave an empty file
    ``_<mark>`` in the folder, which comes into place together with the rows and tells
    a job that starts again what it has done.  Returns the number of rows written, counted while writing.
    """
    spark = df.sparkSession
    obs = Observation("landfall_write")
    out = compact(df, num_files).observe(obs, F.count(F.lit(1)).alias("rows"))
    if mode == "append":
        storage.restore_replaced(spark, path)
        _writer(out, avro_schema, partition_by).mode("append").save(path)
    elif mode == "overwrite":
        staging = storage.sibling(path, "staging")
        try:
            _writer(out, avro_schema, partition_by).mode("errorifexists").save(staging)
            if mark:
                storage.write_small_text(spark, f"{staging}/_{mark}", "")
            storage.swap_in(spark, staging, path)
        except Exception:
            storage.delete_own(spark, staging)
            raise
    else:
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    rows = obs.get.get("rows", 0)
    return WriteResult(path, int(rows))

