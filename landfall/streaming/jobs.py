"""Streaming feed jobs.

Every job takes a streaming DataFrame of arriving landing rows, a target and
a checkpoint folder, processes what is available and returns when done
(``availableNow``); running it again later resumes from the checkpoint
without losing or repeating rows.  Bad data in a strict job stops the stream
with an error naming the file; batches committed before stay written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.avro_schema import RecordSchema
from landfall.plans import items, jobs, quarantine, reports
from landfall.plans.evolving import Layouts, read_evolving
from landfall.sources.avro import AVRO_FORMAT, read_avro
from landfall.sources.catalog import FeedSpec, list_feeds
from landfall.functions.avro_schema import resolve_schema
from landfall.operators.typing import typed_columns
from landfall.streaming.io import commit_batch, read_batches, run_available


def _file_sink(rows: DataFrame, target: str, checkpoint: str) -> DataFrame:
    writer = rows.writeStream.format(AVRO_FORMAT).option("path", target).outputMode("append")
    run_available(writer, checkpoint)
    # The sink's metadata log makes readers see committed batches only.
    return read_avro(rows.sparkSession, target)


def stream_marked(lines: DataFrame, spec: FeedSpec, schema: RecordSchema, target: str, checkpoint: str) -> DataFrame:
    """Marker feed lines as they land -> typed Avro rows (stateless)."""
    src = lines.where(F.col("feed") == spec.feed)
    rows = jobs.read_marked(src, schema, spec.header_prefix, spec.trailer_prefix, spec.delimiter or "|")
    return _file_sink(rows, target, checkpoint)


def stream_positional(files: DataFrame, spec: FeedSpec, schema: RecordSchema, target: str, checkpoint: str) -> DataFrame:
    """Whole positional files as they land -> typed Avro rows.  Each file is
    cut and trimmed on its own, so this is stateless too."""
    src = files.where(F.col("feed") == spec.feed)
    rows = jobs.read_positional(
        src, schema, spec.header_lines or 0, spec.trailer_lines or 0, spec.align or "left",
        delimiter=spec.delimiter or "|",
    )
    return _file_sink(rows, target, checkpoint)


def stream_headered(lines: DataFrame, spec: FeedSpec, schema: RecordSchema, target: str, checkpoint: str) -> DataFrame:
    """Header feed lines as files land; each micro-batch holds whole files,
    so each file's own header is found within its batch."""
    src = lines.where(F.col("feed") == spec.feed)

    def batch(df: DataFrame, batch_id: int) -> None:
        commit_batch(jobs.read_headered(df, schema, spec.delimiter or "|"), target, batch_id)

    run_available(src.writeStream.foreachBatch(batch), checkpoint)
    return read_batches(lines.sparkSession, target)


def stream_quarantine_marked(
    lines: DataFrame, specs: DataFrame, target_root: str, quarantine_path: str, work: str, checkpoint: str
) -> DataFrame:
    """Marker feeds as they land: good rows appended to each feed's target,
    bad lines to the quarantine; bad data never stops the stream."""
    spark = lines.sparkSession
    feeds = {f.feed: f for f in list_feeds(specs.where(F.col("layout") == "marker"))}
    schemas = {}

    def batch(df: DataFrame, batch_id: int) -> None:
        stage = f"{work}/classified"
        cls = quarantine.classify_marked(df, specs)
        cols = ["feed", "path", "byte_offset", "line", "kept", "reason", "field"]
        commit_batch(cls.select(*cols), stage, batch_id, fmt="parquet")
        saved = spark.read.parquet(f"{stage}/batch-{batch_id:012d}")
        bad = saved.where(F.col("reason").isNotNull()).select(
            "path", "byte_offset", "feed", "line", "reason", "field"
        )
        commit_batch(bad, quarantine_path, batch_id)
        for name in sorted(r.feed for r in saved.select("feed").distinct().collect()):
            spec = feeds[name]
            if name not in schemas:
                schemas[name] = resolve_schema(spark, spec.schema_json)
            good = saved.where((F.col("feed") == name) & F.col("reason").isNull())
            rows = good.select(*typed_columns(schemas[name], F.col("kept")))
            commit_batch(rows, f"{target_root.rstrip('/')}/{spec.target}", batch_id)

    run_available(lines.writeStream.foreachBatch(batch), checkpoint)
    return read_batches(spark, quarantine_path)


def stream_trailer_check(
    lines: DataFrame, files: DataFrame, specs: DataFrame, verdicts: str, checkpoint: str
) -> DataFrame:
    """Trailer verdicts as files land in either store, one per file."""
    spark = lines.sparkSession

    def from_lines(df: DataFrame, batch_id: int) -> None:
        v = reports.trailer_counts_marker(df, specs).unionByName(
            reports.trailer_counts_positional_lines(df, specs)
        )
        commit_batch(v, f"{verdicts}/lines", batch_id, fmt="parquet")

    def from_files(df: DataFrame, batch_id: int) -> None:
        commit_batch(reports.trailer_counts_positional_files(df, specs), f"{verdicts}/files", batch_id, fmt="parquet")

    run_available(lines.writeStream.foreachBatch(from_lines), f"{checkpoint}/lines")
    run_available(files.writeStream.foreachBatch(from_files), f"{checkpoint}/files")
    return read_batches(spark, verdicts, fmt="parquet")


def stream_item_changes(lines: DataFrame, layouts: Layouts, table: str, checkpoint: str) -> DataFrame:
    """Merge change files into the stored item table as they land, and return the
    current items. Each batch is one run of the table, so a batch that is repeated
    after a restart changes nothing."""
    stored = items.item_table(lines.sparkSession, table)

    def batch(df: DataFrame, batch_id: int) -> None:
        stored.merge(read_evolving(df, layouts), batch_id)

    run_available(lines.writeStream.foreachBatch(batch), checkpoint)
    return items.current_items(stored)
