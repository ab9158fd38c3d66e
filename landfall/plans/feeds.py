"""Catalog-driven loads: run a feed by the job of its layout and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.avro_schema import RecordSchema, writer_schema
from landfall.plans import jobs
from landfall.sources import tables
from landfall.sources.avro import WriteResult, write_avro
from landfall.sources.catalog import FeedSpec, load_spec


def spec_of(spark: SparkSession, folder: str, feed: str) -> FeedSpec:
    return load_spec(tables.feed_specs(spark, folder), feed)


def feed_input(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """The feed's rows in its store: lines or whole files."""
    if spec.store == "feed_files":
        return tables.feed_files(spark, folder, spec.feed)
    return tables.feed_lines(spark, folder, spec.feed)


def read_feed(
    spark: SparkSession,
    folder: str,
    spec: FeedSpec,
    schema: RecordSchema | None = None,
    short_file: str = "keep",
    keep: list[str] | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Strictly typed rows of one feed, by its layout and store.  ``source``
    replaces the feed's rows in its store (e.g. a filtered subset)."""
    schema = schema or spec.schema(spark)
    data = source if source is not None else feed_input(spark, folder, spec)
    d = spec.delimiter or "|"
    if spec.layout == "marker":
        return jobs.read_marked(data, schema, spec.header_prefix, spec.trailer_prefix, d, keep)
    if spec.layout == "header":
        return jobs.read_headered(data, schema, d, keep)
    if spec.layout == "positional":
        h, t = spec.header_lines or 0, spec.trailer_lines or 0
        align = spec.align or "left"
        if spec.store == "feed_files":
            return jobs.read_positional(data, schema, h, t, align, short_file, d, keep)
        return jobs.read_positional_lines(data, schema, h, t, align, short_file, d, keep)
    raise ValueError(f"unknown layout {spec.layout!r} for feed {spec.feed}")


def load_feed(
    spark: SparkSession,
    folder: str,
    spec: FeedSpec,
    target_root: str,
    mode: str = "overwrite",
    num_files: int | None = 1,
    short_file: str = "keep",
) -> WriteResult:
    """Run one feed and write its target (``target_root/<spec.target>``).
    The Avro files carry the feed's record name, namespace and docs."""
    schema = spec.schema(spark)
    rows = read_feed(spark, folder, spec, schema=schema, short_file=short_file)
    return write_avro(
        rows, target_path(target_root, spec), mode=mode, num_files=num_files,
        avro_schema=writer_schema(spec.schema_json, schema),
    )


def target_path(target_root: str, spec: FeedSpec) -> str:
    return f"{target_root.rstrip('/')}/{spec.target}"
