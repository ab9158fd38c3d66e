"""Ready-to-run jobs over a landing-zone folder.

Every function takes ``(spark, folder)`` where ``folder`` holds the landing
tables (``feed_specs``, ``feed_lines``, ``feed_files``, ``deliveries``) and
returns a DataFrame.  Jobs that write (loads, quarantines, compaction) put
their output in a fresh run folder under the shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import decode as dec
from landfall.operators import header, markers, records, trim
from landfall.operators.fields import join_fields, keep_fields, with_fields
from landfall.plans import delimited, evolving, feeds, items, jobs, posts, reports
from landfall.sources import storage, tables
from landfall.functions.avro_schema import writer_schema
from landfall.sources.avro import read_avro, write_avro

# Feeds the single-feed jobs run on by default: the hot marker feed, a clean
# whole-file positional feed, a clean header feed and a line-held positional
# feed.
MARKER_FEED = "posts_hub"
POSITIONAL_FEED = "orders_f01"
HEADER_FEED = "reads_m01"
POSITIONAL_LINES_FEED = "orders_b01"
DELIVERY_FEED = "posts_r01"


def _layout_lines(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    specs = tables.feed_specs(spark, folder).where(F.col("layout") == layout).select("feed")
    return tables.feed_lines(spark, folder).join(F.broadcast(specs), "feed", "left_semi")


def _positional_files(spark: SparkSession, folder: str) -> DataFrame:
    specs = tables.feed_specs(spark, folder).where(
        (F.col("layout") == "positional") & (F.col("store") == "feed_files")
    ).select("feed", "header_lines", "trailer_lines")
    trim.check_catalog_counts(specs)
    return tables.feed_files(spark, folder).join(F.broadcast(specs), "feed")


def _load_one(spark: SparkSession, folder: str, feed: str, name: str, **kw) -> DataFrame:
    spec = feeds.spec_of(spark, folder, feed)
    run = storage.new_run_folder(spark, name)
    res = feeds.load_feed(spark, folder, spec, f"{run}/out", **kw)
    return read_avro(spark, res.path)


# ---- scans -----------------------------------------------------------------


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return records.scan_lines(tables.feed_files(spark, folder).select("path", "content"))


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    return records.scan_files(tables.feed_lines(spark, folder))


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.explode_records(tables.feed_files(spark, folder).select("path", "content"))


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    spec = feeds.spec_of(spark, folder, HEADER_FEED)
    names = spec.schema(spark).names
    return delimited.scan_delimited(_layout_lines(spark, folder, "header"), names)


# ---- filters ---------------------------------------------------------------


def drop_marked(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.feed_lines(spark, folder)
    kept = markers.drop_marked_by_catalog(lines, tables.feed_specs(spark, folder))
    return kept.select("path", "byte_offset", "feed", "line")


def skip_header(spark: SparkSession, folder: str) -> DataFrame:
    data = header.skip_header(_layout_lines(spark, folder, "header"))
    return data.select("path", "byte_offset", "feed", "line")


def _trimmed(spark: SparkSession, folder: str, use_h: bool, use_t: bool, short_file: str) -> DataFrame:
    files = _positional_files(spark, folder)
    recs = records.explode_records(files, keep=["path", "header_lines", "trailer_lines"])
    h = F.col("header_lines") if use_h else 0
    t = F.col("trailer_lines") if use_t else 0
    return trim.trim_records(recs, h, t, short_file).select("path", "pos", "record")


def trim_head(spark: SparkSession, folder: str) -> DataFrame:
    return _trimmed(spark, folder, True, False, "keep")


def trim_tail(spark: SparkSession, folder: str) -> DataFrame:
    return _trimmed(spark, folder, False, True, "keep")


def trim_records(spark: SparkSession, folder: str, short_file: str = "keep") -> DataFrame:
    return _trimmed(spark, folder, True, True, short_file)


# ---- fields ----------------------------------------------------------------


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.feed_lines(spark, folder).select("path", "byte_offset", "line")
    return with_fields(lines).select("path", "byte_offset", "fields")


def keep_last_fields(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    parsed = with_fields(tables.feed_lines(spark, folder).select("path", "byte_offset", "line"))
    return keep_fields(parsed.drop("line"), n, "right")


def keep_first_fields(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    parsed = with_fields(tables.feed_lines(spark, folder).select("path", "byte_offset", "line"))
    return keep_fields(parsed.drop("line"), n, "left")


def join_fields_query(spark: SparkSession, folder: str, quote: str = "minimal") -> DataFrame:
    parsed = with_fields(tables.feed_lines(spark, folder).select("path", "byte_offset", "line"))
    ok = parsed.where(F.col("fields").isNotNull())
    return join_fields(ok, quote=quote).select("path", "byte_offset", "text")


def apply_schema(spark: SparkSession, folder: str) -> DataFrame:
    spec = feeds.spec_of(spark, folder, POSITIONAL_LINES_FEED)
    lines = tables.feed_lines(spark, folder, spec.feed)
    # Every line but the first and last of each file: trimming one header and
    # one trailer line, with files of two lines or fewer yielding nothing.
    return jobs.read_positional_lines(lines, spec.schema_json, 1, 1, "left", "drop")


# ---- decoders --------------------------------------------------------------


def _header_fields(spark: SparkSession, folder: str, min_width: int) -> DataFrame:
    data = header.skip_header(_layout_lines(spark, folder, "header"))
    parsed = with_fields(data.select("path", "byte_offset", "line"))
    return parsed.where(F.col("fields").isNotNull() & (F.size("fields") >= min_width))


def _marker_fields(spark: SparkSession, folder: str) -> DataFrame:
    kept = markers.drop_marked_by_catalog(tables.feed_lines(spark, folder), tables.feed_specs(spark, folder))
    parsed = with_fields(kept.select("path", "byte_offset", "line"))
    return parsed.where(F.col("fields").isNotNull() & (F.size("fields") >= 3))


def _decoded_field(df: DataFrame, text, decoder, with_valid: bool = True) -> DataFrame:
    value, valid = decoder(text)
    cols = [text.alias("text"), value.alias("value")]
    if with_valid:
        cols.append(valid.alias("valid"))
    return df.select("path", "byte_offset", *cols)


def decode_string(spark: SparkSession, folder: str) -> DataFrame:
    df = _marker_fields(spark, folder)
    return df.select("path", "byte_offset", F.element_at("fields", -2).alias("value"))


def decode_long(spark: SparkSession, folder: str) -> DataFrame:
    df = _marker_fields(spark, folder)
    return _decoded_field(df, F.element_at("fields", -1), dec.decode_long)


def decode_int(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_field(_header_fields(spark, folder, 2), F.get("fields", 1), dec.decode_int)


def decode_double(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_field(_header_fields(spark, folder, 3), F.get("fields", 2), dec.decode_double)


def decode_float(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_field(_header_fields(spark, folder, 4), F.get("fields", 3), dec.decode_float)


def decode_boolean(spark: SparkSession, folder: str) -> DataFrame:
    df = _header_fields(spark, folder, 5)
    return _decoded_field(df, F.get("fields", 4), dec.decode_boolean, with_valid=False)


def decode_union(spark: SparkSession, folder: str) -> DataFrame:
    df = _header_fields(spark, folder, 7)
    b = F.get("fields", 5)
    battery, battery_valid = dec.decode_union(b, "int")
    site, _ = dec.decode_union(F.get("fields", 6), "string")
    return df.select(
        "path", "byte_offset", b.alias("battery_text"), battery.alias("battery"),
        battery_valid.alias("battery_valid"), site.alias("site"),
    )


# ---- catalog ---------------------------------------------------------------


# ---- reports ---------------------------------------------------------------


def field_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.field_width_profile(tables.feed_lines(spark, folder))


def decode_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.decode_error_counts(tables.feed_lines(spark, folder), tables.feed_specs(spark, folder))


def file_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.file_record_counts(tables.feed_files(spark, folder))


def check_trailer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.check_trailer_counts(
        tables.feed_lines(spark, folder), tables.feed_files(spark, folder), tables.feed_specs(spark, folder)
    )


def reconcile_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reconcile_deliveries(
        tables.deliveries(spark, folder), tables.feed_lines(spark, folder), tables.feed_files(spark, folder)
    )


def late_deliveries(spark: SparkSession, folder: str, lag_days: int = 2) -> DataFrame:
    return reports.late_deliveries(tables.deliveries(spark, folder), lag_days)


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_files(tables.feed_lines(spark, folder), tables.feed_files(spark, folder))


# ---- loads -----------------------------------------------------------------


def ingest_marked(spark: SparkSession, folder: str, feed: str = MARKER_FEED) -> DataFrame:
    return _load_one(spark, folder, feed, "ingest_marked")


def ingest_positional(spark: SparkSession, folder: str, feed: str = POSITIONAL_FEED) -> DataFrame:
    return _load_one(spark, folder, feed, "ingest_positional")


def ingest_headered(spark: SparkSession, folder: str, feed: str = HEADER_FEED) -> DataFrame:
    return _load_one(spark, folder, feed, "ingest_headered")


def ingest_positional_lines(spark: SparkSession, folder: str, feed: str = POSITIONAL_LINES_FEED) -> DataFrame:
    return _load_one(spark, folder, feed, "ingest_positional_lines")


def ingest_positional_drop_short(spark: SparkSession, folder: str, feed: str = POSITIONAL_FEED) -> DataFrame:
    return _load_one(spark, folder, feed, "ingest_positional_drop_short", short_file="drop")


def ingest_marked_records(spark: SparkSession, folder: str, feed: str = MARKER_FEED) -> DataFrame:
    spec = feeds.spec_of(spark, folder, feed)
    lines = tables.feed_lines(spark, folder, feed).select("path", "byte_offset", "line")
    rows = jobs.read_marked_line_records(lines, spec.schema_json, spec.header_prefix, spec.trailer_prefix)
    run = storage.new_run_folder(spark, "ingest_marked_records")
    res = write_avro(rows, feeds.target_path(f"{run}/out", spec))
    return read_avro(spark, res.path)


def ingest_marked_skip_resends(spark: SparkSession, folder: str, feed: str = MARKER_FEED) -> DataFrame:
    spec = feeds.spec_of(spark, folder, feed)
    lines = tables.feed_lines(spark, folder, feed)
    copies = reports.duplicate_line_files(lines)
    originals = lines.join(copies.select("path"), "path", "left_anti")
    rows = feeds.read_feed(spark, folder, spec, source=originals)
    run = storage.new_run_folder(spark, "ingest_marked_skip_resends")
    res = write_avro(rows, feeds.target_path(f"{run}/out", spec))
    return read_avro(spark, res.path)


def ingest_marked_append(spark: SparkSession, folder: str, feed: str = MARKER_FEED) -> DataFrame:
    spec = feeds.spec_of(spark, folder, feed)
    run = storage.new_run_folder(spark, "ingest_marked_append")
    for _ in range(2):
        res = feeds.load_feed(spark, folder, spec, f"{run}/out", mode="append")
    return read_avro(spark, res.path)


def write_avro_query(spark: SparkSession, folder: str, feed: str = MARKER_FEED) -> DataFrame:
    spec = feeds.spec_of(spark, folder, feed)
    schema = spec.schema(spark)
    rows = feeds.read_feed(spark, folder, spec, schema=schema)
    run = storage.new_run_folder(spark, "write_avro")
    target = f"{run}/out"
    named = writer_schema(spec.schema_json, schema)
    write_avro(rows, target, mode="overwrite", avro_schema=named)
    write_avro(rows, target, mode="overwrite", avro_schema=named)
    write_avro(rows, target, mode="append", avro_schema=named)
    return read_avro(spark, target)


def compact(spark: SparkSession, folder: str, num_files: int | None = 1, feed: str = POSITIONAL_FEED) -> DataFrame:
    spec = feeds.spec_of(spark, folder, feed)
    rows = feeds.read_feed(spark, folder, spec)
    run = storage.new_run_folder(spark, "compact")
    res = write_avro(rows, f"{run}/out", num_files=num_files)
    return read_avro(spark, res.path)


# ---- quarantines -----------------------------------------------------------


# ---- rendering and sampling ------------------------------------------------


def render_feed(spark: SparkSession, folder: str, feed: str = HEADER_FEED) -> DataFrame:
    from landfall.plans import render

    rows = ingest_headered(spark, folder, feed)
    run = storage.new_run_folder(spark, "render_feed")
    out = render.render_headered(rows, f"{run}/feed")
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def sample_feed_records(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7, feed: str = MARKER_FEED
) -> DataFrame:
    """A seeded sample of a marker feed's loaded rows.

    A hash of the seed and the line's place in its file decides, so the same rows are
    chosen however many tasks read them. All lines are loaded first, so a bad one fails
    the job whether it is chosen or not.
    """
    spec = feeds.spec_of(spark, folder, feed)
    loaded = f"{storage.new_run_folder(spark, 'sample_feed_records')}/out"
    write_avro(feeds.read_feed(spark, folder, spec, keep=["path", "byte_offset"]), loaded, num_files=None)
    chance = F.pmod(F.xxhash64(F.lit(seed), "path", "byte_offset"), F.lit(1 << 53))
    rows = read_avro(spark, loaded).where(chance < F.lit(int(fraction * (1 << 53))))
    return rows.drop("path", "byte_offset")


# ---- delivery-driven loads ---------------------------------------------------


def _delivery_load(spark: SparkSession, folder: str, feed: str, policy: str, name: str) -> DataFrame:
    from landfall.plans.incremental import DeliveryLoader, cutoffs_for

    spec = feeds.spec_of(spark, folder, feed)
    log = tables.deliveries(spark, folder)
    loader = DeliveryLoader(
        spark, spec, tables.feed_lines(spark, folder), log, storage.new_run_folder(spark, name), policy
    )
    for cutoff in cutoffs_for(log, feed):
        loader.run(cutoff)
    return loader.read_target().select("path", *spec.schema(spark).names)


def incremental_ingest_deliveries(spark: SparkSession, folder: str, feed: str = DELIVERY_FEED) -> DataFrame:
    return _delivery_load(spark, folder, feed, "once", "incremental_ingest_deliveries")


def reload_redelivered_files(spark: SparkSession, folder: str, feed: str = DELIVERY_FEED) -> DataFrame:
    return _delivery_load(spark, folder, feed, "reload", "reload_redelivered_files")


# ---- streaming ---------------------------------------------------------------


def stream_ingest_marked(spark: SparkSession, folder: str, feed: str = MARKER_FEED) -> DataFrame:
    from landfall.streaming import io, jobs as sjobs

    spec = feeds.spec_of(spark, folder, feed)
    run = storage.new_run_folder(spark, "stream_ingest_marked")
    lines = io.stream_table(spark, folder, "feed_lines")
    return sjobs.stream_marked(lines, spec, spec.schema(spark), f"{run}/out", f"{run}/checkpoint")


def stream_ingest_headered(spark: SparkSession, folder: str, feed: str = HEADER_FEED) -> DataFrame:
    from landfall.streaming import io, jobs as sjobs

    spec = feeds.spec_of(spark, folder, feed)
    run = storage.new_run_folder(spark, "stream_ingest_headered")
    lines = io.stream_table(spark, folder, "feed_lines")
    return sjobs.stream_headered(lines, spec, spec.schema(spark), f"{run}/out", f"{run}/checkpoint")


def stream_ingest_positional(spark: SparkSession, folder: str, feed: str = POSITIONAL_FEED) -> DataFrame:
    from landfall.streaming import io, jobs as sjobs

    spec = feeds.spec_of(spark, folder, feed)
    run = storage.new_run_folder(spark, "stream_ingest_positional")
    files = io.stream_table(spark, folder, "feed_files")
    return sjobs.stream_positional(files, spec, spec.schema(spark), f"{run}/out", f"{run}/checkpoint")


def stream_quarantine_marked(spark: SparkSession, folder: str) -> DataFrame:
    from landfall.streaming import io, jobs as sjobs

    run = storage.new_run_folder(spark, "stream_quarantine_marked")
    lines = io.stream_table(spark, folder, "feed_lines")
    return sjobs.stream_quarantine_marked(
        lines, tables.feed_specs(spark, folder), f"{run}/out", f"{run}/quarantine", f"{run}/work",
        f"{run}/checkpoint",
    )


def stream_trailer_check(spark: SparkSession, folder: str) -> DataFrame:
    from landfall.streaming import io, jobs as sjobs

    run = storage.new_run_folder(spark, "stream_trailer_check")
    lines = io.stream_table(spark, folder, "feed_lines")
    files = io.stream_table(spark, folder, "feed_files")
    return sjobs.stream_trailer_check(
        lines, files, tables.feed_specs(spark, folder), f"{run}/verdicts", f"{run}/checkpoint"
    )


def header_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.header_schema_check(tables.feed_lines(spark, folder), tables.feed_specs(spark, folder))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    changing = tables.feed_layouts(spark, folder).where(F.col("layout") == "header").select("feed")
    changed = tables.change_lines(spark, folder).join(F.broadcast(changing), "feed", "left_semi")
    return reports.feed_schema_drift(_layout_lines(spark, folder, "header").unionByName(changed))


def feed_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feed_volume_daily(
        tables.deliveries(spark, folder), tables.feed_lines(spark, folder), tables.feed_files(spark, folder)
    )


# ---- feeds that change over time ---------------------------------------------


def _changing_lines(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    marked = tables.feed_layouts(spark, folder).where(F.col("layout") == "marker").select("feed").distinct()
    lines = tables.change_lines(spark, folder) if lines is None else lines
    return lines.join(F.broadcast(marked), "feed", "left_semi")


def load_evolving_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All marker feeds under their newest schema, without resent files."""
    layouts = evolving.check_layouts(tables.feed_layouts(spark, folder))
    lines = _changing_lines(spark, folder)
    originals = lines.join(reports.duplicate_line_files(lines).select("path"), "path", "left_anti")
    rows = evolving.read_evolving(originals, layouts).select("feed", *layouts.newest.names)
    target = f"{storage.new_run_folder(spark, 'load_evolving_feeds')}/out"
    write_avro(rows, target, num_files=None, avro_schema=layouts.avro_schema, partition_by="feed")
    loaded = read_avro(spark, target, schema=f"{layouts.newest.ddl()}, feed string")
    return loaded.select("feed", *layouts.newest.names)


def _item_changes(spark: SparkSession, folder: str) -> DataFrame:
    layouts = evolving.check_layouts(tables.feed_layouts(spark, folder))
    return evolving.read_evolving(_changing_lines(spark, folder), layouts)


def merge_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The current items, from a stored table into which all changes are merged."""
    table = items.item_table(spark, f"{storage.new_run_folder(spark, 'merge_item_changes')}/items")
    table.merge(_item_changes(spark, folder))
    return items.current_items(table)


def item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every item's periods of validity."""
    target = f"{storage.new_run_folder(spark, 'item_history')}/out"
    write_avro(items.item_periods(_item_changes(spark, folder)), target, num_files=None)
    return read_avro(spark, target)


def stream_merge_items(spark: SparkSession, folder: str) -> DataFrame:
    """The current items, from a stored table that is updated as files land."""
    from landfall.streaming import io, jobs as sjobs

    run = storage.new_run_folder(spark, "stream_merge_items")
    lines = _changing_lines(spark, folder, io.stream_table(spark, folder, "change_lines"))
    layouts = evolving.check_layouts(tables.feed_layouts(spark, folder))
    return sjobs.stream_item_changes(lines, layouts, f"{run}/items", f"{run}/checkpoint")


# ---- whole landing runs --------------------------------------------------------


def consolidate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """All post feeds as one dataset of distinct posts, split by posting day."""
    days = posts.PostDays(spark, f"{storage.new_run_folder(spark, 'consolidate_posts')}/posts")
    days.add(tables.feed_lines(spark, folder), tables.feed_specs(spark, folder))
    return days.read()
