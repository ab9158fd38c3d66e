"""Pre-load profiles and post-delivery checks over the landing zone.

All reports are aggregations with map-side partial aggregation, so a hot
feed or a very large file adds rows to many tasks but never concentrates in
one; results have one row per file or per (feed, field), which is small.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import decode as dec
from landfall.functions.avro_schema import schema_columns
from landfall.operators import header, markers, records
from landfall.operators.fields import with_fields
from landfall.operators.typing import schema_arrays
from landfall.sources.storage import bounded_broadcast

_DIGITS = r"^[0-9]+\z"


def field_width_profile(lines: DataFrame, delimiter: str = "|") -> DataFrame:
    """``path, feed, width, lines``: how many lines of each file split into
    each number of fields (width null for malformed lines; a blank line has
    width 1)."""
    parsed = with_fields(lines.select("path", "feed", "line"), "line", "fields", delimiter)
    return parsed.groupBy(
        "path", "feed", F.size("fields").cast("int").alias("width")
    ).agg(F.count(F.lit(1)).alias("lines")).select(
        "path", "feed", F.when(F.col("width") >= 0, F.col("width")).alias("width"), "lines"
    )


def _supported_fields(specs: DataFrame, layout: str | None = None) -> DataFrame:
    s = specs if layout is None else specs.where(F.col("layout") == layout)
    cols = schema_columns(s.select("feed", "schema_json"))
    bad = cols.where(F.col("spark_type").isNull()).select("feed")
    return cols.join(bad, "feed", "left_anti")


def decode_error_counts(lines: DataFrame, specs: DataFrame, delimiter: str = "|") -> DataFrame:
    """``feed, field, present, invalid`` for every field of every header
    feed: how many data lines carry a non-empty value for the field, and how
    many of those a strict load would reject.

    Each line is paired with its feed's schema (the per-feed table is broadcast; it is
    as small as the catalog), and all fields are counted in one aggregate per feed.
    """
    fields = _supported_fields(specs, "header").select(
        "feed", "position", F.col("name").alias("field"), "spark_type", "name", "optional"
    )
    width = fields.agg(F.max("position")).first()[0]
    width = 0 if width is None else width + 1
    data = lines.join(F.broadcast(fields.select("feed").distinct()), "feed", "left_semi")
    data = with_fields(header.skip_header(data).select("feed", "line"), "line", "fields", delimiter)
    data = data.where(F.col("fields").isNotNull()).join(F.broadcast(schema_arrays(fields)), "feed")
    data = data.select("feed", "_types", *(F.get("fields", i).alias(f"t{i}") for i in range(width)))
    counted = []
    for i in range(width):
        text, kind = F.col(f"t{i}"), F.get("_types", i)
        present = kind.isNotNull() & text.isNotNull() & (text != "")
        invalid = present & ~dec.valid_as(text, kind)
        counted.append(F.struct(F.lit(i).alias("position"), F.count_if(present).alias("present"), F.count_if(invalid).alias("invalid")))
    counts = data.groupBy("feed").agg(F.array(*counted).alias("c")).select("feed", F.inline("c")) if width else fields.select(
        "feed", "position", F.lit(0).alias("present"), F.lit(0).alias("invalid")
    )
    return (
        fields.join(counts, ["feed", "position"], "left")
        .select(
            "feed",
            "field",
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
            F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
        )
    )


def file_record_counts(files: DataFrame, delimiter: str = "|") -> DataFrame:
    """``path, feed, records, bytes, bom, crlf, final_newline`` per whole
    file; ``records`` is null when the file cannot be cut into records."""
    cut = records.cut_records(files.select("path", "feed", "content"), delimiter=delimiter)
    c = F.col("content")
    return cut.select(
        "path",
        "feed",
        F.size("records").cast("bigint").alias("records"),
        F.octet_length(c).cast("bigint").alias("bytes"),
        c.startswith("﻿").alias("bom"),
        c.contains("\r\n").alias("crlf"),
        ((c != "") & (c.endswith("\n") | c.endswith("\r"))).alias("final_newline"),
    ).select(
        "path", "feed", F.when(F.col("records") >= 0, F.col("records")).alias("records"),
        "bytes", "bom", "crlf", "final_newline",
    )


def _declared(trailer: Column, delimiter: str) -> Column:
    """The trailer's last field when it is ASCII digits only, else null."""
    from landfall.functions.text import split_fields

    last = F.element_at(split_fields(trailer, delimiter), -1)
    return F.when(last.rlike(_DIGITS), last.try_cast("bigint"))


def _verdict(trailer: Column, declared: Column, actual: Column, cut_ok: Column) -> Column:
    return (
        F.when(~cut_ok, F.lit("unreadable"))
        .when(trailer.isNull(), F.lit("missing"))
        .when(declared.isNull(), F.lit("unreadable"))
        .when(declared == actual, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )


def trailer_counts_marker(lines: DataFrame, specs: DataFrame, delimiter: str = "|") -> DataFrame:
    """Trailer verdicts for files of marker feeds held as lines."""
    pre = specs.where(F.col("layout") == "marker").select(
        "feed", F.col("header_prefix").alias("_hp"), F.col("trailer_prefix").alias("_tp")
    )
    x = lines.join(F.broadcast(pre), "feed")
    is_trailer = F.coalesce(F.col("line").startswith(F.col("_tp")), F.lit(False))
    marked = markers.is_marked(F.col("line"), F.col("_hp"), F.col("_tp"))
    per = x.groupBy("path", "feed").agg(
        F.max(F.when(is_trailer, F.struct("byte_offset", "line")))["line"].alias("trailer"),
        F.count_if(~marked).alias("actual"),
    )
    declared = _declared(F.col("trailer"), delimiter)
    return per.select(
        "path", "feed", declared.alias("declared"), F.col("actual").cast("bigint").alias("actual"),
        _verdict(F.col("trailer"), declared, F.col("actual"), F.lit(True)).alias("status"),
    )


def trailer_counts_positional_lines(lines: DataFrame, specs: DataFrame, delimiter: str = "|") -> DataFrame:
    """Trailer verdicts for positional files held as lines."""
    ht = specs.where(
        (F.col("layout") == "positional") & (F.col("store") == "feed_lines") & (F.col("trailer_lines") >= 1)
    ).select("feed", F.coalesce("header_lines", F.lit(0)).alias("_h"), F.col("trailer_lines").alias("_t"))
    per = lines.join(F.broadcast(ht), "feed").groupBy("path", "feed", "_h", "_t").agg(
        F.max(F.struct("byte_offset", "line"))["line"].alias("trailer"),
        F.count(F.lit(1)).alias("n"),
    )
    return _positional_verdicts(per, F.lit(True), delimiter)


def trailer_counts_positional_files(files: DataFrame, specs: DataFrame, delimiter: str = "|") -> DataFrame:
    """Trailer verdicts for positional whole files (records as cut by
    :func:`landfall.operators.records.cut_records`)."""
    ht = specs.where(
        (F.col("layout") == "positional") & (F.col("store") == "feed_files") & (F.col("trailer_lines") >= 1)
    ).select("feed", F.coalesce("header_lines", F.lit(0)).alias("_h"), F.col("trailer_lines").alias("_t"))
    cut = records.cut_records(files.join(F.broadcast(ht), "feed"), delimiter=delimiter)
    per = cut.select(
        "path", "feed", "_h", "_t",
        F.try_element_at(F.col("records"), F.lit(-1)).alias("trailer"),
        F.size("records").alias("n"),
        F.col("records").isNotNull().alias("_ok"),
    )
    per = per.withColumn("trailer", F.when(F.col("n") >= 1, F.col("trailer")))
    return _positional_verdicts(per, F.col("_ok"), delimiter)


def _positional_verdicts(per: DataFrame, cut_ok: Column, delimiter: str) -> DataFrame:
    n, h, t = F.col("n"), F.col("_h"), F.col("_t")
    actual = F.when(cut_ok, F.when(n > h + t, n - h - t).otherwise(F.lit(0)))
    declared = F.when(cut_ok, _declared(F.col("trailer"), delimiter))
    trailer = F.when(cut_ok, F.col("trailer"))
    return per.select(
        "path", "feed", declared.alias("declared"), actual.cast("bigint").alias("actual"),
        _verdict(trailer, declared, actual, cut_ok).alias("status"),
    )


def check_trailer_counts(
    lines: DataFrame, files: DataFrame, specs: DataFrame, delimiter: str = "|"
) -> DataFrame:
    """``path, feed, declared, actual, status`` for every file of marker feeds
    and of positional feeds with a trailer: the count its trailer declares
    against the detail records it holds.  Status is ``missing`` (no trailer),
    ``unreadable`` (no valid count, or a file that cannot be cut), ``ok`` or
    ``mismatch``."""
    return (
        trailer_counts_marker(lines, specs, delimiter)
        .unionByName(trailer_counts_positional_lines(lines, specs, delimiter))
        .unionByName(trailer_counts_positional_files(files, specs, delimiter))
    )


def file_fingerprints_lines(lines: DataFrame) -> DataFrame:
    """Per line-held file: feed, line count and an order-sensitive 128-bit
    fingerprint of (offset, line) pairs, aggregated without building the
    file's text."""
    h1 = F.xxhash64("byte_offset", "line").cast("decimal(20,0)")
    h2 = F.xxhash64("line", "byte_offset", F.lit("landfall")).cast("decimal(20,0)")
    return lines.groupBy("path").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("n"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )


def duplicate_whole_files(files: DataFrame) -> DataFrame:
    """``path, feed, same_as`` among whole files (see :func:`duplicate_files`).

    Texts are equal when their SHA-256 and length are, so each is read once and
    none is moved, however many copies a file has."""
    fp = files.select(
        "path", "feed", F.sha2("content", 256).alias("h"), F.length("content").alias("len")
    )
    grp = fp.groupBy("feed", "h", "len").agg(
        F.min("path").alias("same_as"), F.count(F.lit(1)).alias("k")
    ).where(F.col("k") >= 2)
    return fp.join(grp, ["feed", "h", "len"]).where(F.col("path") != F.col("same_as")).select(
        "path", "feed", "same_as"
    )


def duplicate_line_files(lines: DataFrame) -> DataFrame:
    """``path, feed, same_as`` among line-held files (see :func:`duplicate_files`).

    Candidates share a fingerprint; each is confirmed by joining its lines
    to the group's smallest path on ``(path, byte_offset)`` and requiring
    every line to be equal, so the check is exact without building texts.
    Only the lines of candidate files take part in that join.
    """
    lf = file_fingerprints_lines(lines)
    lgrp = lf.groupBy("feed", "n", "h1", "h2").agg(
        F.min("path").alias("same_as"), F.count(F.lit(1)).alias("k")
    ).where(F.col("k") >= 2)
    lcand = lf.join(lgrp, ["feed", "n", "h1", "h2"]).where(F.col("path") != F.col("same_as")).select(
        "path", "feed", "same_as", "n"
    )
    lcand = bounded_broadcast(lcand, ["path", "feed", "same_as"])
    reps = bounded_broadcast(lcand.select(F.col("same_as").alias("path")).distinct(), ["path"])
    mine = lines.select("path", "byte_offset", F.col("line").alias("_l")).join(
        lcand.select("path", "same_as"), "path"
    )
    theirs = (
        lines.select("path", "byte_offset", F.col("line").alias("_r"))
        .join(reps, "path", "left_semi")
        .withColumnRenamed("path", "same_as")
    )
    matched = (
        mine.join(theirs, ["same_as", "byte_offset"])
        .where(F.col("_l") == F.col("_r"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    return lcand.join(matched, "path").where(F.col("_m") == F.col("n")).select(
        "path", "feed", "same_as"
    )


def duplicate_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``path, feed, same_as`` for every file whose text equals another file's
    text in the same feed and store, except the smallest path of each group,
    which every other member points to.

    Whole files are grouped by SHA-256 and length. Line-held files are grouped
    by a 128-bit order-sensitive sum, and then each is compared line by line with
    the group's smallest path.
    """
    return duplicate_whole_files(files).unionByName(duplicate_line_files(lines))


def reconcile_deliveries(deliveries: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """``path, feed, deliveries, landed, size, reported, status``: the
    delivery log matched against the files that landed.

    ``size`` is the file's UTF-8 byte length (content length for whole files;
    last line's offset plus its length for line-held files) and ``reported``
    the byte count of the latest logged arrival that reported one.  Status:
    ``not_landed``, ``not_logged``, ``size_unknown``, ``ok`` (equal sizes, or
    one more reported byte for a line-held file's final newline) or
    ``size_mismatch``.
    """
    log = deliveries.groupBy("path").agg(
        F.first("feed").alias("log_feed"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.max(F.when(F.col("bytes").isNotNull(), F.struct("arrived_at", "bytes")))["bytes"].alias(
            "reported"
        ),
    )
    lsize = lines.groupBy("path").agg(
        F.first("feed").alias("l_feed"),
        F.max(F.struct("byte_offset", F.octet_length("line").alias("b"))).alias("_last"),
    ).select("path", "l_feed", (F.col("_last.byte_offset") + F.col("_last.b")).alias("l_size"))
    fsize = files.select(
        "path", F.col("feed").alias("f_feed"), F.octet_length("content").cast("bigint").alias("f_size")
    )
    j = log.join(lsize, "path", "full").join(fsize, "path", "full")
    landed = F.col("l_size").isNotNull() | F.col("f_size").isNotNull()
    size = F.coalesce("f_size", "l_size").cast("bigint")
    reported = F.col("reported").cast("bigint")
    ok = (reported == size) | (F.col("f_size").isNull() & (reported == size + 1))
    status = (
        F.when(~landed, F.lit("not_landed"))
        .when(F.col("deliveries").isNull(), F.lit("not_logged"))
        .when(reported.isNull(), F.lit("size_unknown"))
        .when(ok, F.lit("ok"))
        .otherwise(F.lit("size_mismatch"))
    )
    return j.select(
        "path",
        F.coalesce("log_feed", "f_feed", "l_feed").alias("feed"),
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        landed.alias("landed"),
        F.when(landed, size).alias("size"),
        reported.alias("reported"),
        status.alias("status"),
    )


def late_deliveries(deliveries: DataFrame, lag_days: int = 2) -> DataFrame:
    """``path, feed, business_date, first_arrived_at, days_late`` for files
    whose first arrival came more than ``lag_days`` days after 00:00 UTC of
    their business date.  Redeliveries and repeated log rows do not move a
    path's first arrival."""
    first = deliveries.groupBy("path").agg(
        F.first("feed").alias("feed"),
        F.min("business_date").alias("business_date"),
        F.min("arrived_at").alias("first_arrived_at"),
    )
    day_us = 86_400_000_000
    since = F.unix_micros("first_arrived_at") - F.unix_date("business_date").cast("bigint") * day_us
    return first.where(since > lag_days * day_us).select(
        "path", "feed", "business_date", "first_arrived_at",
        F.floor(since / day_us).cast("int").alias("days_late"),
    )


def header_schema_check(lines: DataFrame, specs: DataFrame, delimiter: str = "|") -> DataFrame:
    """``path, feed, header, matches, first_mismatch`` for every file of a
    header feed with a supported schema: the file's header line (its first
    non-blank line, split) against the schema's field names.

    The header job binds fields by position and ignores header names, so a
    file whose columns were reordered would load silently into the wrong
    fields; this check finds such files before loading.  Names compare
    ignoring letter case and quoting; ``first_mismatch`` is the first 0-based
    position where they differ (a missing or extra name counts), null when
    the header matches.
    """
    from landfall.operators.typing import schema_arrays

    hdr_specs = specs.where(F.col("layout") == "header")
    cols = schema_columns(hdr_specs.select("feed", "schema_json"))
    bad = cols.where(F.col("spark_type").isNull()).select("feed")
    arrays = schema_arrays(cols.join(bad, "feed", "left_anti")).select("feed", "_names")
    hl = lines.join(F.broadcast(arrays.select("feed")), "feed", "left_semi")
    keys = header.header_keys(hl)
    heads = hl.join(keys, ["path", "byte_offset"], "left_semi")
    parsed = with_fields(heads.select("path", "feed", "line"), "line", "fields", delimiter)
    x = parsed.join(F.broadcast(arrays), "feed")
    width = F.greatest(F.size(F.coalesce("fields", F.array())), F.size("_names"))
    same = F.transform(
        F.sequence(F.lit(0), width - 1),
        lambda i: F.coalesce(F.lower(F.trim(F.get("fields", i))) == F.lower(F.get("_names", i)), F.lit(False)),
    )
    first = F.array_position(same, False) - 1
    return x.select(
        "path",
        "feed",
        F.col("fields").alias("header"),
        (first < 0).alias("matches"),
        F.when(first >= 0, first).cast("int").alias("first_mismatch"),
    )


def feed_schema_drift(lines: DataFrame, delimiter: str = "|") -> DataFrame:
    """``feed, business_date, header, files, width, data_widths, first_seen``
    per header feed, day and spelling of the header line, to catch a partner
    changing its layout.

    ``files`` carry that header, which has ``width`` names (null when it is
    malformed); their data lines have ``data_widths`` fields.  ``first_seen``
    is the feed's earliest day with the same names in the same order, ignoring
    quotes and ASCII letter case.  Files without a header line are left out,
    and a path without a date has a null ``business_date``.

    Lines are counted per file and width first; only header lines are read
    again for their text.
    """
    filled = lines.where(~header.is_blank(F.col("line"))).select("feed", "path", "byte_offset", "line")
    width = F.when(F.col("fields").isNotNull(), F.size("fields")).alias("width")
    per_width = with_fields(filled, "line", "fields", delimiter).groupBy("feed", "path", width).agg(
        F.min("byte_offset").alias("first"), F.max("byte_offset").alias("last")
    )
    per_file = per_width.groupBy("feed", "path").agg(
        F.min("first").alias("byte_offset"), F.collect_list(F.struct("width", "last")).alias("seen")
    ).checkpoint()
    keys = bounded_broadcast(per_file.select("path", "byte_offset"), ["path"])
    heads = filled.join(keys, ["path", "byte_offset"], "left_semi").groupBy("path").agg(F.min("line").alias("header"))
    # Of the lines as wide as the header, only those after it are data.
    data = F.filter("seen", lambda s: (s["last"] > F.col("byte_offset")) & s["width"].isNotNull())
    day = F.get(F.split("path", "/"), F.lit(2))
    files = per_file.join(heads, "path").select(
        "feed",
        F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(day)).alias("business_date"),
        "header",
        F.array_sort(F.transform(data, lambda s: s["width"])).alias("widths"),
    )
    spellings = files.groupBy("feed", "business_date", "header").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("widths")))).alias("data_widths"),
    )
    named = with_fields(spellings, "header", "fields", delimiter).withColumn(
        "names", F.transform("fields", lambda f: F.translate(f, ascii_uppercase, ascii_lowercase))
    )
    earliest = F.min("business_date").over(Window.partitionBy("feed", "names"))
    return named.select(
        "feed", "business_date", "header", "files", width, "data_widths",
        F.when(F.col("fields").isNotNull(), earliest).alias("first_seen"),
    )


_DATE_IN_PATH = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def feed_volume_daily(deliveries: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """``feed, business_date, files_logged, files_landed, lines, bytes`` per
    feed and business date: what the delivery log announced against what
    landed, to spot missing or partial days.

    A landed file's business date is the date segment of its path; ``lines``
    counts physical lines (LF, CRLF or CR) and ``bytes`` the UTF-8 size, as
    in :func:`reconcile_deliveries`.  Everything is aggregated per file
    first, then per day.
    """
    from landfall.functions.text import split_lines, strip_bom

    logged = deliveries.groupBy("feed", "business_date").agg(
        F.count_distinct("path").alias("files_logged")
    )
    per_line_file = lines.groupBy("path").agg(
        F.first("feed").alias("feed"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.struct("byte_offset", F.octet_length("line").alias("b"))).alias("_last"),
    ).select("path", "feed", "lines", (F.col("_last.byte_offset") + F.col("_last.b")).alias("bytes"))
    per_whole_file = files.select(
        "path", "feed",
        F.size(split_lines(strip_bom(F.col("content")))).cast("bigint").alias("lines"),
        F.octet_length("content").cast("bigint").alias("bytes"),
    )
    landed = per_line_file.unionByName(per_whole_file).withColumn(
        "business_date", F.try_to_date(F.regexp_extract("path", _DATE_IN_PATH, 1))
    )
    daily = landed.groupBy("feed", "business_date").agg(
        F.count(F.lit(1)).alias("files_landed"),
        F.sum("lines").alias("lines"),
        F.sum("bytes").alias("bytes"),
    )
    return logged.join(daily, ["feed", "business_date"], "full").select(
        "feed",
        "business_date",
        F.coalesce("files_logged", F.lit(0)).cast("bigint").alias("files_logged"),
        F.coalesce("files_landed", F.lit(0)).cast("bigint").alias("files_landed"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )
