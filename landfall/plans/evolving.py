"""Marker feeds whose schema changes over time, loaded under the newest schema.

A file is decoded by the schema of its feed that held on the file's business date,
which stands in its path (``landing/<feed>/<business date>/<name>``). The schemas are
checked against the newest one before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import decode as dec
from landfall.functions.avro_schema import RecordSchema, resolve_schema, writer_schema
from landfall.functions.schema_change import SchemaChangeError, Source, sources
from landfall.functions.text import unquote
from landfall.operators import line_records, markers
from landfall.operators.fields import with_tokens
from landfall.operators.typing import message

#: Columns that tell where a record stands; in this order they order all records.
PLACE = ("path", "start_offset", "idx")


@dataclass(frozen=True)
class Version:
    feed: str
    valid_from: str
    width: int
    fields: list[Source]


@dataclass(frozen=True)
class Layouts:
    """The dated schemas of all feeds, each with its way to the newest one."""

    newest: RecordSchema
    newest_json: str
    versions: list[Version]

    @property
    def avro_schema(self) -> str:
        return writer_schema(self.newest_json, self.newest)


def check_layouts(layouts: DataFrame) -> Layouts:
    """Resolve the dated schemas of marker feeds (a small catalog). Fails when the feeds
    don't end in the same columns, or when a change can't be resolved."""
    spark = layouts.sparkSession
    rows = layouts.where(F.col("layout") == "marker").orderBy("feed", "valid_from").collect()
    if not rows:
        raise ValueError("the catalog has no marker feed")
    last = {r["feed"]: r["schema_json"] for r in rows}
    newest_json = last[rows[0]["feed"]]
    newest = resolve_schema(spark, newest_json)
    versions = []
    for r in rows:
        reader = resolve_schema(spark, last[r["feed"]])
        if reader != newest:
            raise SchemaChangeError(f"feed {r['feed']} ends in other columns than {rows[0]['feed']}")
        writer = resolve_schema(spark, r["schema_json"])
        try:
            fields = sources(writer, reader, last[r["feed"]])
        except SchemaChangeError as error:
            raise SchemaChangeError(f"feed {r['feed']}, schema of {r['valid_from']}: {error}") from None
        versions.append(Version(r["feed"], str(r["valid_from"]), writer.width, fields))
    return Layouts(newest, newest_json, versions)


def _kind(source: Source) -> str:
    """A field's source as a short text: its type, or the default."""
    return f"{source.spark_type}{'?' * source.optional}" if source.default is None and source.position is not None else f"={source.default!r}"


def _catalog(layouts: Layouts, lines: DataFrame) -> DataFrame:
    """A row per version, with the end of its time."""
    rows = []
    for v, after in zip(layouts.versions, [*layouts.versions[1:], None]):
        until = after.valid_from if after and after.feed == v.feed else None
        rows.append((v.feed, v.valid_from, until, v.width, [s.position for s in v.fields], [_kind(s) for s in v.fields]))
    schema = "feed string, since string, until string, width int, positions array<int>, kinds array<string>"
    return lines.sparkSession.createDataFrame(rows, schema)


def read_evolving(lines: DataFrame, layouts: Layouts, delimiter: str = "|") -> DataFrame:
    """Detail records of marker feeds held as lines: where they stand (see ``PLACE``),
    ``feed``, and the columns of the newest schema.

    Quoted fields may span lines. A file that can't be cut, a file older than its
    feed's first schema, and a bad record fail the job, naming the file and the text.
    """
    found, bad = line_records.cut_line_records(lines, delimiter)
    why = F.concat(F.lit("cannot cut records in "), F.col("path"), F.lit(": "), F.col("reason"))
    guard = bad.select("path", F.lit(0).cast("long").alias("start_offset"), F.lit(0).alias("idx"), F.raise_error(why).cast("string").alias("record"))
    found = found.select(*PLACE, "record").unionByName(guard)
    found = markers.drop_marked(found, line_col="record")
    part = F.split("path", "/")
    found = found.select("*", F.get(part, 1).alias("feed"), F.get(part, 2).alias("day"))

    versions = F.broadcast(_catalog(layouts, lines).withColumnRenamed("feed", "of"))
    held = (F.col("feed") == F.col("of")) & (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    found = with_tokens(found.join(versions, held, "left"), "record", "tokens", delimiter)
    where, text = F.col("path"), F.col("record")
    kept = (
        F.when(F.col("of").isNull(), F.raise_error(message("no schema for the date", where, text)))
        .when(F.col("tokens").isNull(), F.raise_error(message("malformed record", where, text)))
        .when(F.size("tokens") < F.col("width"), F.raise_error(message("too few fields", where, text)))
        .otherwise(F.slice("tokens", -F.col("width"), F.col("width")))
    )
    found = found.select(*PLACE, "feed", "record", "positions", "kinds", kept.alias("kept"))
    columns = []
    for i, field in enumerate(layouts.newest.fields):
        own = unquote(F.get("kept", F.get("positions", i)))
        value = F.lit(None).cast(field.spark_type)
        for source in {_kind(v.fields[i]): v.fields[i] for v in layouts.versions}.values():
            if source.position is None:
                decoded = F.lit(source.default).cast(field.spark_type)
            else:
                decoded, valid = dec.decode(own, source.spark_type, source.optional and source.spark_type != "string")
                decoded = dec.strict(decoded.cast(field.spark_type), valid, message(f"bad {field.name} value", where, text))
            value = F.when(F.get("kinds", i) == _kind(source), decoded).otherwise(value)
        columns.append(value.alias(field.name))
    return found.select(*PLACE, "feed", *columns)
