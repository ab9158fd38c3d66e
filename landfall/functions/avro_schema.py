"""Resolution of Avro record schemas into Spark columns.

A feed's schema is an Avro record whose fields bind to a row's fields by
position.  Supported field types are the primitives ``string``, ``int``,
``long``, ``boolean``, ``float`` and ``double`` (a ``logicalType`` counts as
its underlying type), and unions, typed by their *resolved branch*: the second
branch when it exists and is not ``null``, else the first.  Anything else
(``null``, ``bytes``, ``fixed``, ``enum``, ``array``, ``map``, ``record``)
makes the schema unsupported.  Every resulting column is nullable; names are
kept as written; record name, namespace, docs and unknown attributes are
ignored.

The resolver is a Spark expression over a column of schema JSON text, so a
catalog of any size is checked in one distributed pass; a job that needs one
feed's columns collects that feed's handful of resolved fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.decode import SPARK_TYPE

_RECORD = "struct<type:string,fields:array<struct<name:string,type:string>>>"


class UnsupportedSchemaError(ValueError):
    """The Avro schema has a field type that cannot be loaded."""


def _type_name(t: Column) -> Column:
    """Plain type name of a JSON type node: ``"long"`` or ``{"type": "long", ...}``."""
    return F.when(t.startswith("{"), F.get_json_object(t, "$.type")).otherwise(t)


def _resolved_type(t: Column) -> Column:
    """Avro type name of a field type, unions resolved to their branch."""
    branches = F.from_json(t, "array<string>")
    second = F.get(branches, 1)
    branch = F.when(
        second.isNotNull() & (_type_name(second) != "null"), second
    ).otherwise(F.get(branches, 0))
    return F.when(t.startswith("["), _type_name(branch)).otherwise(_type_name(t))


def _spark_type(avro: Column) -> Column:
    expr = F.lit(None).cast("string")
    for a, s in SPARK_TYPE.items():
        expr = F.when(avro == a, F.lit(s)).otherwise(expr)
    return expr


def schema_columns(specs: DataFrame, schema_col: str = "schema_json") -> DataFrame:
    """One row per field of each schema: the input columns other than the
    schema, then ``position`` (0-based), ``name``, ``avro_type`` (resolved),
    ``spark_type`` (null when unsupported) and ``optional`` (the field is a
    union)."""
    keep = [c for c in specs.columns if c != schema_col]
    parsed = specs.select(*keep, F.from_json(F.col(schema_col), _RECORD).alias("_r"))
    fields = parsed.select(*keep, F.posexplode_outer("_r.fields").alias("position", "_f"))
    avro = _resolved_type(F.col("_f.type"))
    return fields.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("_f.name").alias("name"),
        avro.alias("avro_type"),
        _spark_type(avro).alias("spark_type"),
        F.col("_f.type").startswith("[").alias("optional"),
    )


def check_schemas(specs: DataFrame, key: str = "feed", schema_col: str = "schema_json") -> DataFrame:
    """One row per schema: ``key``, ``supported``, ``field_count`` (null when
    unsupported) and ``reason`` (null when supported, else the first offending
    field in schema order)."""
    cols = schema_columns(specs.select(key, schema_col), schema_col)
    agg = cols.groupBy(key).agg(
        F.count("name").alias("_n"),
        F.min(F.when(F.col("spark_type").isNull(), F.col("position"))).alias("_bad"),
        F.min_by("name", F.when(F.col("spark_type").isNull(), F.col("position"))).alias("_badname"),
    )
    ok = F.col("_bad").isNull() & (F.col("_n") > 0)
    return agg.select(
        key,
        ok.alias("supported"),
        F.when(ok, F.col("_n").cast("int")).alias("field_count"),
        F.when(~ok, F.coalesce(F.col("_badname"), F.lit("<record>"))).alias("reason"),
    )


@dataclass(frozen=True)
class Field:
    name: str
    spark_type: str
    optional: bool


@dataclass(frozen=True)
class RecordSchema:
    """Resolved, supported record schema: fields in position order."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def width(self) -> int:
        return len(self.fields)

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.spark_type}" for f in self.fields)


_RESOLVED: dict[str, RecordSchema] = {}


def load_schema(spark: SparkSession, path: str) -> str:
    """The JSON text of a schema file in any store that Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def resolve_schema(spark: SparkSession, schema_json: str) -> RecordSchema:
    """Resolve one schema's fields, failing before any data is read when a
    field type is unsupported.  Results are remembered per schema text for
    the life of the process, so repeated loads of a feed resolve it once."""
    known = _RESOLVED.get(schema_json)
    if known is not None:
        return known
    one = spark.createDataFrame([(schema_json,)], "schema_json string")
    rows = schema_columns(one).orderBy("position").collect()
    fields = []
    for r in rows:
        if r["name"] is None:
            raise UnsupportedSchemaError("schema is not an Avro record with fields")
        if r["spark_type"] is None:
            raise UnsupportedSchemaError(
                f"field {r['name']!r} has unsupported type {r['avro_type']!r}"
            )
        fields.append(Field(r["name"], r["spark_type"], bool(r["optional"])))
    if not fields:
        raise UnsupportedSchemaError("schema has no fields")
    resolved = RecordSchema(tuple(fields))
    _RESOLVED[schema_json] = resolved
    return resolved


def resolve_schemas(specs: DataFrame, key: str = "feed", schema_col: str = "schema_json") -> dict:
    """Resolved schemas of a whole catalog in one pass: ``{key: RecordSchema}``
    for supported schemas and ``{key: None}`` for unsupported ones."""
    rows = schema_columns(specs.select(key, schema_col), schema_col).collect()
    by_key: dict = {}
    for r in sorted(rows, key=lambda r: (r[key], r["position"] if r["position"] is not None else -1)):
        by_key.setdefault(r[key], []).append(r)
    out = {}
    for k, rs in by_key.items():
        if any(r["name"] is None or r["spark_type"] is None for r in rs):
            out[k] = None
        else:
            out[k] = RecordSchema(tuple(Field(r["name"], r["spark_type"], bool(r["optional"])) for r in rs))
    return out


_AVRO_OF_SPARK = {"string": "string", "int": "int", "bigint": "long", "boolean": "boolean", "float": "float", "double": "double"}


def writer_schema(schema_json: str, resolved: RecordSchema) -> str:
    """The Avro schema to write a feed's rows with: the record's name,
    namespace and docs kept, and every field a nullable union of its
    resolved type (the rows' columns are all nullable)."""
    import json

    doc = json.loads(schema_json)
    out = {"type": "record", "name": doc.get("name", "topLevelRecord")}
    for k in ("namespace", "doc"):
        if isinstance(doc.get(k), str):
            out[k] = doc[k]
    docs = {f.get("name"): f.get("doc") for f in doc.get("fields", []) if isinstance(f, dict)}
    fields = []
    for f in resolved.fields:
        field = {"name": f.name, "type": ["null", _AVRO_OF_SPARK[f.spark_type]], "default": None}
        if isinstance(docs.get(f.name), str):
            field["doc"] = docs[f.name]
        fields.append(field)
    out["fields"] = fields
    return json.dumps(out)
