"""Binding split fields to an Avro record schema as typed, nullable columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import decode as dec
from landfall.functions.avro_schema import RecordSchema
from landfall.functions.text import unquote
from landfall.operators.fields import align

MALFORMED = "malformed"
TOO_NARROW = "too_narrow"
BAD_VALUE = "bad_value"


def message(what: str, source: Column, text: Column) -> Column:
    return F.concat(
        F.lit(what + " in "),
        F.coalesce(source.cast("string"), F.lit("?")),
        F.lit(": "),
        F.coalesce(text, F.lit("<null>")),
    )


def _decoders(schema: RecordSchema, by_position: bool):
    """Per schema field: (name, decode function of the field text, whether an
    empty or missing text is a valid null).  ``by_position`` is the header
    rule: every empty or missing field is null."""
    out = []
    for f in schema.fields:
        null_ok = by_position or (f.optional and f.spark_type != "string")
        out.append((f.name, _value_decoder(f.spark_type, null_ok), f.spark_type, null_ok))
    return out


def _value_decoder(spark_type: str, empty_as_null: bool):
    def value(text: Column) -> Column:
        return dec.decode(text, spark_type, empty_as_null=empty_as_null)[0]

    return value


def _decoded(schema: RecordSchema, kept: Column, by_position: bool, raw: bool = False):
    """(name, value, valid) per schema field, as single expressions (used
    where each field is referenced once)."""
    out = []
    for i, (name, fn, ty, null_ok) in enumerate(_decoders(schema, by_position)):
        text = F.get(kept, i)
        if raw:
            text = unquote(text)
        value = fn(text)
        if ty in ("string", "boolean"):
            valid = F.lit(True)
        else:
            valid = value.isNotNull()
            if null_ok:
                valid = valid | text.isNull() | (text == "")
        out.append((name, value, valid))
    return out


def _kept_fields(fields: Column, schema: RecordSchema, align_side: str | None) -> Column:
    if align_side is None:
        return fields
    return align(fields, schema.width, align_side)


def apply_schema(
    df: DataFrame,
    schema: RecordSchema,
    fields_col: str = "tokens",
    align_side: str | None = "right",
    keep: list[str] | None = None,
    source_col: str = "path",
    text_col: str = "line",
    raw: bool = True,
) -> DataFrame:
    """Strictly typed rows: ``keep`` columns then one column per schema field.

    ``fields_col`` holds raw field tokens (``raw=True``, from
    :func:`landfall.operators.fields.with_tokens`; only kept fields are
    unquoted) or unquoted fields.  ``align_side`` ``"right"`` keeps each
    row's last N fields and ``"left"`` its first N; both need at least N
    fields.  ``None`` binds fields by position with the header rules: missing
    trailing fields and empty fields are null, extra fields are ignored.  A
    malformed row (null fields), a row too narrow, or a value that does not
    decode fails the job with a message naming the source file and the text.

    The work is staged in projections so each field is unquoted once and
    decoded once; the checks then only test the decoded values.
    """
    keep = keep or []
    f = F.col(fields_col)
    src, txt = F.col(source_col), F.col(text_col)
    checked = F.when(f.isNull(), F.raise_error(message("malformed record", src, txt)))
    if align_side is not None:
        checked = checked.when(
            F.size(f) < schema.width, F.raise_error(message("too few fields", src, txt))
        )
    checked = checked.otherwise(_kept_fields(f, schema, align_side))
    staged = df.select(*keep, src.alias("__src"), txt.alias("__txt"), checked.alias("__kept"))
    decs = _decoders(schema, align_side is None)
    texts = []
    for i in range(len(decs)):
        t = F.get(F.col("__kept"), i)
        texts.append((unquote(t) if raw else t).alias(f"__t{i}"))
    staged = staged.select(*keep, "__src", "__txt", *texts)
    values = [fn(F.col(f"__t{i}")).alias(f"__v{i}") for i, (_, fn, _, _) in enumerate(decs)]
    staged = staged.select(*keep, "__src", "__txt", *[f"__t{i}" for i in range(len(decs))], *values)
    cols = []
    for i, (name, _, ty, null_ok) in enumerate(decs):
        v, t = F.col(f"__v{i}"), F.col(f"__t{i}")
        if ty in ("string", "boolean"):
            cols.append(v.alias(name))
            continue
        ok = v.isNotNull()
        if null_ok:
            ok = ok | t.isNull() | (t == "")
        msg = message(f"bad {name} value", F.col("__src"), F.col("__txt"))
        cols.append(dec.strict(v, ok, msg).alias(name))
    return staged.select(*keep, *cols)


def typed_columns(
    schema: RecordSchema, kept: Column, header_rules: bool = False, raw: bool = True
) -> list[Column]:
    """Non-strict typed columns from an array holding the schema's fields in
    order (raw tokens when ``raw``); values that do not decode become null."""
    return [value.alias(name) for name, value, _ in _decoded(schema, kept, header_rules, raw)]


def schema_arrays(fields: DataFrame) -> DataFrame:
    """Per feed, its resolved schema as parallel arrays (``_names``,
    ``_types``, ``_optional``) and width ``_n``, from the output of
    :func:`landfall.functions.avro_schema.schema_columns`."""
    s = fields.groupBy("feed").agg(
        F.array_sort(F.collect_list(F.struct("position", "name", "spark_type", "optional"))).alias("_s")
    )
    return s.select(
        "feed",
        F.col("_s.name").alias("_names"),
        F.col("_s.spark_type").alias("_types"),
        F.col("_s.optional").alias("_optional"),
        F.size("_s").alias("_n"),
    )


def classify_by_row_schema(
    df: DataFrame,
    fields_col: str,
    align_col: Column | None,
    header_rules: bool = False,
    max_width: int | None = None,
    raw: bool = True,
) -> DataFrame:
    """Lenient typing when each row carries its own schema (columns from
    :func:`schema_arrays`), so one pass serves feeds with different schemas.

    Adds ``kept`` (the aligned fields, or all fields under header rules;
    raw tokens when ``raw``), and ``reason`` and ``field`` saying why a strict load
    would fail: ``malformed`` (the split failed), ``too_narrow`` (fewer fields than the
    schema, aligned layouts only) or ``bad_value`` with the first such field; null for
    good rows.  ``align_col`` holds ``"left"`` or ``"right"`` per row;
    ``None`` means the header rules (bind by position; empty or missing
    fields are null).  ``max_width`` (the widest schema) unrolls the field
    checks into scalar expressions that run in generated code.
    """
    f, n = F.col(fields_col), F.col("_n")
    if align_col is None:
        kept = f
    else:
        kept = F.when(
            F.size(f) >= n,
            F.when(align_col == "left", F.slice(f, F.lit(1), n)).otherwise(F.slice(f, -n, n)),
        )
    staged = df.withColumn("kept", kept)
    width = max_width or 0
    # Staged so each field is unquoted once and each check stays small: texts,
    # then one flag per field, then the first failing field's name.
    texts = []
    for i in range(width):
        t = F.get(F.col("kept"), i)
        texts.append((unquote(t) if raw else t).alias(f"__u{i}"))
    staged = staged.select("*", *texts)

    def bad(i: int) -> Column:
        t = F.col(f"__u{i}")
        ty = F.get(F.col("_types"), i)
        empty_ok = F.lit(True) if header_rules else (F.get(F.col("_optional"), i) & (ty != "string"))
        empty = t.isNull() | (t == "")
        return (F.lit(i) < n) & ~((empty_ok & empty) | dec.valid_as(t, ty))

    staged = staged.select("*", *[bad(i).alias(f"__b{i}") for i in range(width)])
    first_name = F.lit(None).cast("string")
    for i in reversed(range(width)):
        first_name = F.when(F.col(f"__b{i}"), F.get(F.col("_names"), i)).otherwise(first_name)
    staged = staged.withColumn("__first", F.when(f.isNotNull() & F.col("kept").isNotNull(), first_name))
    reason = (
        F.when(f.isNull(), F.lit(MALFORMED))
        .when(F.col("kept").isNull(), F.lit(TOO_NARROW))
        .when(F.col("__first").isNotNull(), F.lit(BAD_VALUE))
    )
    return staged.select(*df.columns, "kept", reason.alias("reason"), F.col("__first").alias("field"))
