"""Decoders and Avro schema resolution."""

import math

import pytest
from pyspark.sql import functions as F

from landfall.functions import decode as dec
from landfall.functions.avro_schema import UnsupportedSchemaError, check_schemas, resolve_schema


def _run(spark, texts, fn):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    value, valid = fn(F.col("t"))
    return [(r.v, r.ok) for r in df.select("i", value.alias("v"), valid.alias("ok")).orderBy("i").collect()]


def test_int(spark):
    got = _run(spark, ["+7", "007", "-2147483648", "", " 7", "1.0", "2147483648", "1e3", "٣"], dec.decode_int)
    assert got == [(7, True), (7, True), (-2147483648, True)] + [(None, False)] * 6


def test_long(spark):
    got = _run(spark, ["2147483648", "9223372036854775808", "-9223372036854775808", "1.759e9"], dec.decode_long)
    assert got == [(2147483648, True), (None, False), (-9223372036854775808, True), (None, False)]


def test_boolean(spark):
    got = _run(spark, ["true", "TRUE", "True", "false", "yes", "1", "Y", "", " true", None], dec.decode_boolean)
    assert [v for v, _ in got] == [True, True, True] + [False] * 7
    assert all(ok for _, ok in got)


def test_double_and_float(spark):
    texts = ["1.5", "1e3", " 230.5 ", "2.305e2", "-Infinity", "NaN", "abc", "23,4", "", ".5", "0x10", "1d"]
    d = _run(spark, texts, dec.decode_double)
    assert d[:4] == [(1.5, True), (1000.0, True), (230.5, True), (230.5, True)]
    assert d[4] == (float("-inf"), True) and math.isnan(d[5][0]) and d[5][1]
    assert d[6:9] == [(None, False)] * 3 and d[9] == (0.5, True) and d[10:] == [(None, False)] * 2
    f = _run(spark, ["0.1", "3.4028235e38", "x"], dec.decode_float)
    assert f[0][0] == pytest.approx(0.1, rel=1e-7) and f[0][1] and f[2] == (None, False)


def test_union_empty_is_null(spark):
    got = _run(spark, ["5", "", "x"], lambda c: dec.decode_union(c, "bigint"))
    assert got == [(5, True), (None, True), (None, False)]
    s = _run(spark, ["5", ""], lambda c: dec.decode_union(c, "string"))
    assert s == [("5", True), ("", True)]


def _schema(*types):
    import json

    return json.dumps({"type": "record", "name": "r", "doc:": "x", "fields": [{"name": f"f{i}", "type": t} for i, t in enumerate(types)]})


def test_resolve_types_and_unions(spark):
    s = resolve_schema(spark, _schema("string", "int", "long", "boolean", "float", "double",
                                       ["null", "long"], ["long", "null"], ["int", "string"],
                                       {"type": "long", "logicalType": "timestamp-millis"}))
    assert [f.spark_type for f in s.fields] == [
        "string", "int", "bigint", "boolean", "float", "double", "bigint", "bigint", "string", "bigint"]
    assert [f.optional for f in s.fields][6:9] == [True, True, True]


@pytest.mark.parametrize("bad", ["bytes", "null", {"type": "enum", "name": "e", "symbols": ["A"]},
                                 {"type": "fixed", "name": "f", "size": 2}, {"type": "array", "items": "int"},
                                 {"type": "map", "values": "int"}, ["null", "bytes"]])
def test_unsupported_types_fail_before_data(spark, bad):
    with pytest.raises(UnsupportedSchemaError):
        resolve_schema(spark, _schema("string", bad))


def test_check_schemas_reports_first_bad_field(spark):
    specs = spark.createDataFrame(
        [("ok", _schema("string", "long")), ("bad", _schema("string", "bytes", {"type": "enum", "name": "e", "symbols": ["A"]}))],
        "feed string, schema_json string",
    )
    got = {r.feed: (r.supported, r.field_count, r.reason) for r in check_schemas(specs).collect()}
    assert got == {"ok": (True, 2, None), "bad": (False, None, "f1")}
