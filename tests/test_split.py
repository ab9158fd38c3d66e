"""Quote-aware splitting, joining and record cutting."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.functions import text
from landfall.operators import records
from landfall.operators.fields import join_fields, keep_fields, with_fields

# Made-up lines covering each quoting rule.
SPLITS = [
    ('"a"|"b|c"|"1"', ["a", "b|c", "1"]),
    ("a||", ["a", "", ""]),
    ('"x ""y"" z"|""|3', ['x "y" z', "", "3"]),
    ('a"b|c', ['a"b', "c"]),
    ('"a" |b', ["a", "b"]),
    ('"a"\t|b', ["a", "b"]),
    ("p\\|q", ["p\\", "q"]),
    ("", [""]),
    ("  spaced  |x", ["  spaced  ", "x"]),
    ('"open|b', None),
    ('"a"x|b', None),
    ('"multi\nline"|2', ["multi\nline", "2"]),
]


def _split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, line string")
    return {r.id: r.fields for r in with_fields(df).collect()}


def test_split_cases(spark):
    got = _split(spark, [s for s, _ in SPLITS])
    for i, (line, want) in enumerate(SPLITS):
        assert got[i] == want, line


def test_split_null_line(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert with_fields(df).collect()[0].fields is None


def test_join_round_trip_and_raw(spark):
    df = spark.createDataFrame([(["a|b", 'q"x', "plain", " sp ", "", "l\nf"],)], "fields array<string>")
    minimal = join_fields(df, out="t").collect()[0].t
    assert minimal == '"a|b"|"q""x"|plain| sp ||"l\nf"'
    raw = join_fields(df, out="t", quote="none").collect()[0].t
    assert raw == 'a|b|q"x|plain| sp ||l\nf'
    back = _split(spark, [minimal])[0]
    assert back == ["a|b", 'q"x', "plain", " sp ", "", "l\nf"]


def test_keep_first_last(spark):
    df = spark.createDataFrame(
        [(1, ["a", "b", "c"]), (2, ["x", "a", "b", "c"]), (3, ["x", "y", "z", "a", "b", "c"]), (4, ["a", "b"]), (5, None)],
        "id int, fields array<string>",
    )
    last = {r.id: (r.width, r.kept) for r in keep_fields(df, 3, "right").collect()}
    assert last == {1: (3, ["a", "b", "c"]), 2: (4, ["a", "b", "c"]), 3: (6, ["a", "b", "c"]), 4: (2, None)}
    first = {r.id: r.kept for r in keep_fields(df, 3, "left").collect()}
    assert first[3] == ["x", "y", "z"] and first[4] is None


field_text = st.text(alphabet=st.sampled_from(list('ab |"\n\r\té漢') ), max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(field_text, min_size=1, max_size=5), min_size=1, max_size=6))
def test_split_matches_python_csv_writer(spark, rows):
    lines = []
    for r in rows:
        buf = io.StringIO()
        csv.writer(buf, delimiter="|", quotechar='"', lineterminator="", quoting=csv.QUOTE_MINIMAL).writerow(r)
        lines.append(buf.getvalue())
    got = _split(spark, lines)
    for i, r in enumerate(rows):
        # Python writes a lone empty field as "" (quoted), which splits back to "".
        assert got[i] == r, (lines[i], r)


CUT = [
    ("a|b\nc|d\n", ["a|b", "c|d"]),
    ("a|b\r\nc|d", ["a|b", "c|d"]),
    ("a\rb\r\n\nc", ["a", "b", "", "c"]),
    ('"x\ny"|1\n2\n', ['"x\ny"|1', "2"]),
    ("﻿h|1\nd|2\n", ["h|1", "d|2"]),
    ("", []),
    ("\n", [""]),
    ('"open\nx', None),
    ('"a"b|c\n', None),
]


def test_cut_records(spark):
    df = spark.createDataFrame([(str(i), c) for i, (c, _) in enumerate(CUT)], "path string, content string")
    got = {r.path: r.records for r in records.cut_records(df).collect()}
    for i, (c, want) in enumerate(CUT):
        assert got[str(i)] == want, repr(c)


def test_explode_records_positions(spark):
    df = spark.createDataFrame([("f", 'h\n"a\nb"|1\nt\n')], "path string, content string")
    rows = sorted((r.pos, r.n, r.record) for r in records.explode_records(df).collect())
    assert rows == [(0, 3, "h"), (1, 3, '"a\nb"|1'), (2, 3, "t")]


def test_scan_lines_cuts_quoted_newlines(spark):
    df = spark.createDataFrame([("f", '﻿h\r\n"a\nb"|1\rt\n')], "path string, content string")
    rows = sorted((r.line_no, r.line) for r in records.scan_lines(df).collect())
    assert rows == [(0, "h"), (1, '"a'), (2, 'b"|1'), (3, "t")]


def test_scan_files_rebuilds_text(spark):
    df = spark.createDataFrame(
        [("p", 10, "b", "f"), ("p", 0, "a", "f"), ("p", 5, "", "f")], "path string, byte_offset long, line string, feed string"
    )
    r = records.scan_files(df).collect()[0]
    assert (r.content, r.lines) == ("a\n\nb", 3)


def test_split_evaluates_regex_once(spark):
    df = spark.createDataFrame([("a|b",)], "line string")
    out = with_fields(df).select(F.size("fields"), F.col("fields")[0])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_delimiter_parameter(spark):
    df = spark.createDataFrame([('a,"b,c",d',)], "line string")
    assert with_fields(df, delimiter=",").collect()[0].fields == ["a", "b,c", "d"]
    assert text.field_token_pattern(",").endswith(",")
