"""Records cut from line-held files equal records cut from the rebuilt file."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall.operators import line_records, records
from landfall.plans import jobs
from landfall.sources import tables


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        off = 0
        for line in lines:
            rows.append((name, off, line))
            off += len(line.encode()) + 1
    return spark.createDataFrame(rows, "path string, byte_offset long, line string")


def _both(lines, chunk):
    got, bad = line_records.cut_line_records(lines, chunk_bytes=chunk)
    files = records.scan_files(lines.withColumn("feed", F.lit("f"))).select("path", "content")
    want = records.explode_records(files)
    want_bad = records.cut_records(files).where("records is null").select("path")
    return (
        sorted((r.path, r.record) for r in got.collect()),
        sorted((r.path, r.record) for r in want.collect()),
        sorted(r.path for r in bad.collect()),
        sorted(r.path for r in want_bad.collect()),
    )


# Made-up files: quoted newlines, CR terminators, a byte-order mark, empty
# lines, an unclosed quote and text after a closing quote.
CRAFTED = {
    "a": ['"H"|"x"', '"D"|"multi', 'line"|"1"', '"D"|"ok"|"2"', '"T"|"2"'],
    "b": ["﻿h|1", '"x', "", "y", 'z"|2', "last"],
    "c": ["a|b\r", "c\rd|e", '"q\r', 'w"|1\r', ""],
    "d": ['"open|never', "closed"],
    "e": ['"a"x|b'],
    "f": ["", "", "x", ""],
    "g": ['"p"|"', '"', '"|3'],
    "h": ['a"b|"c', 'd"|e'],
    "i": ["\r"],
}


@pytest.mark.parametrize("chunk", [1, 5, 1 << 20])
def test_crafted_files(spark, chunk):
    got, want, bad, want_bad = _both(_lines(spark, CRAFTED), chunk)
    assert got == want and bad == want_bad == ["d", "e", "g"]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(st.text(alphabet=st.sampled_from(list('ab |"\r\n')), max_size=6), min_size=1, max_size=3),
                min_size=1, max_size=5), st.sampled_from([1, 7, 1 << 20]))
def test_written_files_cut_alike(spark, rows, chunk):
    buf = io.StringIO()
    csv.writer(buf, delimiter="|", lineterminator="\n").writerows(rows)
    lines = buf.getvalue().split("\n")[:-1]
    got, want, bad, want_bad = _both(_lines(spark, {"w": lines}), chunk)
    assert got == want and bad == want_bad


def test_landing_lines_cut_alike(spark, sf001):
    lines = tables.read_table(spark, sf001, "feed_lines").select("path", "byte_offset", "line")
    got, want, bad, want_bad = _both(lines, 4096)
    assert got == want and bad == want_bad


def test_marker_records_job_fails_on_uncuttable_file(spark):
    schema = ('{"type": "record", "name": "r", "fields": [{"name": "a", "type": "string"}, '
              '{"name": "b", "type": "long"}]}')
    ok = jobs.read_marked_line_records(_lines(spark, {"a": ['"H"|"x"', '"D"|"two', 'lines"|"5"']}), schema)
    assert [tuple(r) for r in ok.collect()] == [("two\nlines", 5)]
    with pytest.raises(PySparkException):
        jobs.read_marked_line_records(_lines(spark, {"d": ['"D"|"open|never']}), schema).collect()
