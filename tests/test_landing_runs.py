"""Whole landing runs, consolidated posts and replays, on files made up here and on the
landing tables."""

import datetime as dt

import pytest
from compare import diff
from pyspark.sql import functions as F

from landfall.plans import posts
from landfall.sources import storage, tables
from landfall.sources.avro import read_avro


def record(*fields):
    return '{"type": "record", "name": "r", "fields": [%s]}' % ", ".join('{"name": "%s", "type": %s}' % f for f in fields)


POST = record(("account", '"string"'), ("message", '"string"'), ("posted_s", '"long"'))
SPECS = [
    ("posts", "marker", "feed_lines", None, None, '"H', '"T', POST),
    ("more", "marker", "feed_lines", None, None, '"H', '"T', record(("posted_s", '["null", "long"]'), ("account", '"string"'), ("message", '"string"'))),
    ("reads", "header", "feed_lines", None, None, None, None, record(("id", '"long"'), ("n", '["null", "int"]'))),
    ("whole", "positional", "feed_files", 1, 1, None, None, record(("id", '"long"'))),
    ("held", "positional", "feed_lines", None, 1, None, None, record(("id", '"long"'))),
    ("odd", "marker", "feed_lines", None, None, '"H', '"T', record(("a", '{"type": "enum", "name": "e", "symbols": []}'))),
]
LINES = {
    "landing/posts/2026-09-01/a.psv": ['"H"|"x"', '"D"|"ann"|"hi"|"86400"', '"ann"|"hi"|"+086400"', '"D"|"bob"|"hi"|"x"', '"T"|"3"'],
    "landing/posts/2026-09-02/b.psv": ['"H"|"x"', '"D"|"ann"|"hi"|"86400"', '"ann"|"hi"|"+086400"', '"D"|"bob"|"hi"|"x"', '"T"|"3"'],
    "landing/posts/2026-09-03/c.psv": ['"D"|"eve"|"late"|"-1"', '"T"|"2"'],
    "landing/posts/2026-09-03/d.psv": ['"D"|"eve"|"no trailer"|"5"'],
    "landing/more/2026-09-01/a.psv": ['"D"|"86400"|"ann"|"hi"', '"D"|""|"ann"|"hi"', '"T"|"2"'],
    "landing/reads/2026-09-01/a.psv": ["", "ID|N", "1|2", "3", "4|99999999999", 'x"|1', '"5|6'],
    "landing/reads/2026-09-01/b.psv": ["ID|N"],
    "landing/held/2026-09-01/a.psv": ["7", "8", "EOF|2"],
    "landing/odd/2026-09-01/a.psv": ["a", '"T"|"1"'],
}
FILES = {
    "landing/whole/2026-09-01/a.psv": "h\n1|x\ny\nEOF|2\n",
    "landing/whole/2026-09-01/b.psv": 'h\n"1\nEOF|1\n',
    "landing/whole/2026-09-01/c.psv": "h\nEOF|0\n",
}


@pytest.fixture(scope="module")
def zone(spark):
    specs = [(f, lay, store, h, t, hp, tp, s, None, "|", f"lake/{f}") for f, lay, store, h, t, hp, tp, s in SPECS]
    schema = "feed string, layout string, store string, header_lines int, trailer_lines int, header_prefix string, trailer_prefix string, schema_json string, align string, delimiter string, target string"
    rows = []
    for path, lines in LINES.items():
        at = 0
        for line in lines:
            rows.append((path, at, line, path.split("/")[1]))
            at += len(line.encode()) + 1
    lines = spark.createDataFrame(rows, "path string, byte_offset long, line string, feed string")
    files = spark.createDataFrame([(p, c, p.split("/")[1]) for p, c in FILES.items()], "path string, content string, feed string")
    return lines, files, spark.createDataFrame(specs, schema)


def test_posts_are_counted_once_in_any_order_of_runs(spark, scratch, zone, monkeypatch):
    lines, _, specs = zone
    day = dt.date(1970, 1, 2)
    want = [
        (None, "ann", "hi", None, ("more",), 1), (day, "ann", "hi", 86400, ("more", "posts"), 5),
        (dt.date(1969, 12, 31), "eve", "late", -1, ("posts",), 1), (dt.date(1970, 1, 1), "eve", "no trailer", 5, ("posts",), 1),
    ]
    halves = [lines.where("path like '%/a.psv'"), lines.where("path not like '%/a.psv'")]
    for n, runs in enumerate(([lines], halves, [halves[1], halves[1], lines])):
        table = posts.PostDays(spark, f"{scratch}/{n}")
        for some in runs:
            table.add(some, specs)
        assert not diff([tuple(r) for r in table.read().collect()], want)

    table, rename = posts.PostDays(spark, f"{scratch}/stopped"), storage.rename
    table.add(halves[0], specs)
    for after in (False, True):  # a stop just before and just after the run comes into place

        def stop(*names, after=after):
            if after:
                rename(*names)
            raise InterruptedError

        monkeypatch.setattr(storage, "rename", stop)
        with pytest.raises(InterruptedError):
            table.add(lines, specs)
        monkeypatch.undo()
    table.add(lines, specs)
    assert not diff([tuple(r) for r in table.read().collect()], want)


def test_dates_outside_the_calendar_are_null(spark):
    seconds = [-62_135_596_801, -62_135_596_800, 253_402_300_799, 253_402_300_800, 2**62, None]
    got = spark.createDataFrame([(s,) for s in seconds], "s long").select(posts.posted_date(F.col("s")).cast("string")).collect()
    assert [r[0] for r in got] == [None, "0001-01-01", "9999-12-31", None, None, None]
