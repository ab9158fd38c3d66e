"""Jobs on a few lines made up here, with results worked out by hand."""

from landfall.plans import delimited, queries, reports
from landfall.sources import tables

LINES = "path string, byte_offset long, line string, feed string"


def test_a_delimited_scan_pads_cuts_and_skips(spark):
    lines = ["", "a|b|c", "1|2|3", "short", "1|2|3|4", "  ", '"q|x"|"say ""hi"""|', 'bad"|x', '"open|1|2', "a|b|c", "#|x|y", "||"]
    rows = spark.createDataFrame([("f", i, line, "g") for i, line in enumerate(lines)] + [("only", 0, "a|b|c", "g")], LINES)
    got = {r["byte_offset"]: tuple(r)[2:] for r in delimited.scan_delimited(rows, ["a", "b", "c"]).collect()}
    assert got == {
        2: ("1", "2", "3"), 3: ("short", None, None), 4: ("1", "2", "3"), 6: ("q|x", 'say "hi"', None), 7: ('bad"', "x", None),
        8: (None, None, None), 9: ("a", "b", "c"), 10: ("#", "x", "y"), 11: (None, None, None),
    }


def test_resent_files_are_those_with_the_same_lines(spark):
    files = {"g/a": ["x", "y"], "g/b": ["x", "y"], "g/c": ["y", "x"], "g/d": ["x", "y "], "h/a": ["x", "y"], "g/0": ["x", "y"], "g/e": ["x", "y", ""]}
    rows = [(p, i * 2, line, p[0]) for p, lines in files.items() for i, line in enumerate(lines)]
    got = {(r["path"], r["same_as"]) for r in reports.duplicate_line_files(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {("g/a", "g/0"), ("g/b", "g/0")}


def test_copies_of_a_row_are_sampled_apart(spark, scratch, sf001):
    """One row 4,000 times, made up for this test: about the wanted share is kept."""
    tables.feed_specs(spark, sf001).write.parquet(tables.table_path(scratch, "feed_specs"))
    rows = spark.range(4000).selectExpr("'landing/posts_hub/2026-09-01/a.psv' path", "id * 20 byte_offset", "'\"D\"|\"a\"|\"b\"|\"7\"' line", "'posts_hub' feed")
    rows.write.parquet(tables.table_path(scratch, "feed_lines"))
    found = [queries.sample_feed_records(spark, scratch, 0.25, seed).collect() for seed in (1, 1, 2)]
    assert found[0] == found[1] and all(890 < len(f) < 1110 and tuple(f[0]) == ("a", "b", 7) for f in found)
