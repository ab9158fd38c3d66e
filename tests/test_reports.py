"""Reports over a small landing zone made up for these tests, with the expected
rows worked out by hand."""

from datetime import date, datetime

import pytest

from landfall.plans import reports

SCHEMA = '{"type":"record","name":"r","fields":[{"name":"id","type":"int"},{"name":"name","type":"string"}]}'
A, B, C = "landing/counts/2026-09-01/a.psv", "landing/counts/2026-09-02/b.psv", "landing/counts/undated/c.psv"
D = "landing/counts/2026-09-03/d.psv"  # logged, never landed
F1, F2 = "landing/orders/2026-09-01/f.psv", "landing/orders/2026-09-01/f.resend.psv"
F3 = "landing/orders/2026-09-01/g.psv"


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (A, 0, "id|name"), (A, 8, "1|x"), (A, 12, "2|y|z"),
        (B, 0, '"ID"|"Name"'), (B, 12, 'bad|"open'),
        (C, 0, ""), (C, 1, "name|id"), (C, 9, "x|3"),
    ]
    return spark.createDataFrame([(*r, "counts") for r in rows], "path string, byte_offset bigint, line string, feed string")


@pytest.fixture(scope="module")
def files(spark):
    text = '1|a\n2|"b\nc"\n'
    rows = [(F1, text, "orders"), (F2, text, "orders"), (F3, '1|"open', "orders")]
    return spark.createDataFrame(rows, "path string, content string, feed string")


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (1, A, date(2026, 9, 1), datetime(2026, 9, 3, 0, 0, 0), 18),
        (2, B, date(2026, 9, 2), datetime(2026, 9, 5, 6, 0, 0), 5),
        (2, B, date(2026, 9, 2), datetime(2026, 9, 5, 6, 0, 0), 5),  # logged twice
        (3, D, date(2026, 9, 3), datetime(2026, 9, 3, 1, 0, 0), None),
        (4, D, date(2026, 9, 3), datetime(2026, 9, 9, 1, 0, 0), 70),  # redelivered
    ]
    schema = "delivery_id bigint, path string, business_date date, arrived_at timestamp, bytes bigint, feed string"
    return spark.createDataFrame([(*r, "counts") for r in rows], schema)


def specs(spark, *rows):
    """Catalog rows: feed, layout, store, header and trailer count, header and trailer prefix."""
    schema = (
        "feed string, layout string, store string, header_lines int, trailer_lines int, header_prefix string, "
        "trailer_prefix string, align string, delimiter string, schema_json string, target string"
    )
    return spark.createDataFrame([(*r, "left", "|", SCHEMA, r[0]) for r in rows], schema)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expect(df, *rows):
    assert found(df) == sorted(rows, key=repr)


def test_feed_schema_drift(lines):
    expect(
        reports.feed_schema_drift(lines),
        ("counts", date(2026, 9, 1), "id|name", 1, 2, [2, 3], date(2026, 9, 1)),
        ("counts", date(2026, 9, 2), '"ID"|"Name"', 1, 2, [], date(2026, 9, 1)),
        ("counts", None, "name|id", 1, 2, [2], None),
    )


def test_field_width_profile(lines):
    expect(
        reports.field_width_profile(lines),
        (A, "counts", 2, 2), (A, "counts", 3, 1), (B, "counts", 2, 1), (B, "counts", None, 1),
        (C, "counts", 1, 1), (C, "counts", 2, 2),
    )


def test_decode_error_counts(spark, lines):
    catalog = specs(spark, ("counts", "header", "feed_lines", None, None, None, None))
    expect(reports.decode_error_counts(lines, catalog), ("counts", "id", 3, 1), ("counts", "name", 3, 0))


def test_file_record_counts(files):
    expect(
        reports.file_record_counts(files),
        (F1, "orders", 2, 12, False, False, True), (F2, "orders", 2, 12, False, False, True),
        (F3, "orders", None, 7, False, False, False),
    )


def test_duplicate_files(lines, files):
    expect(reports.duplicate_files(lines, files), (F2, "orders", F1))


def test_late_deliveries_count_from_the_first_arrival(log):
    expect(reports.late_deliveries(log, 2), (B, "counts", date(2026, 9, 2), datetime(2026, 9, 5, 6), 3))


def test_reconcile_deliveries(log, lines, files):
    expect(
        reports.reconcile_deliveries(log, lines, files.limit(0)),
        (A, "counts", 1, True, 17, 18, "ok"),  # the log counts the final line end
        (B, "counts", 1, True, 21, 5, "size_mismatch"),
        (C, "counts", 0, True, 12, None, "not_logged"),
        (D, "counts", 2, False, None, 70, "not_landed"),
    )


def test_feed_volume_daily_accepts_undated_paths(log, lines, files):
    expect(
        reports.feed_volume_daily(log, lines, files),
        ("counts", date(2026, 9, 1), 1, 1, 3, 17), ("counts", date(2026, 9, 2), 1, 1, 2, 21),
        ("counts", date(2026, 9, 3), 1, 0, 0, 0), ("counts", None, 0, 1, 3, 12),
        ("orders", date(2026, 9, 1), 0, 3, 7, 31),
    )


def test_check_trailer_counts(spark, files):
    rows = [("p1", 0, "H|x"), ("p1", 4, "D|1"), ("p1", 8, "D|2"), ("p1", 12, "T|3"), ("p2", 0, "D|1"),
            ("p3", 0, "D|1"), ("p3", 4, "T|1"), ("p4", 0, "T|many")]
    posts = spark.createDataFrame([(*r, "posts") for r in rows], "path string, byte_offset bigint, line string, feed string")
    catalog = specs(
        spark, ("posts", "marker", "feed_lines", None, None, "H", "T"), ("orders", "positional", "feed_files", 0, 1, None, None)
    )
    expect(
        reports.check_trailer_counts(posts, files, catalog),
        ("p1", "posts", 3, 2, "mismatch"), ("p2", "posts", None, 1, "missing"), ("p3", "posts", 1, 1, "ok"),
        ("p4", "posts", None, 0, "unreadable"), (F1, "orders", None, 1, "unreadable"),
        (F2, "orders", None, 1, "unreadable"), (F3, "orders", None, None, "unreadable"),
    )
