"""Feeds whose schema changes, the item table and its history, against plain versions
that read the same files with Python's csv module."""

import csv
import io as textio
import itertools
import json
import os
from collections import defaultdict

import pytest
from compare import data_dir, diff
from pyspark.sql import functions as F

from landfall.functions.schema_change import SchemaChangeError
from landfall.plans import evolving, items, queries
from landfall.sources import storage, tables
from landfall.sources.latest import LatestTable
from landfall.streaming import io, jobs as sjobs

CASTS = {"int": int, "long": int, "double": float, "string": str}


def plain_changes(spark, folder, resends=True):
    """``(path, position, values by name, feed)`` of every detail record."""
    layouts, files = defaultdict(list), defaultdict(list)
    for r in tables.feed_layouts(spark, folder).where("layout = 'marker'").orderBy("valid_from").collect():
        layouts[r["feed"]].append((str(r["valid_from"]), json.loads(r["schema_json"])["fields"]))
    for r in tables.change_lines(spark, folder).orderBy("path", "byte_offset").collect():
        if r["feed"] in layouts:
            files[r["path"]].append(r["line"])
    seen, found = {}, []
    for path in sorted(files, key=str.encode):
        content, feed = "\n".join(files[path]), path.split("/")[1]
        if seen.setdefault((feed, content), path) != path and not resends:
            continue
        writer = [fields for since, fields in layouts[feed] if since <= path.split("/")[2]][-1]
        for at, record in enumerate(csv.reader(textio.StringIO(content, newline=""), delimiter="|")):
            if not record or record[0] in "HT":
                continue
            own = {}
            for field, text in zip(writer, record[-len(writer):]):
                kind = field["type"] if isinstance(field["type"], str) else field["type"][1]
                own[field["name"]] = None if text == "" and kind != "string" else CASTS[kind](text)
            new = {f["name"]: own.get(f["name"], own.get((f.get("aliases") or [None])[0], f.get("default"))) for f in layouts[feed][-1][1]}
            found.append((path, at, new, feed))
    return found


def plain_history(changes):
    of_item = defaultdict(dict)
    for path, at, c, _ in sorted(changes, key=lambda x: (x[2]["changed_s"], x[0].encode(), x[1])):
        of_item[c["item_id"]][c["changed_s"]] = None if c["op"] == "D" else tuple(c[v] for v in items.VALUES)
    periods = []
    for item, states in of_item.items():
        times = sorted(states)
        for state, group in itertools.groupby(times, key=states.get):
            start, *_, last = [*group] * 2
            after = times.index(last) + 1
            if state is not None:
                periods.append((item, start, times[after] if after < len(times) else None, *state))
    return periods


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_feeds_load_under_their_newest_schema(spark, folder):
    names = ["op", "item_id", "changed_s", "title", "qty", "price", "grade"]
    want = [(feed, *(c[n] for n in names)) for _, _, c, feed in plain_changes(spark, folder, resends=False)]
    assert not diff([tuple(r) for r in queries.load_evolving_feeds(spark, folder).collect()], want)


def test_history_and_current_items_agree_with_a_plain_version(spark, folder):
    want = plain_history(plain_changes(spark, folder))
    assert not diff([tuple(r) for r in queries.item_history(spark, folder).collect()], want)
    current = queries.merge_item_changes(spark, folder).select("item_id", *items.VALUES)
    assert not diff([tuple(r) for r in current.collect()], [(p[0], *p[3:]) for p in want if p[2] is None])


ORDERED = "item_id long, changed_s long, path string, start_offset long, idx int, op string, title string, qty long, price double, grade string"
#: Made-up changes: a late one after a delete, ties within a second, a null op, a return.
CHANGES = [
    (1, 10, "a", 0, 0, "I", "x", 1, None, ""), (1, 30, "b", 0, 0, "D", "x", 1, None, ""), (1, 20, "c", 0, 0, "U", "late", 2, 1.0, ""),
    (2, 10, "a", 9, 0, "I", "one", 1, None, ""), (2, 10, "a", 10, 0, "U", "two", None, None, None), (2, 10, "Z", 99, 0, "D", "", 0, None, ""),
    (3, 5, "a", 1, 0, "D", "", 0, None, ""), (3, 6, "a", 2, 0, None, "back", 3, None, "std"), (3, 90_000, "b", 1, 0, "U", "back", 3, None, "std"),
    (3, 180_000, "b", 2, 0, "U", "moved", 3, None, "std"), (4, 1, "a", 3, 0, "D", "", 0, None, ""),
]


def test_the_item_table_is_the_same_for_any_order_of_runs(spark, scratch):
    want = [(2, 10, "two", None, None, None), (3, 180_000, "moved", 3, None, "std")]
    for n, order in enumerate([CHANGES, CHANGES[::-1], CHANGES[1::2] + CHANGES[::2] + CHANGES[:3]]):
        table = items.item_table(spark, f"{scratch}/{n}")
        for low in range(0, len(order), 4):
            table.merge(spark.createDataFrame(order[low : low + 4], ORDERED))
            if low == 4:
                table.compact()
        assert sorted(map(tuple, items.current_items(table).collect())) == want


def test_periods_join_equal_neighbours_across_days(spark):
    got = sorted(map(tuple, items.item_periods(spark.createDataFrame(CHANGES, ORDERED)).collect()))
    assert got == [
        (1, 10, 20, "x", 1, None, ""), (1, 20, 30, "late", 2, 1.0, ""), (2, 10, None, "two", None, None, None),
        (3, 6, 180_000, "back", 3, None, "std"), (3, 180_000, None, "moved", 3, None, "std"),
    ]


def test_a_stopped_run_is_there_whole_or_not_at_all(spark, scratch, monkeypatch):
    table = LatestTable(spark, scratch, ["k"], ["at"])
    table.merge(spark.createDataFrame([(1, 1)], "k int, at int"), 0)
    more, rename = spark.createDataFrame([(1, 2), (2, 1)], "k int, at int"), storage.rename

    def stop_before(*_):
        raise InterruptedError

    def stop_after(*names):
        rename(*names)
        raise InterruptedError

    for stop, seen in ((stop_before, [(1, 1)]), (stop_after, [(1, 2), (2, 1)])):
        monkeypatch.setattr(storage, "rename", stop)
        with pytest.raises(InterruptedError):
            table.merge(more, 1)
        monkeypatch.undo()
        assert sorted(map(tuple, table.read().collect())) == seen
    table.merge(more, 1)
    assert sorted(map(tuple, table.read().collect())) == [(1, 2), (2, 1)]


def test_a_stream_gives_the_same_items_after_a_restart(spark, scratch):
    folder = data_dir("sf0.01")
    layouts = evolving.check_layouts(tables.feed_layouts(spark, folder))
    lines = tables.change_lines(spark, folder).where("feed like 'items%'")
    for part in (1, 0):  # the newer half of the files lands first
        landed = lines.where(F.pmod(F.xxhash64("path"), F.lit(2)) == part)
        landed.coalesce(1).write.mode("append").parquet(tables.table_path(scratch, "change_lines"))
        stream = io.stream_table(spark, scratch, "change_lines", max_files_per_trigger=1)
        got = sjobs.stream_item_changes(stream, layouts, f"{scratch}/items", f"{scratch}/checkpoint")
    want = queries.merge_item_changes(spark, folder)
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert len([n for n in os.listdir(f"{scratch}/items") if n.startswith("run-")]) == 2


def layouts_of(spark, *versions):
    rows = [("f", f"2026-01-0{i}", "marker", json.dumps({"type": "record", "name": "r", "fields": v})) for i, v in enumerate(versions, 1)]
    return spark.createDataFrame(rows, "feed string, valid_from string, layout string, schema_json string")


def test_impossible_changes_fail_before_data_is_read(spark):
    old = [{"name": "a", "type": "long"}]
    for new, why in (
        ([{"name": "a", "type": "int"}], "can't change from bigint to int"),
        ([{"name": "a", "type": "string"}], "can't change from bigint to string"),
        ([*old, {"name": "b", "type": "long"}], "no default"),
    ):
        with pytest.raises(SchemaChangeError, match=why):
            evolving.check_layouts(layouts_of(spark, old, new))


def test_bad_records_and_early_files_fail_with_their_text(spark):
    layouts = evolving.check_layouts(layouts_of(spark, [{"name": "a", "type": "int"}], [{"name": "b", "type": "double", "aliases": ["a"]}]))

    def read(day, line):
        rows = [(f"landing/f/{day}/x.psv", 0, line, "f")]
        return evolving.read_evolving(spark.createDataFrame(rows, "path string, byte_offset long, line string, feed string"), layouts).collect()

    assert [r["b"] for r in read("2026-01-01", '"D"|"7"') + read("2026-01-02", '"D"|"7.5"')] == [7.0, 7.5]
    for day, line, why in (("2025-12-31", "7", "no schema for the date"), ("2026-01-01", "7.5", "bad b value"), ("2026-01-01", '"7', "cannot cut")):
        with pytest.raises(Exception, match=f"{why}.*{day}/x.psv"):
            read(day, line)
