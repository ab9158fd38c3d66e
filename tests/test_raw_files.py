"""Loads of raw text files that are read in parts of various sizes."""

import os
import random

import pytest
from pyspark.sql import functions as F

from landfall.plans import jobs
from landfall.sources import tables, text

SCHEMA = '{"type": "record", "name": "r", "fields": [{"name": "a", "type": "long"}, {"name": "b", "type": ["null", "string"]}]}'


@pytest.fixture(params=[16, 100, 1 << 20])
def part_bytes(spark, request):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], 1)
    yield request.param
    for name, value in zip(names, old):
        spark.conf.set(name, value)


def write(folder, files):
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write(lines if isinstance(lines, str) else "".join(line + "\n" for line in lines))


def files(seed):
    """Made-up files: blank lines at the start, repeated headers, one line, none."""
    rng = random.Random(seed)
    found = {f"f{i}": ["id|name", *(f"{rng.randrange(10**rng.randint(1, 12))}|n{j}" for j in range(rng.randint(1, 40)))] for i in range(4)}
    found["blank"] = [""] * 30 + ["  ", "id|name", "", "1|x", "1|x", "", "2|"]
    found["one"] = ["id|name"]
    found["empty"] = []
    return found


def test_lines_keep_their_numbers(spark, scratch, part_bytes):
    made = files(1)
    write(scratch, made)
    rows = text.scan_text_numbered_lines(spark, scratch).collect()
    got = {name: sorted((r["line_no"], r["line"]) for r in rows if r["path"].endswith("/" + name)) for name in made}
    assert got == {name: list(enumerate(lines)) for name, lines in made.items()}
    assert {os.path.basename(r["path"]): (r["n"], r["head"]) for r in rows} == {
        name: (len(lines), next(i for i, line in enumerate(lines) if line.strip())) for name, lines in made.items() if lines
    }


def test_every_file_loses_only_its_own_header(spark, scratch, part_bytes):
    made = files(2)
    write(scratch, made)
    want = [(int(a), b or None) for lines in made.values() for a, b in (x.split("|") for x in lines if x.strip() and x != "id|name")]
    got = [tuple(r) for r in jobs.read_headered_files(spark, scratch, SCHEMA).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_first_and_last_lines_are_trimmed_per_file(spark, scratch, part_bytes):
    made = {f"f{i}": ["x", "y" * 50 * i, *(f"{i}|{j}|more" for j in range(i * 9)), "end" * 20 * i] for i in range(1, 5)}
    made["last"] = "h\nh\n7|seven\nend"  # no line break at the end
    write(scratch, made)
    want = [(i, str(j)) for i in range(1, 5) for j in range(i * 9)] + [(7, "seven")]
    assert sorted(map(tuple, jobs.read_positional_files(spark, scratch, SCHEMA, 2, 1).collect())) == sorted(want)
    write(scratch, {"short": ["1|a", "2|b"]})
    kept = jobs.read_positional_files(spark, f"{scratch}/short", SCHEMA, 1, 1)
    assert sorted(map(tuple, kept.collect())) == [(1, "a"), (2, "b")]
    assert jobs.read_positional_files(spark, f"{scratch}/short", SCHEMA, 1, 1, short_file="drop").count() == 0


def test_a_bad_line_names_its_file(spark, scratch):
    write(scratch, {"bad.psv": ["id|name", "1|x", "two|y"]})
    with pytest.raises(Exception, match="bad.psv: two|y"):
        jobs.read_headered_files(spark, scratch, SCHEMA).collect()


def test_scans_are_spread_evenly_without_a_sort_in_memory(spark, scratch, capsys):
    spark.range(5000, numPartitions=1).selectExpr("id % 7 as a", "id as b").write.parquet(f"{scratch}/t")
    rows = tables.spread(spark.read.parquet(f"{scratch}/t"), 5)
    rows.explain()
    assert "RoundRobinPartitioning" not in capsys.readouterr().out  # Spark sorts rows before these
    counts = rows.groupBy(F.spark_partition_id()).count().collect()
    assert [n for _, n in counts] == [1000] * 5
    assert sorted(r["b"] for r in rows.collect()) == list(range(5000))
