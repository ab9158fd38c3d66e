"""Per-file trimming, whole-file and line-held."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall.operators import trim


def _records(spark, sizes):
    rows = [(f"f{i}", p, n, f"r{p}") for i, n in enumerate(sizes) for p in range(n)]
    return spark.createDataFrame(rows, "path string, pos long, n long, record string")


@pytest.mark.parametrize(
    "n,h,t,mode,want",
    [(5, 2, 1, "keep", [2, 3]), (4, 2, 1, "keep", [2]), (3, 2, 1, "keep", [0, 1, 2]),
     (3, 2, 1, "drop", []), (3, 0, 0, "keep", [0, 1, 2]), (0, 1, 1, "keep", [])],
)
def test_trim_records_table(spark, n, h, t, mode, want):
    df = _records(spark, [n]) if n else spark.createDataFrame([], "path string, pos long, n long, record string")
    got = sorted(r.pos for r in trim.trim_records(df, h, t, mode).collect())
    assert got == want


def test_negative_counts_rejected(spark):
    with pytest.raises(ValueError):
        trim.trim_records(_records(spark, [3]), -1, 0)
    with pytest.raises(ValueError):
        trim.trim_lines(_records(spark, [3]), 0, -2)


def _expected(sizes, h, t, mode):
    out = set()
    for i, n in enumerate(sizes):
        keep = range(h, n - t) if h + t < n else (range(n) if mode == "keep" else [])
        out |= {(f"f{i}", p) for p in keep}
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=6), st.integers(0, 3), st.integers(0, 3),
       st.sampled_from(["keep", "drop"]), st.integers(1, 7))
def test_trim_lines_equals_slicing(spark, sizes, h, t, mode, parts):
    # Offsets are not contiguous and rows are spread over many partitions.
    rows = [(f"f{i}", 100 + 7 * p, f"l{p}") for i, n in enumerate(sizes) for p in range(n)]
    lines = spark.createDataFrame(rows, "path string, byte_offset long, line string").repartition(parts)
    got = {(r.path, (r.byte_offset - 100) // 7) for r in trim.trim_lines(lines, h, t, mode).collect()}
    assert got == _expected(sizes, h, t, mode)


def test_trim_lines_plan_bounds_the_shuffle(spark):
    lines = spark.createDataFrame([("f", 1, "a")], "path string, byte_offset long, line string")
    keys = trim._edge_keys(lines.select("path", "byte_offset"), 2, "path", "byte_offset", last=False)
    assert "WindowGroupLimit" in keys._jdf.queryExecution().executedPlan().toString()
    # The measured drop set is small, so the lines are joined without a shuffle.
    plan = trim.trim_lines(lines, 2, 1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
