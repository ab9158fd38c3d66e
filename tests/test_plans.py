"""Physical plans keep the properties the jobs rely on at scale."""

import os

from pyspark.sql import functions as F

from landfall.plans import jobs
from landfall.sources import tables

SCHEMA = (
    '{"type": "record", "name": "r", "fields": [{"name": "a", "type": "string"}, '
    '{"name": "b", "type": ["null", "long"]}, {"name": "c", "type": "double"}]}'
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lines(spark):
    return spark.createDataFrame(
        [("f", 0, '"H"|"x"'), ("f", 8, '"D"|"a"|"1"|"2.5"'), ("f", 30, '"T"|"1"')],
        "path string, byte_offset long, line string",
    )


def test_marker_job_is_one_stage_without_python(spark):
    plan = _plan(jobs.read_marked(_lines(spark), SCHEMA))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_whole_file_positional_job_has_no_shuffle(spark):
    files = spark.createDataFrame([("f", 'h\n"a"|"1"|"2"\nt\n')], "path string, content string")
    plan = _plan(jobs.read_positional(files, SCHEMA, 1, 1, "left"))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


def test_header_job_does_not_shuffle_lines(spark):
    lines = spark.createDataFrame(
        [("f", 0, "a|b|c"), ("f", 6, "x|1|2.0")], "path string, byte_offset long, line string"
    )
    plan = _plan(jobs.read_headered(lines, SCHEMA))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan


def test_feed_filter_and_columns_reach_the_scan(spark, sf001):
    lines = tables.read_table(spark, sf001, "feed_lines").where(F.col("feed") == "posts_hub")
    plan = _plan(jobs.read_marked(lines, SCHEMA))
    assert "PushedFilters: [IsNotNull(feed), EqualTo(feed,posts_hub)" in plan
    assert "ReadSchema: struct<path:string,line:string,feed:string>" in plan


def test_scans_are_spread_only_when_asked(spark, sf001):
    assert "Exchange" not in _plan(tables.feed_lines(spark, sf001))
    assert ", 5) as int)), 5), REPARTITION_BY_NUM" in _plan(tables.feed_lines(spark, sf001, tasks=5))


def test_errors_name_the_whole_text(spark):
    from landfall.operators.typing import message

    text = "x" * 2000 + "end"
    row = spark.range(1).select(message("bad value", F.lit("f"), F.lit(text)).alias("m")).first()
    assert row["m"].endswith(text)


def test_previous_output_returns_after_a_stop(spark, scratch):
    from landfall.sources import avro, storage

    path = f"{scratch}/target"
    avro.write_avro(spark.range(3), path)
    storage.rename(spark, path, f"{scratch}/.{os.path.basename(path)}.replaced-00000001")  # as if stopped between the two renames
    assert avro.read_avro(spark, path).count() == 3
    avro.write_avro(spark.range(5), path)
    assert avro.read_avro(spark, path).count() == 5


def test_header_schema_check_finds_reordered_headers(spark):
    from landfall.plans import reports

    specs = spark.createDataFrame(
        [("m", "header", '{"type": "record", "name": "r", "fields": [{"name": "id", "type": "long"}, '
                         '{"name": "Seq", "type": "int"}]}')],
        "feed string, layout string, schema_json string",
    )
    # Made-up files: one matching header (case and quotes differ), one reordered, one short.
    lines = spark.createDataFrame(
        [("a", 0, "", "m"), ("a", 1, '"ID"|"seq"', "m"), ("a", 12, "1|2", "m"),
         ("b", 0, "seq|id", "m"), ("c", 0, "id", "m")],
        "path string, byte_offset long, line string, feed string",
    )
    got = {r.path: (r.matches, r.first_mismatch) for r in reports.header_schema_check(lines, specs).collect()}
    assert got == {"a": (True, None), "b": (False, 0), "c": (False, 1)}
