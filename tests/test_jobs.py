"""The three load jobs on small feed files, including failures."""

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall.functions.avro_schema import load_schema
from landfall.plans import jobs
from landfall.sources import text
from landfall.sources.avro import read_avro, write_avro

SCHEMA = (
    '{"type": "record", "name": "post", "fields": [{"name": "author", "type": "string"}, '
    '{"name": "body", "type": "string"}, {"name": "epoch_s", "type": "long"}]}'
)
# Small made-up feeds in the three shapes the jobs must handle.
FIXTURES = {
    "tagged_quoted": '"H"|"batch 7"\n"H"|"who"|"what"|"when"\n"D"|"ann"|"hi  all"|"100"\n"D"|"bob"|"ok"|"200"\n"T"|"2"',
    "one_header": '"daily export"\n"ann"|"hi  all"|"100"\n"bob"|"ok"|"200"\n',
    "tagged_plain": "H|batch 7\nH|who|what|when\nD|ann|hi  all|100\nD|bob|ok|200\nT|2",
}
WANT = [("ann", "hi  all", 100), ("bob", "ok", 200)]
HT = {"tagged_quoted": (2, 1), "one_header": (1, 0), "tagged_plain": (2, 1)}


def _write(folder, name, content):
    path = os.path.join(folder, name + ".psv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(content)
    return path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _marker(spark, path, h='"H', t='"T'):
    return jobs.read_marked(text.scan_text_lines(spark, [path]), SCHEMA, h, t)


def _positional(spark, path, h, t, align):
    return jobs.read_positional(text.scan_text_files(spark, [path]), SCHEMA, h, t, align)


def _header(spark, path):
    return jobs.read_headered(text.scan_text_numbered_lines(spark, [path]), SCHEMA, order_col="line_no")


OUTCOMES = {
    # fixture: marker, positional left, positional right, header
    "tagged_quoted": (True, False, True, False),
    "one_header": (False, True, True, True),
    "tagged_plain": (False, False, True, False),
}


@pytest.mark.parametrize("name", sorted(FIXTURES))
def test_outcome_matrix(spark, scratch, name):
    path = _write(scratch, name, FIXTURES[name])
    h, t = HT[name]
    runs = [
        lambda: _marker(spark, path),
        lambda: _positional(spark, path, h, t, "left"),
        lambda: _positional(spark, path, h, t, "right"),
        lambda: _header(spark, path),
    ]
    for ok, run in zip(OUTCOMES[name], runs):
        if ok:
            assert _rows(run()) == WANT
        else:
            with pytest.raises(PySparkException):
                run().collect()


def test_unquoted_prefixes_load_plain_tags(spark, scratch):
    path = _write(scratch, "plain", FIXTURES["tagged_plain"])
    assert _rows(_marker(spark, path, "H|", "T|")) == WANT


def test_marker_prefix_semantics(spark, scratch):
    content = '"H"|"x"\n"Hank"|"a"|"1"\n"hank"|"b"|"2"\n"T"|"mid"\n"x"|"y"|"c"|"3"\n"a"|"b"|"c"|"d"|"e"|"4"\n"T"|"3"'
    path = _write(scratch, "m", content)
    assert _rows(_marker(spark, path)) == [("d", "e", 4), ("hank", "b", 2), ("y", "c", 3)]


def test_marker_too_narrow_names_file_and_text(spark, scratch):
    path = _write(scratch, "narrow", '"a"|"b"|"1"\n"short"|"2"\n')
    with pytest.raises(PySparkException) as e:
        _marker(spark, path).collect()
    assert "narrow.psv" in str(e.value) and '"short"|"2"' in str(e.value)


def test_header_pads_short_rows_and_each_file_loses_its_own_header(spark, scratch):
    a = _write(scratch, "a", "\n  \nauthor|body|epoch_s\nann|hi|1\nauthor|body|epoch_s\n#c|x|\nshort\n")
    b = _write(scratch, "b", '"A"|"B"|"C"|"D"\nbob||2|extra\n')
    rows = jobs.read_headered(text.scan_text_numbered_lines(spark, [a, b]), SCHEMA, order_col="line_no")
    with pytest.raises(PySparkException):
        rows.collect()  # "author|body|epoch_s" repeated later is data: epoch_s fails
    ok = _write(scratch, "c", "h\nann|hi|1\n#c|x|\nshort\n")
    rows = jobs.read_headered(text.scan_text_numbered_lines(spark, [ok, b]), SCHEMA, order_col="line_no")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [("ann", "hi", 1), ("#c", "x", None), ("short", None, None), ("bob", None, 2)], key=str)


def test_positional_quoted_newline_and_short_file(spark, scratch):
    a = _write(scratch, "a", 'HDR\r\n"ann"|"line1\nline2"|"100"\r\n"bob"|"ok"|"200"\r\nTRL\r\n')
    b = _write(scratch, "b", "HDR\nTRL\n")
    keep = _rows(jobs.read_positional(text.scan_text_files(spark, [a, b]), SCHEMA, 1, 1, "left", "drop"))
    assert keep == [("ann", "line1\nline2", 100), ("bob", "ok", 200)]
    with pytest.raises(PySparkException):
        jobs.read_positional(text.scan_text_files(spark, [a, b]), SCHEMA, 1, 1, "left", "keep").collect()


def test_overwrite_append_and_failed_overwrite(spark, scratch):
    target = os.path.join(scratch, "target")
    good = spark.createDataFrame([("a", "b", 1)], "author string, body string, epoch_s long")
    write_avro(good, target)
    write_avro(good, target)
    assert read_avro(spark, target).count() == 1
    write_avro(good, target, mode="append")
    assert read_avro(spark, target).count() == 2
    bad = good.select(F.raise_error(F.lit("boom")).cast("string").alias("author"), "body", "epoch_s")
    for mode in ("overwrite", "append"):
        with pytest.raises(PySparkException):
            write_avro(bad, target, mode=mode)
        assert read_avro(spark, target).count() == 2
    assert not [n for n in os.listdir(scratch) if "staging" in n]


def test_one_output_file_with_spark_record_name(spark, scratch):
    target = os.path.join(scratch, "t1")
    df = spark.range(50).select(F.col("id").cast("string").alias("s")).repartition(5)
    res = write_avro(df, target, num_files=1)
    files = glob.glob(os.path.join(target, "*.avro"))
    assert res.rows == 50 and len(files) == 1
    with open(files[0], "rb") as f:
        assert b"topLevelRecord" in f.read(4096)
    many = os.path.join(scratch, "t2")
    write_avro(df, many, num_files=3)
    assert len(glob.glob(os.path.join(many, "*.avro"))) == 3


def test_avro_schema_keeps_names(spark, scratch):
    target = os.path.join(scratch, "named")
    df = spark.createDataFrame([("a", "b", 1)], "author string, body string, epoch_s long")
    write_avro(df, target, avro_schema=SCHEMA)
    with open(glob.glob(os.path.join(target, "*.avro"))[0], "rb") as f:
        assert b'"post"' in f.read(4096)
    assert _rows(read_avro(spark, target)) == [("a", "b", 1)]


def test_catalog_load_keeps_record_name_and_nullable_columns(spark, sf001, scratch):
    from landfall.plans import feeds

    spec = feeds.spec_of(spark, sf001, "posts_hub")
    res = feeds.load_feed(spark, sf001, spec, scratch)
    with open(glob.glob(os.path.join(res.path, "*.avro"))[0], "rb") as f:
        head = f.read(8192)
    assert b'"name":"post"' in head and b'"namespace":"landing.social"' in head and b"Message text" in head
    back = read_avro(spark, res.path)
    assert all(f.nullable for f in back.schema.fields)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "string", "bigint"]


def test_every_file_gets_a_row_when_there_are_enough(spark, scratch):
    df = spark.range(8, numPartitions=8).withColumn("part", F.lit("x"))
    write_avro(df, f"{scratch}/eight", num_files=8)
    assert len([f for f in os.listdir(f"{scratch}/eight") if f.endswith(".avro")]) == 8
    assert sorted(r["id"] for r in read_avro(spark, f"{scratch}/eight").collect()) == list(range(8))


def test_schema_is_read_from_a_path(spark, scratch):
    text = '{"type": "record", "name": "r",\n "fields": [{"name": "id", "type": "int"}]}'
    with open(f"{scratch}/r.avsc", "w") as f:
        f.write(text)
    assert load_schema(spark, f"{scratch}/r.avsc") == text
