"""Restartable jobs: streams over arriving files, delivery-driven loads and
catalog runs end with the same result however often they are stopped."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff, duckdb_rows
from landfall.plans import feeds, jobs
from landfall.plans.incremental import DeliveryLoader, cutoffs_for
from landfall.plans.reference_sql import BY_JOB
from landfall.sources import storage, tables
from landfall.sources.avro import read_avro
from landfall.streaming import io, jobs as sjobs


def _land(folder, name, table, groups, k):
    """Write the rows of a table whose path falls in group ``k`` as one
    arriving Parquet file (whole feed files per arrival)."""
    t = pq.read_table(table)
    paths = sorted(set(t.column("path").to_pylist()))
    chosen = {p for i, p in enumerate(paths) if i % groups == k}
    mask = [p in chosen for p in t.column("path").to_pylist()]
    pq.write_table(t.filter(mask), os.path.join(folder, f"{name}-{k:03d}.parquet"))


def test_stream_marker_and_header_survive_restarts(spark, scratch, sf001):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    src = os.path.join(sf001, "feed_lines.parquet")
    _land(landing, "feed_lines", src, 3, 0)
    marked = feeds.spec_of(spark, sf001, "posts_hub")
    header = feeds.spec_of(spark, sf001, "reads_m01")
    out_m, ck_m = os.path.join(scratch, "m"), os.path.join(scratch, "ckm")
    out_h, ck_h = os.path.join(scratch, "h"), os.path.join(scratch, "ckh")
    for k in range(3):
        if k:
            _land(landing, "feed_lines", src, 3, k)
        # Every call is a fresh query restarted from its checkpoint.
        lines = io.stream_table(spark, landing, "feed_lines", max_files_per_trigger=1)
        got_m = sjobs.stream_marked(lines, marked, marked.schema(spark), out_m, ck_m)
        got_h = sjobs.stream_headered(lines, header, header.schema(spark), out_h, ck_h)
    lines = io.stream_table(spark, landing, "feed_lines")
    sjobs.stream_marked(lines, marked, marked.schema(spark), out_m, ck_m)  # nothing new: no repeats
    want_m = feeds.read_feed(spark, sf001, marked)
    want_h = feeds.read_feed(spark, sf001, header)
    assert not diff([tuple(r) for r in got_m.collect()], [tuple(r) for r in want_m.collect()])
    assert not diff([tuple(r) for r in got_h.collect()], [tuple(r) for r in want_h.collect()])


def test_commit_batch_is_idempotent(spark, scratch):
    df = spark.range(5).select(F.col("id").cast("string").alias("s"))
    target = os.path.join(scratch, "t")
    assert io.commit_batch(df, target, 7)
    assert not io.commit_batch(df, target, 7)  # a replayed batch is skipped
    assert io.read_batches(spark, target).count() == 5


def _want_deliveries(folder):
    cols, rows = duckdb_rows(folder, BY_JOB["incremental_ingest_deliveries"])
    return rows


def test_delivery_loads_resume_after_a_stop(spark, scratch):
    folder = data_dir("sf0.1")
    spec = feeds.spec_of(spark, folder, "posts_r01")
    log = tables.deliveries(spark, folder)
    lines = tables.feed_lines(spark, folder)
    cut = cutoffs_for(log, "posts_r01", runs=4)
    for policy in ("once", "reload"):
        state = os.path.join(scratch, policy)
        first = DeliveryLoader(spark, spec, lines, log, state, policy)
        b = first.run(cut[0])
        assert b >= 1
        # Simulate a stop between committing the batch and its ledger entry.
        os.rename(os.path.join(state, "ledger", f"batch-{b:08d}"), os.path.join(state, "ledger", f"_pending-{b:08d}"))
        again = DeliveryLoader(spark, spec, lines, log, state, policy)
        for c in cut:
            again.run(c)
        again.run(cut[-1])  # a repeated run loads nothing new
        got = again.read_target().select("path", "account", "message", "posted_s")
        problem = diff([tuple(r) for r in got.collect()], _want_deliveries(folder))
        assert not problem, (policy, problem)


def test_render_round_trip(spark, sf001):
    from landfall.plans import queries as q

    rows = q.ingest_headered(spark, sf001)
    lines = q.render_feed(spark, sf001)
    assert lines.count() == rows.count() + 1
    numbered = lines.select(F.lit("r.psv").alias("path"), F.monotonically_increasing_id().alias("byte_offset"), "line")
    back = jobs.read_headered(numbered, feeds.spec_of(spark, sf001, "reads_m01").schema_json)
    assert not diff([tuple(r) for r in back.collect()], [tuple(r) for r in rows.collect()])


def test_sample_is_seeded_and_within_bounds(spark, sf001):
    from landfall.plans import queries as q

    full = q.ingest_marked(spark, sf001)
    m = full.count()
    a = sorted(map(tuple, q.sample_feed_records(spark, sf001, fraction=0.2, seed=3).collect()))
    b = sorted(map(tuple, q.sample_feed_records(spark, sf001, fraction=0.2, seed=3).collect()))
    assert a == b
    assert abs(len(a) - m * 0.2) <= 4 * (m * 0.2 * 0.8) ** 0.5 + 1
    assert not (set(a) - set(map(tuple, full.collect())))


def test_delivery_load_without_deliveries_is_empty(spark, scratch, sf001):
    spec = feeds.spec_of(spark, sf001, "posts_r01")
    log = tables.deliveries(spark, sf001).limit(0)
    loader = DeliveryLoader(spark, spec, tables.feed_lines(spark, sf001), log, scratch, "once")
    assert cutoffs_for(log, "posts_r01") == []
    assert loader.run(None) == 0
    assert loader.read_target().columns == ["path", "account", "message", "posted_s"]
    assert loader.read_target().count() == 0


def test_stream_reads_a_table_of_part_files(spark, scratch, sf001):
    tables.feed_lines(spark, sf001).repartition(3).write.parquet(tables.table_path(scratch, "feed_lines"))
    spec = feeds.spec_of(spark, sf001, "posts_hub")
    lines = io.stream_table(spark, scratch, "feed_lines", max_files_per_trigger=1)
    got = sjobs.stream_marked(lines, spec, spec.schema(spark), os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in feeds.read_feed(spark, sf001, spec).collect()])


def test_reload_resumes_after_a_stop_while_replacing_a_batch(spark, scratch, monkeypatch):
    folder = data_dir("sf0.1")
    spec = feeds.spec_of(spark, folder, "posts_r01")
    log, lines = tables.deliveries(spark, folder), tables.feed_lines(spark, folder)
    arrivals = log.join(lines.where("feed = 'posts_r01'").select("path").distinct(), "path", "left_semi").groupBy("path")
    spans = arrivals.agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    redelivered = spans.where("first < last").orderBy("path").first()
    cuts = [redelivered["first"], cutoffs_for(log, "posts_r01")[-1]]
    rename, aside = storage.rename, []

    def stopping(session, source, target):
        if aside:  # the old batch was moved away, the new one is not in place yet
            raise InterruptedError
        if ".replaced-" in target:
            aside.append(target)
        return rename(session, source, target)

    monkeypatch.setattr(storage, "rename", stopping)
    with pytest.raises(InterruptedError):
        for cut in cuts:
            DeliveryLoader(spark, spec, lines, log, scratch, "reload").run(cut)
    monkeypatch.undo()
    again = DeliveryLoader(spark, spec, lines, log, scratch, "reload")
    again.run(cuts[-1])
    got = again.read_target().select("path", "account", "message", "posted_s")
    assert not diff([tuple(r) for r in got.collect()], _want_deliveries(folder))
