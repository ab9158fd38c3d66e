"""Structured Streaming versions of the feed jobs.

Sources are file streams over a folder into which landing data arrives
(new Parquet files of the ``feed_lines`` / ``feed_files`` shapes); each
arriving data file must hold whole feed files.  Jobs that work line by line
(marker loads, whole-file positional loads) are plain stateless streaming
plans written by Spark's exactly-once file sink; jobs that need a whole file
at once within a batch (header removal, trailer checks, quarantine with
several outputs) use ``foreachBatch`` with an idempotent per-batch commit.
"""
