"""Delivery-driven incremental loads of a marker feed.

Each run loads the files of a feed that the delivery log shows arrived by a
cutoff time and that have landed, appending their rows (tagged with their
source ``path``) to the target.  Two policies:

* ``once``   a file is loaded the first time it qualifies and never again,
  however often it is redelivered or logged.
* ``reload`` a delivery of an already loaded path arriving after its last
  load replaces all rows of that path (an upsert keyed by path).

Layout under ``state``: ``target/batch-<n>/`` holds the Avro rows committed
by run ``n``; ``ledger/batch-<n>/`` lists the paths (and the delivery time)
that run loaded.  A run writes its rows to a hidden staging folder and
renames it into place, then writes its ledger the same way; a run that
finds a committed batch without a ledger entry (a stop between the two)
rebuilds the entry from the batch itself.  Superseded rows of reloaded paths
are removed by rewriting the older batches that hold them (copy on write,
each rewrite swapped in whole), and that clean-up is repeated at the start of
every run, so a stop at any point and a restart end with the same target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans import jobs
from landfall.sources import storage
from landfall.sources.avro import read_avro, write_avro
from landfall.sources.catalog import FeedSpec

_BATCH = "batch-"
_LEDGER_SCHEMA = "path string, delivered_at timestamp, batch int"


def _batches(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n[len(_BATCH):]) for n in storage.list_names(spark, folder) if n.startswith(_BATCH))


def _name(n: int) -> str:
    return f"{_BATCH}{n:08d}"


class DeliveryLoader:
    def __init__(self, spark: SparkSession, spec: FeedSpec, lines: DataFrame, deliveries: DataFrame,
                 state: str, policy: str = "once"):
        if policy not in ("once", "reload"):
            raise ValueError("policy must be 'once' or 'reload'")
        self.spark, self.spec, self.policy = spark, spec, policy
        self.lines = lines.where(F.col("feed") == spec.feed)
        self.deliveries = deliveries.where(F.col("feed") == spec.feed)
        self.target = f"{state.rstrip('/')}/target"
        self.ledger = f"{state.rstrip('/')}/ledger"
        self.schema = spec.schema(spark)

    # -- state ---------------------------------------------------------------

    def _ledger(self) -> DataFrame:
        if not _batches(self.spark, self.ledger):
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self.ledger}/{_BATCH}*")

    def _recover(self) -> None:
        """Give every committed batch its ledger entry (after a stop between
        committing a batch's rows and its ledger)."""
        have = set(_batches(self.spark, self.ledger))
        for b in _batches(self.spark, self.target):
            if b in have:
                continue
            pending = f"{self.ledger}/_pending-{b:08d}"
            if storage.exists(self.spark, pending):
                storage.rename(self.spark, pending, f"{self.ledger}/{_name(b)}")
                continue
            rows = read_avro(self.spark, f"{self.target}/{_name(b)}")
            entry = rows.select("path").distinct().join(
                self._latest_deliveries(None), "path", "left"
            ).select("path", "delivered_at", F.lit(b).alias("batch"))
            self._write_ledger(entry, b)

    def _write_ledger(self, entry: DataFrame, b: int) -> None:
        staging = storage.sibling(f"{self.ledger}/{_name(b)}", "staging")
        entry.coalesce(1).write.parquet(staging)
        storage.rename(self.spark, staging, f"{self.ledger}/{_name(b)}")

    def _latest_deliveries(self, cutoff) -> DataFrame:
        d = self.deliveries
        if cutoff is not None:
            d = d.where(F.col("arrived_at") <= F.lit(cutoff))
        return d.groupBy("path").agg(F.max("arrived_at").alias("delivered_at"))

    def _drop_superseded(self) -> None:
        """Rewrite batches holding rows of paths loaded again later."""
        led = self._ledger()
        latest = led.groupBy("path").agg(F.max("batch").alias("latest"))
        stale = led.join(latest, "path").where(F.col("batch") < F.col("latest"))
        for r in stale.select("batch").distinct().collect():
            b = r["batch"]
            folder = f"{self.target}/{_name(b)}"
            gone = stale.where(F.col("batch") == b).select("path")
            rows = read_avro(self.spark, folder)
            if rows.join(gone, "path", "left_semi").limit(1).count() == 0:
                continue
            write_avro(rows.join(gone, "path", "left_anti"), folder, num_files=None)

    # -- a run ---------------------------------------------------------------

    def run(self, cutoff) -> int:
        """Load what qualifies at ``cutoff``; returns the batch number written
        (0 when there was nothing new)."""
        self._recover()
        if self.policy == "reload":
            self._drop_superseded()
        delivered = self._latest_deliveries(cutoff)
        led = self._ledger()
        if self.policy == "once":
            todo = delivered.join(led.select("path"), "path", "left_anti")
        else:
            last = led.groupBy("path").agg(F.max("delivered_at").alias("loaded_at"))
            todo = delivered.join(last, "path", "left").where(
                F.col("loaded_at").isNull() | (F.col("delivered_at") > F.col("loaded_at"))
            ).select("path", "delivered_at")
        # The log tells which files are new; only the range of their paths is read.
        first, last = todo.agg(F.min("path"), F.max("path")).first()
        if first is None:
            return 0
        lines = self.lines.where(F.col("path").between(first, last))
        todo = todo.join(lines.select("path").distinct(), "path", "left_semi")
        existing = _batches(self.spark, self.target) + _batches(self.spark, self.ledger)
        b = (max(existing) if existing else 0) + 1
        # Fix the run's file list first: the rows and the ledger entry are
        # both derived from this written list, never from a recomputation.
        pending = f"{self.ledger}/_pending-{b:08d}"
        todo.select("path", "delivered_at", F.lit(b).alias("batch")).coalesce(1).write.mode(
            "overwrite"
        ).parquet(pending)
        todo = self.spark.read.schema(_LEDGER_SCHEMA).parquet(pending)
        if todo.limit(1).count() == 0:
            return 0
        src = lines.join(storage.bounded_broadcast(todo.select("path"), ["path"]), "path", "left_semi")
        rows = jobs.read_marked(
            src, self.schema, self.spec.header_prefix, self.spec.trailer_prefix,
            self.spec.delimiter or "|", keep=["path"],
        )
        staging = storage.sibling(f"{self.target}/{_name(b)}", "staging")
        write_avro(rows, staging, num_files=None)
        storage.rename(self.spark, staging, f"{self.target}/{_name(b)}")
        storage.rename(self.spark, pending, f"{self.ledger}/{_name(b)}")
        if self.policy == "reload":
            self._drop_superseded()
        return b

    def read_target(self) -> DataFrame:
        if not _batches(self.spark, self.target):
            ddl = ", ".join(["`path` string"] + [f"`{f.name}` {f.spark_type}" for f in self.schema.fields])
            return self.spark.createDataFrame([], ddl)
        return read_avro(self.spark, self.target, recursive=True)


def cutoffs_for(deliveries: DataFrame, feed: str, runs: int = 3) -> list:
    """``runs`` increasing cutoff times spread over the feed's arrivals, the
    last one past every arrival."""
    d = deliveries.where(F.col("feed") == feed)
    qs = [i / runs for i in range(1, runs)]
    row = d.agg(
        F.percentile_approx("arrived_at", qs).alias("q") if qs else F.lit(None).alias("q"),
        F.max("arrived_at").alias("last"),
    ).collect()[0]
    if row["last"] is None:
        return []
    import datetime as _dt

    out = list(row["q"] or []) + [row["last"] + _dt.timedelta(seconds=1)]
    return sorted(set(out))
