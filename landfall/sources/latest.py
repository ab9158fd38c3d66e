"""Stored tables that keep the latest change of every key.

A table is a folder of runs. Each run holds, for the keys it touches, the latest of
its changes, deletes included, so changes may arrive in any order, late or twice: the
latest one of all runs counts. A run is renamed into place when it is complete; it is
there as a whole or not at all, and a run that is there already is left alone.

Reading takes the latest of all runs. ``compact`` folds the runs so far into one, which
then stands for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources import storage

_RUN, _FOLDED = "run-", "folded-"


class LatestTable:
    def __init__(self, spark: SparkSession, folder: str, keys: list[str], order: list[str]):
        """``order`` names the columns by which the changes of a key are ordered."""
        self.spark, self.folder, self.keys, self.order = spark, folder.rstrip("/"), keys, order

    def _latest(self, changes: DataFrame) -> DataFrame:
        whole = F.struct(*(F.col(f"`{c}`") for c in changes.columns))
        last = changes.groupBy(*self.keys).agg(F.max_by(whole, F.struct(*self.order)).alias("last"))
        return last.select("last.*")

    def _write(self, rows: DataFrame, name: str) -> None:
        place = f"{self.folder}/{name}"
        staging = storage.sibling(place, "staging")
        try:
            rows.write.parquet(staging)
            if not storage.rename(self.spark, staging, place) and not storage.exists(self.spark, place):
                raise OSError(f"could not write {place}")
        finally:
            storage.delete_own(self.spark, staging)

    def _numbers(self, prefix: str) -> list[int]:
        names = storage.list_names(self.spark, self.folder)
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))

    def merge(self, changes: DataFrame, run: int | None = None) -> None:
        """Add changes as run number ``run``, by default the next one. Nothing happens
        if that run is there already."""
        if run is None:
            run = max(self._numbers(_RUN) + self._numbers(_FOLDED), default=-1) + 1
        elif storage.exists(self.spark, f"{self.folder}/{_RUN}{run:012d}"):
            return
        self._write(self._latest(changes), f"{_RUN}{run:012d}")

    def read(self) -> DataFrame:
        """The latest change of every key, deletes included."""
        folded = self._numbers(_FOLDED)
        names = [f"{_FOLDED}{folded[-1]:012d}"] if folded else []
        names += [f"{_RUN}{n:012d}" for n in self._numbers(_RUN) if not folded or n > folded[-1]]
        return self._latest(self.spark.read.parquet(*(f"{self.folder}/{n}" for n in names)))

    def compact(self) -> None:
        """Fold all runs so far into one."""
        if runs := self._numbers(_RUN):
            self._write(self.read(), f"{_FOLDED}{runs[-1]:012d}")
