"""All post feeds in one dataset: each distinct post once, split by posting day.

The dataset is a folder of runs. A run takes the files that no earlier one took,
merges their posts into those of the days they touch, and writes these days anew; the
latest version of each day counts. A run's days and its list of files come into
place together, so every file is counted once, whatever is stopped or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import decode as dec
from landfall.functions.avro_schema import schema_columns
from landfall.functions.text import unquote
from landfall.plans import quarantine
from landfall.sources import storage
from landfall.sources.avro import AVRO_FORMAT

FIELDS = ["account", "message", "posted_s"]
_RUN, _DAY = "run-", "day="
_COLUMNS = "account string, message string, posted_s bigint, feeds array<string>, copies bigint"


def posted_date(seconds: Column) -> Column:
    """The UTC date of epoch seconds; null outside the years 1 to 9999."""
    day = F.floor(seconds / 86_400)
    return F.when(day.between(-719_162, 2_932_896), F.date_from_unix_date(day.cast("int")))


def good_posts(lines: DataFrame, specs: DataFrame, delimiter: str = "|") -> DataFrame:
    """``path, feed, account, message, posted_s`` of every good detail line of the marker
    feeds that have exactly these fields."""
    names = schema_columns(specs.select("feed", "schema_json")).groupBy("feed").agg(F.array_sort(F.collect_list("name")).alias("n"))
    own = specs.join(names.where(F.col("n") == F.array(*map(F.lit, sorted(FIELDS)))).select("feed"), "feed", "left_semi")
    found = quarantine.classify_marked(lines, own, delimiter)
    text = {f: unquote(F.get("kept", (F.array_position("_names", f) - 1).cast("int"))) for f in FIELDS}
    text["posted_s"] = dec.decode(text["posted_s"], "bigint", empty_as_null=True)[0]
    post = F.struct(*(c.alias(f) for f, c in text.items()))
    # A filter on the reason would be pushed down and judge every line twice.
    return found.select("path", "feed", F.inline(F.when(F.col("reason").isNull(), F.array(post))))


class PostDays:
    """The stored dataset."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _runs(self) -> list[str]:
        return [n for n in storage.list_names(self.spark, self.folder) if n.startswith(_RUN)]

    def _days(self) -> dict[str, str]:
        """The folder of each day's latest version."""
        found = {}
        for run in self._runs():
            place = f"{self.folder}/{run}/posts"
            found |= {n: f"{place}/{n}" for n in storage.list_names(self.spark, place) if n.startswith(_DAY)}
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _COLUMNS)
        return self.spark.read.format(AVRO_FORMAT).schema(_COLUMNS).option("recursiveFileLookup", "true").load(folders)

    def read(self) -> DataFrame:
        """``posted_date``, the post's fields, ``feeds`` that carried it, and ``copies``."""
        rows = self._read(list(self._days().values()))
        return rows.select(posted_date(F.col("posted_s")).alias("posted_date"), *rows.columns)

    def add(self, lines: DataFrame, specs: DataFrame) -> None:
        """Merge the posts of all files that aren't in the dataset yet."""
        runs = self._runs()
        place = f"{self.folder}/{_RUN}{int(runs[-1][len(_RUN):]) + 1 if runs else 0:012d}"
        staging = storage.sibling(place, "staging")
        try:
            paths = lines.select("path").distinct()
            if runs:
                paths = paths.join(self.spark.read.parquet(*(f"{self.folder}/{r}/files" for r in runs)), "path", "left_anti")
            paths.write.parquet(f"{staging}/files")
            new = storage.bounded_broadcast(self.spark.read.parquet(f"{staging}/files"), ["path"])
            posts = good_posts(lines.join(new, "path", "left_semi"), specs).groupBy(*FIELDS)
            posts = posts.agg(F.array_sort(F.collect_set("feed")).alias("feeds"), F.count("*").alias("copies"))
            day = F.coalesce(posted_date(F.col("posted_s")).cast("string"), F.lit("none"))
            posts = posts.withColumn("day", day).checkpoint()
            touched = [f"{_DAY}{r['day']}" for r in posts.select("day").distinct().collect()]
            before = self._read([folder for name, folder in self._days().items() if name in touched]).withColumn("day", day)
            merged = posts.unionByName(before).groupBy("day", *FIELDS).agg(
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("feeds")))).alias("feeds"), F.sum("copies").alias("copies")
            )
            merged.hint("rebalance", "day").write.format(AVRO_FORMAT).partitionBy("day").save(f"{staging}/posts")
            if not storage.rename(self.spark, staging, place):
                raise OSError(f"another run has written {place}")
        finally:
            storage.delete_own(self.spark, staging)
