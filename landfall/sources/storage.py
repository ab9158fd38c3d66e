"""Filesystem helpers on the cluster's Hadoop filesystem API.

Used for the commit steps that Spark's writers do not offer: swapping a fully
written staging folder into place, and listing or renaming committed batch
folders.  Paths are any Hadoop-supported URI.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _jvm_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``, or return False if there is something already."""
    jvm = spark.sparkContext._jvm
    s, d = _jvm_path(spark, src), _jvm_path(spark, dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # FileSystem.rename would move the folder into an existing one.
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(s).toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    rules = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(fs.makeQualified(s), fs.makeQualified(d), rules)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging, replaced copy)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when missing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def sibling(path: str, tag: str) -> str:
    """A hidden sibling of ``path``, unique to this call, for staging."""
    base = path.rstrip("/")
    parent, _, name = base.rpartition("/")
    return f"{parent}/.{name}.{tag}-{uuid.uuid4().hex}" if parent else f".{name}.{tag}-{uuid.uuid4().hex}"


def _replaced(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Copies of ``path`` that overwrites moved aside, by their numbers. Several are
    left when writers stopped before cleaning up; the last one is the newest."""
    parent, _, name = path.rstrip("/").rpartition("/")
    prefix = f".{name}.replaced-"
    numbers = [n[len(prefix):] for n in list_names(spark, parent or ".") if n.startswith(prefix)]
    return sorted((int(n), f"{parent}/{prefix}{n}" if parent else f"{prefix}{n}") for n in numbers if n.isdecimal())


def current(spark: SparkSession, path: str) -> str:
    """Where the output of ``path`` is now: at its place, or aside while an overwrite
    is under way or was stopped. Nothing is moved."""
    if not exists(spark, path) and (aside := _replaced(spark, path)):
        return path if exists(spark, path) else aside[-1][1]
    return path


def restore_replaced(spark: SparkSession, path: str) -> None:
    """Bring back the newest output of ``path`` if an overwrite was stopped after
    moving it aside and before moving the new one in. For writers only: another
    writer that is just there finds its place taken and fails."""
    if not exists(spark, path) and (aside := _replaced(spark, path)):
        rename(spark, aside[-1][1], path)


def swap_in(spark: SparkSession, staging: str, path: str) -> None:
    """Put the finished folder ``staging`` in place of ``path``. If another writer gets
    there first, the output stays as that one left it, and an error is raised."""
    restore_replaced(spark, path)
    replaced = None
    if exists(spark, path):
        number = max([n for n, _ in _replaced(spark, path)], default=0) + 1
        parent, _, name = path.rstrip("/").rpartition("/")
        replaced = f"{parent}/.{name}.replaced-{number:08d}" if parent else f".{name}.replaced-{number:08d}"
        if not rename(spark, path, replaced):
            raise OSError(f"another writer is replacing {path}")
    if not rename(spark, staging, path):
        raise OSError(f"another writer has written {path}")
    if replaced:
        delete_own(spark, replaced)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return str(root).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/landfall/{name}-{uuid.uuid4().hex[:12]}"


DEFAULT_BROADCAST_LIMIT = 64 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """Byte limit for broadcasting a measured key set: the session's
    ``spark.sql.autoBroadcastJoinThreshold`` when larger than 64 MiB; nothing
    fits when the session disables broadcasts."""
    conf = int(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold())
    return max(conf, DEFAULT_BROADCAST_LIMIT) if conf >= 0 else -1


def bounded_broadcast(df: DataFrame, text_cols: list[str], fixed_bytes: int = 16) -> DataFrame:
    """Materialise a small derived key set in the shared checkpoint folder,
    measure it, and mark it for broadcast only when it fits the limit.

    Used for per-file key sets (one or a few rows per file) that are joined
    back to the full data: once their size is known, a broadcast join keeps
    the big side from being shuffled at all; beyond the limit the caller's
    join stays a shuffle join on keys that spread evenly.
    """
    spark = df.sparkSession
    saved = df.checkpoint(eager=True)
    size_expr = F.lit(0)
    for c in text_cols:
        size_expr = size_expr + F.coalesce(F.octet_length(c), F.lit(0))
    size = saved.select(F.sum(size_expr + F.lit(fixed_bytes))).first()[0] or 0
    return F.broadcast(saved) if size <= broadcast_limit(spark) else saved


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically (written under a hidden name, then
    renamed into place); for job state such as ledger entries."""
    fs, p = _fs(spark, path)
    tmp = _jvm_path(spark, sibling(path, "tmp"))
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise OSError(f"could not write {path}")


def read_small_texts(spark: SparkSession, folder: str) -> list[str]:
    """Contents of the visible files directly under ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = str(st.getPath().getName())
        if name.startswith((".", "_")) or st.isDirectory():
            continue
        stream = fs.open(st.getPath())
        try:
            out.append(str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()
    return out
