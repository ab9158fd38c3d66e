"""Token ids in Arrow files, as sequences of equal length.

Documents are encoded in ascending ``doc_id`` order, each followed by an end
id. The ids run on through sequences of one length, so that a training job can
map a file into memory and take any sequence by its number without copying or
decoding. Every file is an Arrow IPC file with these columns:

* ``ids``        fixed-size list of token ids
* ``mask``       fixed-size list of booleans, false where the last sequence of a
  file is filled up
* ``documents``  the documents that begin in the sequence: ``doc_id`` and ``at``
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.common import stage, text_of

SEQUENCE = 2048
BATCH = 128  # sequences
#: Encoded words a task remembers; beyond that it starts anew. Longer words than SHORT
#: are not kept: without spaces, a word can be a whole paragraph.
REMEMBERED, SHORT = 1_000_000, 64

_SPACE = "\t\n\v\f\r \x85\xa0                　"
#: White space and the word after it. Byte-level tokenizers never join a word
#: to white space that follows it, so these parts can be encoded one by one.
_PART = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_RARE = _SPACE.replace("\n", "").replace(" ", "")

MANIFEST = "file string, part int, n_tokens long, n_documents long"


class Encoder:
    """Token ids of texts, as bytes of little-endian numbers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.parts = _Known(self, "")
        self.words = _Known(self, " ")

    def encode(self, text: str) -> bytes:
        if "  " in text or "\n " in text or " \n" in text or any(c in text for c in _RARE) or text[-1:] == " ":
            return b"".join(map(self.parts.__getitem__, _PART.findall(text)))
        first, *words = text.split(" ")  # every space is single and stands before a word
        return self.parts[first] + b"".join(map(self.words.__getitem__, words))


@cache
def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this process, which keeps its memory from task to task."""
    return Encoder(tokenizer_file)


class _Known(dict):
    """Encoded words, each with ``before`` in front of it."""

    def __init__(self, encoder: Encoder, before: str):
        self.encoder, self.before = encoder, before

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.encoder.tokenizer.encode(self.before + part, add_special_tokens=False).ids
        found = np.array(ids, self.encoder.dtype).tobytes()
        if len(part) <= SHORT:
            self[part] = found
        return found


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path)


def _batch(ids: np.ndarray, valid: int, begins: list[tuple[int, int]], length: int) -> pa.RecordBatch:
    """Sequences of ``ids``; ``begins`` are documents and where they begin in them."""
    rows = len(ids) // length
    mask = np.arange(len(ids)) < valid
    at = np.array([b for _, b in begins], np.int64)
    offsets = np.searchsorted(at // length, np.arange(rows + 1)).astype(np.int32)
    starts = pa.StructArray.from_arrays(
        [pa.array([d for d, _ in begins], pa.int64()), pa.array(at % length, pa.int32())], ["doc_id", "at"]
    )
    return pa.RecordBatch.from_arrays(
        [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            pa.ListArray.from_arrays(pa.array(offsets), starts),
        ],
        ["ids", "mask", "documents"],
    )


def _sequences(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, length: int, total: list[int]
) -> Iterator[pa.RecordBatch]:
    """Encode documents into batches of full sequences. ``total`` counts ids and documents."""
    held, size, begins = [], 0, []
    end = np.array([end_id], encoder.dtype).tobytes()
    full = BATCH * length
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            begins.append((doc_id, size))
            ids = encoder.encode(text.as_py()) + end
            held.append(ids)
            size += len(ids) // encoder.dtype.itemsize
            total[1] += 1
            if size >= full:
                flat = np.frombuffer(b"".join(held), encoder.dtype)
                used = size - size % full
                for low in range(0, used, full):
                    own = [(d, b - low) for d, b in begins if low <= b < low + full]
                    yield _batch(flat[low : low + full], full, own, length)
                begins = [(d, b - used) for d, b in begins if b >= used]
                held, size = [flat[used:].tobytes()], size - used
                total[0] += used
    if size:
        flat = np.zeros(-(-size // length) * length, encoder.dtype)
        flat[:size] = np.frombuffer(b"".join(held), encoder.dtype)
        total[0] += size
        yield _batch(flat, size, begins, length)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, length: int = SEQUENCE
) -> DataFrame:
    """Encode ``docs`` into Arrow files in ``folder``; returns one row per file.

    Files follow each other in ``doc_id`` order, missing ids first. Missing texts
    count as empty and hold only the end id. Special tokens named in a text get
    their ids, as the tokenizer's file has it. Repeated rows are all written. Other
    columns are ignored. An empty table gives no files. A file appears under its
    name only when complete, so a repeated task leaves no part of a file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        total = [0, 0]
        found = _sequences(batches, encoder(tokenizer_file), end_id, length, total)
        first = next(found, None)
        if first is None:
            return
        fs, root = _open(folder)
        fs.create_dir(root, recursive=True)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        with fs.open_output_stream(f"{root}/.{name}") as sink, pa.ipc.new_file(sink, first.schema) as out:
            out.write_batch(first)
            for batch in found:
                out.write_batch(batch)
        fs.move(f"{root}/.{name}", f"{root}/{name}")
        yield pa.RecordBatch.from_pylist(
            [{"file": f"{folder}/{name}", "part": task.partitionId(), "n_tokens": total[0], "n_documents": total[1]}],
            pa.schema([("file", pa.string()), ("part", pa.int32()), ("n_tokens", pa.int64()), ("n_documents", pa.int64())]),
        )

    ordered = (
        docs.select("doc_id", text_of().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    return stage(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_sequences(file: str) -> pa.Table:
    """All sequences of a file, without copying where the file can be mapped
    into memory. ``table["ids"][n]`` is sequence number ``n``."""
    fs, path = _open(file)
    source = pa.memory_map(path) if isinstance(fs, pa.fs.LocalFileSystem) else fs.open_input_file(path)
    return pa.ipc.open_file(source).read_all()


def _documents(file: str) -> Iterator[tuple[int | None, int, int, int]]:
    """``doc_id``, first id, number of ids and their CRC-32, for each document of a file."""
    current, begin, crc, at = None, None, 0, 0
    for batch in read_sequences(file).to_batches():
        ids = batch["ids"].flatten().to_numpy()
        length = batch["ids"].type.list_size
        valid = batch["mask"].flatten().true_count
        row = np.repeat(np.arange(len(batch)), batch["documents"].value_lengths().to_numpy())
        starts = batch["documents"].flatten()
        edges = (row * length + starts.field("at").to_numpy()).tolist()
        low = 0
        for doc_id, edge in zip(starts.field("doc_id").to_pylist(), edges):
            crc = zlib.crc32(ids[low:edge].astype("<u4"), crc)
            if begin is not None:
                yield current, begin, at + edge - begin, crc
            current, begin, crc, low = doc_id, at + edge, 0, edge
        crc = zlib.crc32(ids[low:valid].astype("<u4"), crc)
        at += valid
    if begin is not None:
        yield current, begin, at - begin, crc


def read_documents(manifest: DataFrame) -> DataFrame:
    """Read every document back from its files: ``doc_id``, ``start`` (the ids of
    all documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of its
    ids as 32-bit little-endian numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                columns = list(zip(*_documents(file)))
                arrays = [pa.array(c, pa.int64()) for c in columns]
                arrays[1] = pa.array(np.array(columns[1], np.int64) + before)
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")  # a row per file
    files = manifest.select("file", "part", before.alias("before"))
    spread = files.repartitionByRange(max(1, manifest.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
