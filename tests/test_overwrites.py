"""Overwrites of Avro datasets that are read, raced or stopped halfway."""

import os

import pytest

from landfall.sources import storage
from landfall.sources.avro import read_avro, write_avro


def version(spark, number):
    return spark.createDataFrame([(number,)], "v int")


def found(spark, path):
    return [r["v"] for r in read_avro(spark, path).collect()]


def between_renames(monkeypatch, path, act):
    """Run ``act`` after the old output is moved aside, before the new one comes in."""
    rename = storage.rename

    def watched(session, source, target):
        if target == path and ".staging-" in source:
            monkeypatch.setattr(storage, "rename", rename)
            act()
        return rename(session, source, target)

    monkeypatch.setattr(storage, "rename", watched)


def stop():
    raise InterruptedError


def test_a_reader_between_the_renames_sees_the_old_rows_and_loses_nothing(spark, scratch, monkeypatch):
    path, seen = f"{scratch}/out", []
    write_avro(version(spark, 1), path)
    between_renames(monkeypatch, path, lambda: seen.extend(found(spark, path)))
    write_avro(version(spark, 2), path)
    assert seen == [1] and found(spark, path) == [2]
    assert [n for n in os.listdir(scratch) if not n.endswith(".crc")] == ["out"]


def test_a_stopped_overwrite_gives_back_the_newest_output(spark, scratch, monkeypatch):
    path = f"{scratch}/out"
    write_avro(version(spark, 1), path)
    with monkeypatch.context() as m:  # stopped before the clean-up: version 1 is left aside
        m.setattr(storage, "delete_own", lambda session, folder: stop())
        with pytest.raises(InterruptedError):
            write_avro(version(spark, 2), path)
    with monkeypatch.context() as m:  # stopped with versions 1 and 2 aside and nothing in place
        between_renames(m, path, stop)
        with pytest.raises(InterruptedError):
            write_avro(version(spark, 3), path)
    assert not os.path.exists(path) and found(spark, path) == [2]
    write_avro(version(spark, 4), path, mode="append")
    assert sorted(found(spark, path)) == [2, 4]
    write_avro(version(spark, 5), path)
    assert found(spark, path) == [5]


def test_a_writer_that_loses_its_place_fails(spark, scratch, monkeypatch):
    path = f"{scratch}/out"
    write_avro(version(spark, 1), path)
    between_renames(monkeypatch, path, lambda: write_avro(version(spark, 2), path))
    with pytest.raises(OSError, match="another writer"):
        write_avro(version(spark, 3), path)
    assert found(spark, path) == [2]


def test_a_folder_is_never_moved_into_another(spark, scratch):
    for name in "ab":
        os.makedirs(f"{scratch}/{name}/inner")
    assert not storage.rename(spark, f"{scratch}/a", f"{scratch}/b")
    assert os.listdir(f"{scratch}/b") == ["inner"] and storage.rename(spark, f"{scratch}/a", f"{scratch}/c/d")
