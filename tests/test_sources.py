"""Archive and image-folder sources: exact round trips through files written by the test."""

from __future__ import annotations

import os
import struct
import tempfile
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from inkstone.operators import labels
from inkstone.sources import archives
from inkstone.sources.archives import scan_archives, unpack_archives
from inkstone.sources.json_io import read_class_dictionary, write_class_dictionary
from inkstone.sources.tables import read_table


def test_archives_round_trip(spark, sf001):
    table = read_table(spark, sf001, "glyph_files").select("archive", "member", "content").collect()
    folder = tempfile.mkdtemp(prefix="zips-")
    by_archive = {}
    for r in table:
        by_archive.setdefault(r.archive, []).append(r)
    for archive, rows in by_archive.items():
        with zipfile.ZipFile(os.path.join(folder, archive), "w") as zf:
            for r in rows:
                zf.writestr(r.member, bytes(r.content))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an archive")
    got = scan_archives(spark, folder)
    want = sorted((r.archive, r.member, bytes(r.content)) for r in table)
    rows = got.select("archive", "member", "content", "length", "file_id").collect()
    assert sorted((r.archive, r.member, bytes(r.content)) for r in rows) == want
    assert all(r.length == len(r.content) for r in rows)
    same = labels.derive_sample_labels(read_table(spark, sf001, "glyph_files")).select("file_name", "label")
    again = labels.derive_sample_labels(got).select("file_name", "label")
    assert sorted(same.collect()) == sorted(again.collect())


def test_no_archives_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        scan_archives(spark, tempfile.mkdtemp(prefix="empty-"))


def test_large_archives_are_read_in_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "RANGE_BYTES", 50_000)
    names = ["cleaned_data(50_50)/一_1 .png", "cleaned_data(50_50)/", "a/cleaned_data(50_50)/b", "一_1.PNG", "", "twice", "twice"]
    contents = [os.urandom(40_000), b"", b"x" * 9, b"", b"no name", b"1", os.urandom(200_000)]
    for archive, method in (("_one.zip", zipfile.ZIP_DEFLATED), ("two.zip", zipfile.ZIP_BZIP2)):
        with open(tmp_path / archive, "wb") as f:
            f.truncate(2200 << 20)  # a hole, which takes no disk space: entries start beyond 2 GB
        with zipfile.ZipFile(tmp_path / archive, "a", method) as zf:
            for name, content in zip(names, contents):
                zf.writestr(zipfile.ZipInfo(name), content, method)
    for other in ("three.ZIP", "four.zip.txt"):
        (tmp_path / other).write_text("not an archive")
    found = unpack_archives(spark, str(tmp_path))
    tasks = found.select("archive", F.spark_partition_id().alias("task")).distinct().groupBy("archive").count().collect()
    assert all(r["count"] > 1 for r in tasks)
    want = [(a, n, n.removeprefix("cleaned_data(50_50)/"), len(c), c) for a in ("_one.zip", "two.zip") for n, c in zip(names, contents) if not n.endswith("/")]
    assert sorted((r.archive, r.member, r.path, r.length, bytes(r.content)) for r in found.collect()) == sorted(want)


def test_damaged_entries_are_an_error(tmp_path):
    path = str(tmp_path / "x.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("a", b"abc")
    with pa.OSFile(path) as file:
        assert archives.read_entry(file, "a", 0, 3, 3, 0, zlib.crc32(b"abc")) == b"abc"
        for wrong in ((1, 3, 3, 0, 0), (0, 3, 3, 0, 0), (0, 3, 3, 99, 0)):
            with pytest.raises(archives.ArchiveError):
                archives.read_entry(file, "a", *wrong)

def test_class_dictionary_round_trip(spark):
    rows = [("一", 3), ("10", 0), ("2", 1), ("a", 2)]
    path = os.path.join(tempfile.mkdtemp(prefix="dict-"), "class_to_idx.json")
    write_class_dictionary(spark.createDataFrame(rows, "label string, class_idx int"), path)
    assert sorted(read_class_dictionary(spark, path).collect()) == sorted(rows)
