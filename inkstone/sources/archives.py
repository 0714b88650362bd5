"""Zip archives as rows, also very large ones.

The folder is listed first. One task for each archive then reads its central directory, which says where every
entry lies, and entries are dealt out by their place in the file: a task opens the archive as a seekable stream
and reads only the byte ranges of its own entries. So one large archive is read by many tasks,
nothing is extracted to disk, and only a single entry has to fit in memory.

Paths may be local ones or of any store that Arrow's file systems open. Deflated, stored and bzip2 entries can be read.
"""

from __future__ import annotations

import bz2
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators.labels import WRAPPER
from inkstone.session import ship_package

#: Entries that start within so many bytes of an archive are read by one task.
RANGE_BYTES = 64 << 20
#: Unpacked bytes returned at once.
OUTPUT_BYTES = 16 << 20

_ENTRY = "archive string, member string, modified timestamp, length long, place long, packed long, method int, crc long"
_MEMBER = "archive string, member string, modified timestamp, length long, content binary"


class ArchiveError(ValueError):
    """An archive, or an entry of one, that can't be read."""


def list_archives(folder: str) -> list[str]:
    """Names of the files in ``folder`` that end in ``.zip`` (case-sensitive, not in subfolders). None is an error."""
    store, path = fs.FileSystem.from_uri(folder)
    found = sorted(f.base_name for f in store.get_file_info(fs.FileSelector(path)) if f.is_file and f.base_name.endswith(".zip"))
    if not found:
        raise FileNotFoundError(f"no .zip archives in {folder}")
    return found


def read_entry(file: pa.NativeFile, member: str, place: int, packed: int, length: int, method: int, crc: int) -> bytes:
    """The unpacked bytes of the entry whose header starts at ``place``."""
    file.seek(place)
    header = file.read(30)
    if header[:4] != b"PK\x03\x04":
        raise ArchiveError(f"no entry at byte {place} for {member}")
    flags, (name, extra) = struct.unpack("<H", header[6:8])[0], struct.unpack("<2H", header[26:30])
    if flags & 1:
        raise ArchiveError(f"{member} is encrypted")
    file.seek(place + 30 + name + extra)
    data = file.read(packed)
    if method == zipfile.ZIP_DEFLATED:
        data = zlib.decompress(data, -zlib.MAX_WBITS, bufsize=max(length, 1))
    elif method == zipfile.ZIP_BZIP2:
        data = bz2.decompress(data)
    elif method != zipfile.ZIP_STORED:
        raise ArchiveError(f"{member} is packed by an unknown method ({method})")
    if len(data) != length or zlib.crc32(data) != crc:
        raise ArchiveError(f"{member} is damaged")
    return data


def _columns(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"modified": pa.timestamp("us", tz="UTC"), "content": pa.binary(), "archive": pa.string(), "member": pa.string(), "method": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.int64())) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


def archive_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every archive with the place of its bytes, folders included."""
    names = [f.split(" ")[0] for f in _ENTRY.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for archive in (a for batch in batches for a in batch.column(0).to_pylist()):
            with store.open_input_file(f"{path}/{archive}") as file, zipfile.ZipFile(file) as zipped:
                found = [(archive, i.filename, datetime(*i.date_time, tzinfo=timezone.utc), i.file_size, i.header_offset, i.compress_size, i.compress_type, i.CRC) for i in zipped.infolist()]
            for start in range(0, len(found), 10_000):
                yield _columns(found[start : start + 10_000], names)

    ship_package(spark)
    archives = list_archives(folder)
    listed = spark.createDataFrame([(a,) for a in archives], "archive string")
    return listed.repartition(min(len(archives), 10_000)).mapInArrow(run, _ENTRY)


def read_members(entries: DataFrame, folder: str) -> DataFrame:
    """The ``content`` of ``entries``, each task reading neighbouring ranges."""
    names = [f.split(" ")[0] for f in _MEMBER.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        opened, file, rows, size = None, None, [], 0
        for batch in batches:
            for r in batch.to_pylist():
                if r["archive"] != opened:
                    if file:
                        file.close()
                    opened, file = r["archive"], store.open_input_file(f"{path}/{r['archive']}")
                content = read_entry(file, *(r[c] for c in ("member", "place", "packed", "length", "method", "crc")))
                rows.append((r["archive"], r["member"], r["modified"], r["length"], content))
                size += len(content)
                if size >= OUTPUT_BYTES or len(rows) == 4096:
                    yield _columns(rows, names)
                    rows, size = [], 0
        if rows:
            yield _columns(rows, names)
        if file:
            file.close()

    spark = entries.sparkSession
    ranges = int(entries.agg(F.sum("packed")).first()[0] or 0) // RANGE_BYTES
    part = F.floor(F.col("place") / RANGE_BYTES)
    dealt = entries.repartition(max(spark.sparkContext.defaultParallelism, 2 * ranges), "archive", part)
    return dealt.sortWithinPartitions("archive", "place").mapInArrow(run, _MEMBER)


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each entry, folders included, with the columns of the ``glyph_files`` table.

    ``file_id`` is a 62-bit hash of archive and member, stable across reruns.
    """
    file_id = F.pmod(F.xxhash64("archive", "member"), F.lit(1 << 62))
    return read_members(archive_entries(spark, folder), folder).select(file_id.alias("file_id"), "*")


def unpack_archives(spark: SparkSession, folder: str, wrapper: str = WRAPPER) -> DataFrame:
    """One row for each file in the archives of ``folder``; ``path`` is its name without the leading ``wrapper`` folder.

    A name that occurs several times gives several rows. A folder without archives is an error.
    """
    files = archive_entries(spark, folder).where(~F.col("member").endswith("/"))
    start = wrapper.rstrip("/") + "/"
    path = F.when(F.col("member").startswith(start), F.substring("member", len(start) + 1, 1 << 30)).otherwise(F.col("member"))
    return read_members(files, folder).select("archive", "member", path.alias("path"), "length", "content")
