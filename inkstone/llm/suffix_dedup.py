"""Long strings that repeat anywhere in a corpus, found with a family of sparse suffix arrays.

A full suffix array has an entry for each byte. This one has entries only at
anchors, which depend on nearby content alone: for each start of a ``LENGTH``-byte
string, the smallest hash among its first ``REACH`` grams picks the anchor. Two
equal strings have their anchors at the same place, so suffixes that share no
prefix of ``LENGTH - REACH + 1`` bytes can be passed over. Entries are ordered by
the hash of that prefix, since only equal prefixes matter, not their alphabet.

Each batch of documents becomes a level of the index. It is scanned together
with the entries of older levels that share its prefixes, and levels of like
size are merged, so their number grows with the logarithm of the corpus. In a
scan, anchors whose whole surroundings repeat are settled by counting; the
strings around the others are compared one by one by 64-bit hashes.

Strings never cross documents. A null text counts as empty. Rows are told apart
by ``doc_id``, which must not be null or repeat.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.corpus import documents, map_batches, slices, stored
from inkstone.session import job_dir

LENGTH, REACH, GRAM = 200, 100, 16
#: Starts of strings that are hashed at once.
PIECE = 1 << 18

_RANDOM = np.random.default_rng(7)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D
_POWERS = np.full(PIECE + 2 * LENGTH + 1, _BASE, np.uint64)
_POWERS[0] = 1
_INVERSES = np.full(len(_POWERS), pow(_BASE, -1, 1 << 64), np.uint64)
_INVERSES[0] = 1
with np.errstate(over="ignore"):
    _POWERS, _INVERSES = np.multiply.accumulate(_POWERS), np.multiply.accumulate(_INVERSES)

ENTRIES = "prefix long, around long, doc_id long, first long, last long"


class Hashes:
    """Hashes of any substrings of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _POWERS[: len(data)], dtype=np.uint64)])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        own = (self.sums[end] - self.sums[start]) * _INVERSES[start]
        own = (own ^ (own >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return own ^ (own >> np.uint64(32))


def pieces(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """A text's bytes in overlapping pieces, which together hold each string of ``LENGTH`` bytes once."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    for start in range(0, len(data) - LENGTH + 1, PIECE):
        yield start, data[start : start + PIECE + LENGTH - 1]


def anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted hashes for each anchor: its prefix, its surroundings, and the first and last start that picked it."""
    hashes = Hashes(data)
    n = len(data) - LENGTH + 1
    low = hashes.of(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1))
    at, span = np.arange(len(low)), 1
    while span < REACH:  # low[i] is the smallest of ``span`` grams from i on, the first of equals
        step = min(span, REACH - span)
        left = low[:-step] <= low[step:]
        at, low = np.where(left, at[:-step], at[step:]), np.where(left, low[:-step], low[step:])
        span += step
    at = at[:n]
    last = np.append(np.flatnonzero(np.diff(at)), n - 1)
    first = np.concatenate([[0], last[:-1] + 1])
    anchor = at[first]
    around = hashes.of(first, last + LENGTH) + ((anchor - first) * 1009 + (last - first)).astype(np.uint64)
    return hashes.of(anchor, anchor + LENGTH - REACH + 1), around, first, last


def suffix_entries(texts: DataFrame) -> DataFrame:
    """The index entries of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = [(doc, start, anchors(data)) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for start, data in pieces(text)]
            if rows:
                docs = np.repeat([r[0] for r in rows], [len(r[2][0]) for r in rows])
                prefix, around = (np.concatenate([r[2][k] for r in rows]).view(np.int64) for k in (0, 1))
                first, last = (np.concatenate([r[2][k] + r[1] for r in rows]) for k in (2, 3))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (prefix, around, docs, first, last)], ["prefix", "around", "doc_id", "first", "last"])

    return map_batches(texts.select(F.col("doc_id").cast("long"), "text"), run, ENTRIES)


def string_hashes(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The hash of every string whose start lies in a ``wanted`` range (doc_id, first, last)."""
    ranges = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16):
            for doc, text, own in zip(*(batch.column(k).to_pylist() for k in range(3))):
                chosen = marked((r["first"], r["last"] + 1) for r in own)
                for start, data in pieces(text):
                    starts = np.concatenate([np.arange(max(a, start), min(b, start + len(data) - LENGTH + 1)) for a, b in chosen] or [[]]).astype(np.int64)
                    found = Hashes(data).of(starts - start, starts - start + LENGTH).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(starts), doc, np.int64)), pa.array(starts)], ["string", "doc_id", "first"])

    return map_batches(texts.select("doc_id", "text").join(ranges, "doc_id"), run, "string long, doc_id long, first long")


def marked(ranges) -> list[tuple[int, int]]:
    """Half-open ranges in order, merged where they meet."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def repeated_starts(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Ranges (doc_id, first, last) of the starts of strings that occur twice or more among ``entries``."""
    counts = stored(entries.groupBy("prefix", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last")).alias("one")))
    shared = counts.groupBy("prefix").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    counts = stored(counts.join(shared, "prefix"))
    whole = entries.join(counts.where("n > 1").select("prefix", "around"), ["prefix", "around"], "left_semi").select("doc_id", "first", "last")
    # One entry of each kind stands for its equals.
    single = string_hashes(texts, counts.where("kinds > 1").select("one.*"))
    single = stored(single)
    often = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return whole.union(single.join(often, "string", "left_semi").select("doc_id", "first", F.col("first").alias("last")))


class SuffixIndex:
    """Levels of suffix entries in a folder; each level is at least twice as large as the next one."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.levels, self.written = spark, folder, [], 0

    def _write(self, entries: DataFrame) -> tuple[int, DataFrame]:
        path = os.path.join(self.folder, f"level{self.written}")
        self.written += 1
        entries.write.parquet(path)
        level = self.spark.read.schema(ENTRIES).parquet(path)
        return level.count(), level

    def add(self, batch: DataFrame, texts: DataFrame) -> DataFrame:
        """Index a batch; returns the starts that repeat now, in it and in older documents.

        ``texts`` must hold all documents that have been added, with this batch.
        """
        new = self._write(suffix_entries(batch))
        scanned = new[1]
        if self.levels:
            prefixes = new[1].select("prefix").distinct()
            older = reduce(DataFrame.union, (level for _, level in self.levels)).join(prefixes, "prefix", "left_semi")
            scanned = scanned.union(older.select(scanned.columns))
        found = repeated_starts(scanned, texts)
        self.levels.append(new)
        while len(self.levels) > 1 and self.levels[-2][0] < 2 * self.levels[-1][0]:
            (_, small), (_, large) = self.levels.pop(), self.levels.pop()
            self.levels.append(self._write(large.union(small).sortWithinPartitions("prefix")))
        return found


def without_repeats(texts: DataFrame, starts: DataFrame) -> DataFrame:
    """Each document's bytes outside all repeated strings: ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept``."""
    ranges = starts.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            sizes, spans, kept = [], [], []
            for text, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode("utf-8")
                removed = marked((r["first"], r["last"] + LENGTH) for r in own or ())
                limits = [0, *(x for s in removed for x in s), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in removed])
                kept.append(b"".join(data[a:b] for a, b in zip(limits[::2], limits[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    joined = texts.select("doc_id", "text").join(ranges, "doc_id", "left")
    return map_batches(joined, run, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary")


def remove_repeats(texts: DataFrame, batches: int = 1) -> DataFrame:
    """All documents without the strings that repeat anywhere, indexed in so many batches."""
    spark = texts.sparkSession
    index = SuffixIndex(spark, job_dir(spark, "suffix_index"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    found = [index.add(texts.where(part == k) if batches > 1 else texts, texts.where(part <= k) if batches > 1 else texts) for k in range(batches)]
    return without_repeats(texts, reduce(DataFrame.union, found))


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes repeated strings take, in how many spans, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
