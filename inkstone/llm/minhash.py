"""Near-duplicate documents by shingle sets: one-permutation hashing, banded buckets and star-shaped links.

Texts with equal shingle sets count as one from the start, so copies never meet
as pairs. One hash of each shingle serves all bins of a signature; an empty bin
borrows from a filled one that a fixed random order picks (optimal
densification). Bands of the signature name buckets. In a bucket, all texts are
compared with one centre; their full sets decide. Texts of a bucket that the
centres leave in different groups are then matched across groups, so no link is
lost. There, a bitmap of each set rules pairs out first: a bit says whether an odd
number of shingles falls on it, so two sets differ by at least as many shingles as
their bitmaps differ by bits. Only pairs that may still be similar are compared in full.

Two texts link if their sets overlap by ``SIMILARITY`` percent or more. A signature has
56 bands of 7 bins: a pair at just 80 % shares no band with a probability of 2 in
a million. A text without words has an empty set and links with nothing, and so does a
row without an id. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.components import components
from inkstone.llm.corpus import documents, map_batches, slices, stored, stored_alone

SIMILARITY, BANDS, ROWS = 80, 56, 7
#: Words in a shingle.
SHINGLE = 5
REMEMBERED_WORDS = 500_000
#: 64-bit words in a bitmap.
BITMAP = 8

_BINS = BANDS * ROWS
_RANDOM = np.random.default_rng(20_240)
#: For each bin, the order in which it would borrow from the others.
_BORROW = _RANDOM.permuted(np.tile(np.arange(_BINS, dtype=np.uint16), (_BINS, 1)), axis=1)
_MULTIPLY = _RANDOM.integers(1 << 62, (1 << 63) - 1, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hash by word; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_WORDS = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the text's ``size``-word shingles; A to Z count as a to z."""
    words = (text or "").encode("utf-8").lower().split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1 if words else 0, size, np.uint64)
    for k in range(size):
        found = mixed(found + hashes[k : len(hashes) - size + 1 + k])
    return np.unique(found)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One bucket name for each band of a set that isn't empty."""
    bins = (shingles >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)
    firsts = np.searchsorted(bins, np.arange(_BINS, dtype=np.uint64))
    filled = np.zeros(_BINS, bool)
    filled[bins] = True
    lowest = shingles[np.minimum(firsts, len(shingles) - 1)]
    if not filled.all():
        own = np.flatnonzero(filled)
        empty = np.flatnonzero(~filled)
        lowest[empty] = lowest[own[_BORROW[np.ix_(empty, own)].argmin(1)]]
    rows = mixed(lowest).reshape(BANDS, ROWS) * _MULTIPLY
    return mixed(rows.sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """``BITMAP`` words whose bits tell odd from even numbers of shingles."""
    places = (shingles & np.uint64(64 * BITMAP - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=64 * BITMAP) & 1).astype(bool)).view(np.int64)


def signatures(texts: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a 128-bit name of the set), ``bands`` and ``bits`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, shingle) for t in batch.column(1).to_pylist()]
            content = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            bands = [band_hashes(s) if len(s) else None for s in sets]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(content, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array([bitmap(s) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content", "bands", "bits"])

    return map_batches(texts.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, n_shingles long, content binary, bands array<long>, bits array<long>")


def full_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and its ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingle_set(t, shingle).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return map_batches(texts.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"of_{c}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - F.col("common")
    return both.withColumn("common", common).where(100 * F.col("common") >= similarity * either).select("a", "b")


def may_link(similarity: int) -> Column:
    """False for sets of ``n_shingles`` and ``m`` shingles whose sizes or bitmaps (x0.., y0..) lie too far apart."""
    n, m = F.col("n_shingles"), F.col("m")
    apart = reduce(add, [F.bit_count(F.col(f"x{k}").bitwiseXOR(F.col(f"y{k}"))) for k in range(BITMAP)])
    return (100 * F.least(n, m) >= similarity * F.greatest(n, m)) & ((100 + similarity) * apart <= (100 - similarity) * (n + m))


def near_duplicates(texts: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    return stored_alone(texts.sparkSession, lambda: _near_duplicates(texts, shingle, similarity))


def _near_duplicates(texts: DataFrame, shingle: int, similarity: int) -> DataFrame:
    signed = stored(signatures(texts, shingle))
    contents = signed.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content").agg(F.min("doc_id").alias("a"))
    contents = stored(contents)
    # One text for each content; the id alone may belong to several rows.
    firsts = signed.join(contents.withColumnRenamed("content", "same"), (F.col("doc_id") == F.col("a")) & (F.col("content") == F.col("same")))
    named = firsts.select("a", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    centres = named.groupBy("bucket").agg(F.min("a").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = stored(named.join(centres, "bucket"))
    candidates = buckets.select("a").distinct().withColumnRenamed("a", "candidate")
    chosen = texts.select("doc_id", "text").join(candidates, F.col("doc_id") == F.col("candidate"), "left_semi")
    sets = stored(full_sets(chosen, shingle))
    stars = buckets.where("a <> centre").select("a", F.col("centre").alias("b")).distinct()
    links = stored(confirmed(stars, sets, similarity))
    groups = components(links)
    grouped = buckets.join(groups, F.col("a") == F.col("node"), "left").select("bucket", "a", "n_shingles", F.coalesce("component", "a").alias("group"))
    mixed_buckets = grouped.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least <> most").select("bucket")
    maps = firsts.select("a", *[F.col("bits")[k].alias(f"x{k}") for k in range(BITMAP)]).distinct()
    left = stored(grouped.join(mixed_buckets, "bucket").join(maps, "a"))
    other = left.select("bucket", F.col("a").alias("b"), F.col("n_shingles").alias("m"), F.col("group").alias("other_group"), *[F.col(f"x{k}").alias(f"y{k}") for k in range(BITMAP)])
    across = left.join(other, "bucket").where(F.col("group") < F.col("other_group")).where(may_link(similarity))
    more = confirmed(across.select("a", "b").distinct(), sets, similarity)
    groups = components(links.union(more))
    found = contents.join(groups, F.col("a") == F.col("node"), "left").select(F.col("content").alias("same"), F.coalesce("component", "a").alias("component"))
    linked = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.join(found, F.col("content") == F.col("same"), "left").select("doc_id", "n_shingles", linked.alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates by two-word shingles, and whether it is the one that stays."""
    found = near_duplicates(documents(spark, tables_dir), shingle=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a smaller id, with all their columns."""
    others = near_duplicates(docs, shingle).where("doc_id <> component_id").select(F.col("doc_id").alias("duplicate_doc")).distinct()
    return docs.join(others, docs["doc_id"] == others["duplicate_doc"], "left_anti")
