"""Whole-number vectors in blocks along a Hilbert curve, each with a zone map.

Rows are sorted by label and by their place on a Hilbert curve through the directions of
the vectors, so that neighbours on disk point the same way. A block is one Parquet row: up to a given number of
ids and vectors of one label, and each dimension's smallest and largest entry.
These bound the inner product of any vector with everything in the block, without reading it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.corpus import map_batches, slices, stored
from inkstone.llm.vectors import as_lists, finite_vectors

SCALE = 256
#: Vectors with an entry of this size or more are left out, so that inner products fit 64 bits.
TOO_LARGE = 2.0**20
#: Bits of each coordinate, and bytes kept of a place on the curve.
BITS, KEY = 3, 16


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell (rows of coordinates below ``2**bits``) on the Hilbert curve, as packed bits.

    From the largest cells down, the turns of the curve are undone in the coordinates, which are then
    read as a Gray code (Skilling, 2004).
    """
    x = cells.astype(np.uint8).T.copy()
    for level in range(bits - 1, 0, -1):
        lower = np.uint8((1 << level) - 1)
        for axis in x:
            high = axis >> level & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & lower).astype(np.uint8)
            x[0] ^= np.where(high, lower, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros(x.shape[1], np.uint8)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0).astype(np.uint8)
    x ^= turned
    return np.packbits(np.concatenate([x >> level & 1 for level in range(bits - 1, -1, -1)]), axis=0).T


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Up to ``KEY`` bytes of the place of each vector's direction on the curve."""
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    even = vectors / np.where(size > 0, size, 1) * np.sqrt(vectors.shape[1])
    return curve_places(np.clip((even + 2) / 4 * 2**BITS, 0, 2**BITS - 1), BITS)[:, :KEY]


def placed(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, ``entries`` (``floor(256 * c)``, 32 bits each) and ``key`` of every usable row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            for rows, found in finite_vectors(batch.column(2)):
                small = (np.abs(found) < TOO_LARGE).all(1)
                rows, entries = pa.array(rows[small]), np.floor(found[small] * SCALE)
                if len(rows):
                    packed = [v.tobytes() for v in entries.astype(np.int32)]
                    keys = [k.tobytes() for k in curve_keys(entries)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(packed, pa.binary()), pa.array(keys, pa.binary())], ["vec_id", "label", "entries", "key"])

    given = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    return map_batches(given.dropna(), run, "vec_id long, label string, entries binary, key binary")


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """``block``, ``label``, ``length`` of its vectors, ``ids``, ``entries``, ``lows`` and ``highs`` of blocks of up to ``rows`` rows.

    Repeated rows are stored once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, count = TaskContext.get().partitionId(), 0
        held, kind, last = [], None, None

        def block() -> pa.RecordBatch:
            entries = np.frombuffer(b"".join(e for _, e in held), np.int32).reshape(len(held), -1)
            ids = np.array([[i for i, _ in held]])
            columns = [pa.array([part << 32 | count]), pa.array([kind[0]]), pa.array([entries.shape[1]]), as_lists(ids), pa.array([entries.tobytes()]), as_lists(entries.min(0)[None]), as_lists(entries.max(0)[None])]
            return pa.RecordBatch.from_arrays(columns, ["block", "label", "length", "ids", "entries", "lows", "highs"])

        for batch in batches:
            for i, label, entries in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                if held and (len(held) == rows or kind != (label, len(entries))):
                    yield block()
                    held, count = [], count + 1
                if (i, label, entries) != last:
                    held.append((i, entries))
                kind, last = (label, len(entries)), (i, label, entries)
        if held:
            yield block()

    ordered = placed(vectors).orderBy("label", F.length("entries"), "key", "vec_id", "entries")
    ordered = ordered.coalesce(vectors.count() // rows + 1)  # a task for each block at most
    return stored(map_batches(ordered, run, "block long, label string, length long, ids array<long>, entries binary, lows array<int>, highs array<int>"))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, by floating point where that is exact."""
    most = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    kind = np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def score_bounds(vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each vector can have with anything in each zone."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return inner_products(up, lows) + inner_products(down, highs), inner_products(up, highs) + inner_products(down, lows)
