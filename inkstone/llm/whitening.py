"""Whitening of vectors by the leading components of their covariance.

Components are fitted on whole numbers, ``floor(1024 * c) + 100000`` for each entry c, so that
sums are exact at any number of rows. One pass adds up the entries and a second one, centred first,
their products; only sums leave the tasks. The covariance is as large as the vectors are long, whatever the number of
rows, and its leading eigenpairs come from contour integration (see ``feast``). A last pass projects every row.

Rows whose vector is null, empty or holds a null or a number that isn't finite are left out, and
so are vectors of another length than most rows have (the longest of those, if there are several)
and entries too large to be exact (``2**42`` and more). Repeated rows count as often as they occur. A component
without variance can't be whitened and is left out, so a single row, or only equal ones, give no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.corpus import map_batches, slices, stored
from inkstone.llm.feast import leading_pairs
from inkstone.llm.vectors import as_lists, finite_vectors
from inkstone.sources.tables import read_table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
_EXACT = 2.0**52
_LONG = 2**62


@dataclass
class Components:
    """What ``fit`` learned: rows, sums of the whole numbers, and eigenpairs (falling) of their covariance."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def whole_numbers(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: rows, and their entries as whole numbers (in doubles)."""
    for rows, found in finite_vectors(column):
        small = (np.abs(found) < _EXACT / SCALE).all(1)
        yield rows[small], np.floor(found[small] * SCALE) + OFFSET


def sums_of(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray], kind: str) -> DataFrame:
    """``length``, ``place`` and the ``total`` there of what ``sums`` gives for slices of whole numbers."""
    exact = kind.startswith("decimal")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in slices(batches, 1024):
            for _, x in whole_numbers(batch.column(0)):
                found = sums(x).ravel()
                found = found.astype(np.int64).astype(object) if exact else found
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + found
        for length, found in totals.items():
            column = pa.array([Decimal(int(v)) for v in found], pa.decimal128(38, 0)) if exact else pa.array(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), length)), pa.array(np.arange(len(found))), column], ["length", "place", "total"])

    parts = map_batches(vectors.select("embedding"), run, f"length long, place long, total {kind}")
    return parts.groupBy("length", "place").agg(F.sum("total").alias("total"))


def eigenpairs(spark: SparkSession, covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """``leading_pairs``, found by a task: it runs on one thread there, however many the linear algebra library would start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in (b for b in batches if b.num_rows):
            values, vectors = leading_pairs(covariance, wanted)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(list(vectors), pa.list_(pa.float64()))], ["value", "vector"])

    rows = map_batches(spark.range(1, numPartitions=1), run, "value double, vector array<double>").collect()
    return np.array([r.value for r in rows]), np.array([r.vector for r in rows]).reshape(-1, len(covariance))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Components | None:
    """The leading components of ``embedding``; None if no row has a usable vector."""
    counted = lambda x: np.append(x.sum(0), len(x))
    found: dict[int, dict[int, int]] = {}
    for row in sums_of(vectors, counted, "decimal(38,0)").collect():  # one number for each entry of a vector
        found.setdefault(row.length, {})[row.place] = int(row.total)
    found = {length: totals for length, totals in found.items() if totals[length]}
    if not found:
        return None
    length = max(found, key=lambda d: (found[d][d], d))
    n, sums = found[length][length], [found[length][k] for k in range(length)]
    centre = np.array([s // n for s in sums], float)
    rest = np.array([s % n / n for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        if x.shape[1] != length:
            return np.zeros(0)
        x = x - centre
        return x.T @ x

    total = np.zeros(length * length)
    for row in sums_of(vectors, products, "double").where(F.col("length") == length).collect():
        total[row.place] = row.total
    covariance = total.reshape(length, length) / n - np.outer(rest, rest)
    return Components(n, sums, *eigenpairs(vectors.sparkSession, covariance, components), float(np.trace(covariance)))


def deviations(x: np.ndarray, fitted: Components) -> pa.Array:
    """Exact sums of ``(n * x - sum) ** 2``; null beyond 38 digits."""
    sums, most = fitted.sums, int(np.abs(x).max(initial=0))
    apart = max(fitted.n * most + abs(s) for s in sums)
    exact = np.int64 if apart < _LONG else object
    off = x.astype(np.int64).astype(exact) * fitted.n - np.array(sums, exact)
    if exact is np.int64 and int(np.abs(off).max(initial=0)) ** 2 * len(sums) >= _LONG:
        off = off.astype(object)
    found = (off * off).sum(1)
    return pa.array([Decimal(int(v)) if v < 10**38 else None for v in found], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, fitted: Components) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one number for each component) of every usable row."""
    mean = np.array([s / fitted.n for s in fitted.sums])
    turn = (fitted.vectors / np.sqrt(fitted.values)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            for rows, x in whole_numbers(batch.column(1)):
                if x.shape[1] == len(mean) and len(rows):
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), deviations(x, fitted), as_lists((x - mean) @ turn)], ["vec_id", "deviation", "whitened"])

    return map_batches(vectors.select(F.col("vec_id").cast("long"), "embedding"), run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry of the whitened rows' covariance minus the identity, without its sign."""
    w = [F.col("whitened")[k] for k in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    row = whitened.select(*[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(row, pairs, strict=True))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in up to ``COMPONENTS`` whitened components, one row for each, with the share of variance explained.

    ``deviation`` is null where it doesn't fit a long.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    fitted = fit(vectors)
    if fitted is None or not len(fitted.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = stored(whiten(vectors, fitted))
    error = identity_error(rows, len(fitted.values))
    explained = F.array(*[F.lit(float(e / fitted.trace)) for e in fitted.values])
    each = rows.select("vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error"))
