"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Vectors lie in blocks along a Hilbert curve (see ``zone_blocks``). Chunks of anchors first meet the blocks of
their own label, which gives their positives. For each positive, a window of scores says how close a negative must be. The
zone maps then bound the scores that a block can hold for each anchor, and only blocks that reach into one of its
windows are read and scored for it. The bounds are exact, so no negative is lost; how many blocks they spare
depends on how strongly the vectors cluster.

A score is the inner product of whole numbers, ``floor(256 * c)``. Higher scores come first, then smaller ids.
Rows without an id, a label or a vector, with a null or a number that isn't finite in it, or with an entry of ``2**20`` or more take no part.
Repeated rows count once. Vectors of different lengths are never compared. An anchor without positives has no negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstone.llm.corpus import map_batches, stored
from inkstone.llm.zone_blocks import blocks, inner_products, score_bounds

POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most so many hundredths of the positive.
LEAST, MOST = 30, 90
#: Rows in a block, anchors in a chunk, zone maps looked at together, and anchors scored at once.
BLOCK, CHUNK, ZONES, PART = 8192, 1024, 1024, 64


def matrix(entries: bytes, length: int) -> np.ndarray:
    return np.frombuffer(entries, np.int32).reshape(-1, length)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, smaller ids first among equal ones."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def ranked(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    """The first ``count`` different rows of each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def positives(chunks: DataFrame, stock: DataFrame, count: int) -> DataFrame:
    """``anchor_id``, ``positive_id`` and ``positive_score`` of each anchor's first ``count`` other rows of its label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                anchors, ids, entries = np.array(row["anchors"]), np.array(row["ids"]), matrix(row["entries"], row["length"])
                found = []
                for at in range(0, len(anchors), PART):
                    scores = inner_products(matrix(row["asked"], row["length"])[at : at + PART], entries)
                    for anchor, own in zip(anchors[at : at + PART], scores, strict=True):
                        others = np.flatnonzero(ids != anchor)
                        first = others[best(own[others], ids[others], count)]
                        found.append((np.full(len(first), anchor), ids[first], own[first]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["anchor_id", "positive_id", "positive_score"])

    pairs = chunks.select(F.col("block").alias("chunk"), "label", "length").join(stock.select("block", "label", "length"), ["label", "length"]).select("chunk", "block")
    asked = chunks.select(F.col("block").alias("chunk"), F.col("ids").alias("anchors"), F.col("entries").alias("asked"))
    both = pairs.join(asked, "chunk").join(stock.select("block", "length", "ids", "entries"), "block")
    found = map_batches(both, run, "anchor_id long, positive_id long, positive_score long")
    return ranked(found, ["anchor_id"], "positive_score", "positive_id", count).drop("rank")


def blocks_to_read(asking: DataFrame, stock: DataFrame) -> DataFrame:
    """``chunk``, ``block`` and ``places``: the anchors of the chunk with a window that the block may hold scores for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked, zones = matrix(row["asked"], row["length"]), [z for z in row["zones"] if z["label"] != row["label"]]
                if not zones:
                    continue
                low, high = score_bounds(asked, np.array([z["lows"] for z in zones]), np.array([z["highs"] for z in zones]))
                place, least, most = (np.array([w[k] for w in row["windows"]]) for k in ("place", "least", "most"))
                needs = np.zeros(low.shape, bool)
                np.logical_or.at(needs, place, (low[place] <= most[:, None]) & (high[place] >= least[:, None]))
                chosen = np.flatnonzero(needs.any(0))
                columns = [pa.array(np.full(len(chosen), row["chunk"])), pa.array([zones[z]["block"] for z in chosen], pa.int64()), pa.array([np.flatnonzero(needs[:, z]) for z in chosen], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "block", "places"])

    # Each set holds about ZONES maps. The chunks are a stated set of questions, put to all of them.
    zone = F.struct("block", "label", "lows", "highs")
    sets = stock.groupBy("length", F.pmod(F.xxhash64("block"), F.lit(stock.count() // ZONES + 1)).alias("set")).agg(F.collect_list(zone).alias("zones"))
    return map_batches(asking.join(sets, "length"), run, "chunk long, block long, places array<long>")


def in_windows(asking: DataFrame, chosen: DataFrame, stock: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each window in each chosen block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, entries, asked = np.array(row["ids"]), matrix(row["entries"], row["length"]), matrix(row["asked"], row["length"])
                windows: dict[int, list[dict]] = {}
                for window in row["windows"]:
                    windows.setdefault(window["place"], []).append(window)
                found = []
                for at in range(0, len(row["places"]), PART):
                    places = row["places"][at : at + PART]
                    for place, scores in zip(places, inner_products(asked[places], entries), strict=True):
                        for w in windows[place]:
                            within = np.flatnonzero((scores >= w["least"]) & (scores <= w["most"]))
                            first = within[best(scores[within], ids[within], count)]
                            same = [np.full(len(first), w[k]) for k in ("anchor_id", "positive_id", "positive_score")]
                            found.append((*same, ids[first], scores[first]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    pairs = chosen.join(asking.drop("label", "length"), "chunk").join(stock.select("block", "length", "ids", "entries"), "block")
    return map_batches(pairs, run, ", ".join(f"{n} long" for n in names))


def hard_negatives(vectors: DataFrame, anchor: Column, n_positives: int = POSITIVES, n_negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST) -> DataFrame:
    """For each row where ``anchor`` holds and each of its positives, up to ``n_negatives`` rows in the window, by ``rank`` from 1.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.
    """
    stock, chunks = blocks(vectors, BLOCK), blocks(vectors.where(anchor), CHUNK)
    near = stored(positives(chunks, stock, n_positives))
    # A negative score times ``least`` is above it times ``most``, so only others have windows.
    windows = near.where("positive_score >= 0").selectExpr("*", f"({least} * positive_score + 99) DIV 100 AS least", f"{most} * positive_score DIV 100 AS most").where("least <= most")
    places = chunks.select(F.col("block").alias("chunk"), F.posexplode("ids").alias("place", "anchor_id"))
    window = F.struct("place", "anchor_id", "positive_id", "positive_score", "least", "most")
    windows = places.join(windows, "anchor_id").groupBy("chunk").agg(F.collect_list(window).alias("windows"))
    asking = stored(chunks.select(F.col("block").alias("chunk"), "label", "length", F.col("entries").alias("asked")).join(windows, "chunk"))
    chosen = blocks_to_read(asking, stock)
    found = in_windows(asking, chosen, stock, n_negatives)
    found = ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
