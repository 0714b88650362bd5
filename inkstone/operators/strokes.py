"""Operators over pen-stroke logs: session statistics and rasterisation.

A log row is one pointer position ``(drawing_id, stroke_id, seq, x, y, radius,
ts)``. Within a stroke, consecutive points (by ``seq``) are joined by a segment
drawn with the later point's brush radius; a stroke of one point is a dot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.functions.kernels import paint_segments
from inkstone.session import ship_package

CANVAS = 300
# Segments rendered by one task into one partial canvas of a drawing.
SEGMENTS_PER_TILE = 20_000
# Canvases built at once inside one task.
CANVASES = 64


def stroke_sessions(strokes: DataFrame, canvas: int = CANVAS) -> DataFrame:
    """Per drawing: strokes, points, duration, radii, off-canvas and null points, start time."""
    rows = strokes.dropDuplicates()
    point = F.struct("stroke_id", "seq")
    has_xy = F.col("x").isNotNull() & F.col("y").isNotNull()
    outside = has_xy & (
        (F.col("x") < 0) | (F.col("x") >= canvas) | (F.col("y") < 0) | (F.col("y") >= canvas)
    )
    return rows.groupBy("drawing_id").agg(
        F.countDistinct("stroke_id").alias("strokes"),
        F.countDistinct(point).alias("points"),
        ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / 1000).cast("long").alias("duration_ms"),
        F.countDistinct("radius").alias("radii"),
        F.countDistinct(F.when(outside, point)).alias("off_canvas"),
        F.countDistinct(F.when(~has_xy, point)).alias("null_points"),
        F.min("ts").alias("started_at"),
    )


def segments(strokes: DataFrame, bucket_width: int = 65_536) -> DataFrame:
    """One row per segment ``(drawing_id, stroke_id, seq, x0, y0, x1, y1, radius)``.

    Points without both coordinates are dropped and exact repeats count once.
    A stroke's first point starts no segment unless it is the only point, in
    which case it is a dot (both ends equal); ``seq`` is the segment's later
    point.

    The previous point is found inside ranges of ``bucket_width`` sequence
    numbers; the first point of a range takes the last point of the stroke's
    previous non-empty range from a small per-range table. A stroke with very
    many points is therefore spread over many tasks.
    """
    keys = ["drawing_id", "stroke_id"]
    order = ["seq", "x", "y", "radius"]
    pts = (
        strokes.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select(*keys, *order)
        .dropDuplicates()
        .withColumn("_b", F.floor(F.col("seq") / F.lit(bucket_width)))
    )
    inner = Window.partitionBy(*keys, "_b").orderBy(*order)
    with_prev = pts.select("*", F.lag("x").over(inner).alias("px"), F.lag("y").over(inner).alias("py"))
    ranges = pts.groupBy(*keys, "_b").agg(
        F.max_by(F.struct("x", "y"), F.struct(*order)).alias("_last"), F.count("*").alias("_cnt")
    )
    across = Window.partitionBy(*keys).orderBy("_b")
    ranges = ranges.select(
        *keys,
        "_b",
        F.lag("_last").over(across).alias("_prev"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("n"),
    )
    joined = with_prev.join(ranges, [*keys, "_b"])
    px = F.coalesce(F.col("px"), F.col("_prev.x"))
    py = F.coalesce(F.col("py"), F.col("_prev.y"))
    return joined.filter(px.isNotNull() | (F.col("n") == 1)).select(
        *keys,
        "seq",
        F.coalesce(px, F.col("x")).alias("x0"),
        F.coalesce(py, F.col("y")).alias("y0"),
        F.col("x").alias("x1"),
        F.col("y").alias("y1"),
        "radius",
    )


def build_canvases(batches: Iterator[pa.RecordBatch], canvas: int = CANVAS) -> Iterator[pa.RecordBatch]:
    """``drawing_id``, ``pixels`` and ``ink`` from each drawing's id and its words of black pixels, a few drawings at a time."""
    for batch in (b.slice(start, CANVASES) for b in batches for start in range(0, b.num_rows, CANVASES)):
        out, ink = [], []
        for entries in batch.column(1):
            packed = np.zeros(-(-canvas * canvas // 64), dtype=">i8")
            if entries.is_valid:
                packed[entries.values.field("word").to_numpy()] = entries.values.field("bits").to_numpy()
            black = np.unpackbits(packed.view(np.uint8))[: canvas * canvas].astype(bool)
            out.append(np.where(black, 0, 255).astype(np.uint8).tobytes())
            ink.append(int(black.sum()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary()), pa.array(ink, pa.int64())], names=["drawing_id", "pixels", "ink"])


def rasterize(strokes: DataFrame, canvas: int = CANVAS, per_tile: int = SEGMENTS_PER_TILE) -> DataFrame:
    """One white canvas per drawing with its strokes in black, and the ink count.

    Segments are grouped into tiles of at most ``per_tile`` segments of one
    drawing; each tile is painted by a grouped Arrow task, which returns its
    black pixels as a bitmap of 64-bit words (non-zero words only). Words are
    merged with a ``bit_or`` aggregation that combines map-side, so whatever
    the number of points, one drawing reaches one task as at most
    ``canvas * canvas / 64`` words, from which the canvas bytes are built.
    """
    ship_package(strokes.sparkSession)
    segs = segments(strokes)
    per_drawing = segs.groupBy("drawing_id").agg(F.count("*").alias("_n"))
    tiles = per_drawing.select(
        "drawing_id", F.greatest(F.ceil(F.col("_n") / F.lit(float(per_tile))), F.lit(1)).alias("_tiles")
    )
    tile = F.floor(F.pmod(F.xxhash64("stroke_id", "seq"), F.lit(1 << 30)) / F.lit(float(1 << 30)) * F.col("_tiles"))
    tiled = segs.join(tiles, "drawing_id").withColumn("tile", tile.cast("long")).drop("_tiles")

    words = -(-canvas * canvas // 64)

    def paint(pdf: pd.DataFrame) -> pd.DataFrame:
        grid = np.full((canvas, canvas), 255, dtype=np.uint8)
        paint_segments(
            grid,
            pdf["x0"].to_numpy(float), pdf["y0"].to_numpy(float),
            pdf["x1"].to_numpy(float), pdf["y1"].to_numpy(float),
            pdf["radius"].to_numpy(float),
        )
        bits = np.zeros(words * 64, dtype=np.uint8)
        bits[: canvas * canvas] = grid.reshape(-1) == 0
        packed = np.packbits(bits).view(">i8").astype(np.int64)
        nz = np.flatnonzero(packed)
        return pd.DataFrame(
            {"drawing_id": np.full(len(nz), int(pdf["drawing_id"].iloc[0])), "word": nz.astype(np.int32), "bits": packed[nz]}
        )

    partial = tiled.groupBy("drawing_id", "tile").applyInPandas(paint, "drawing_id long, word int, bits long")
    merged = partial.groupBy("drawing_id", "word").agg(F.bit_or("bits").alias("bits"))
    drawings = segs.select("drawing_id").distinct()
    per_drawing_bits = merged.groupBy("drawing_id").agg(F.collect_list(F.struct("word", "bits")).alias("w"))
    rows = drawings.join(per_drawing_bits, "drawing_id", "left")
    schema = T.StructType(
        [
            T.StructField("drawing_id", T.LongType()),
            T.StructField("pixels", T.BinaryType()),
            T.StructField("ink", T.LongType()),
        ]
    )

    return rows.select("drawing_id", "w").mapInArrow(lambda batches: build_canvases(batches, canvas), schema)
