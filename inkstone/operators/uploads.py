"""Operators over clients' uploads: canvases held against their pen strokes, and drawing sessions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkstone.functions.kernels import paint_segments
from inkstone.operators.images import OUTPUT_ROWS, STATUS_OK, decode_images, decode_many, spread
from inkstone.session import ship_package

CANVAS = 300
#: A pixel is inked if red, green and blue are all below this.
DARK = 128
#: Overlap from which a canvas shows its strokes.
MATCH = 0.9


def painted(points: list[dict]) -> np.ndarray:
    """The drawing's ink, eight pixels to a byte. Points lacking a value are left out, the others of a stroke joined in list order."""
    values = np.array([[np.nan if p[c] is None else p[c] for c in ("stroke_id", "x", "y", "radius")] for p in points if p], float).reshape(-1, 4)
    values = values[np.isfinite(values).all(1)]
    stroke, x, y, radius = values[np.argsort(values[:, 0], kind="stable")].T
    same = stroke[1:] == stroke[:-1]
    lone = ~(np.append(same, False) | np.insert(same, 0, False)) if len(stroke) else np.zeros(0, bool)
    later = np.append(np.flatnonzero(same) + 1, np.flatnonzero(lone))
    earlier = np.append(np.flatnonzero(same), np.flatnonzero(lone))
    canvas = np.full((CANVAS, CANVAS), 255, np.uint8)
    paint_segments(canvas, x[earlier], y[earlier], x[later], y[later], radius[later])
    return np.packbits(canvas == 0)


def pixels_in(bits: np.ndarray) -> int:
    return int(np.bitwise_count(bits).sum())


def compared(strokes: list[dict] | None, decoded: dict) -> dict:
    """Ink and overlap of one upload; see ``verify_canvases``."""
    image = decoded.get("image")
    drawn = None if strokes is None else painted(strokes)
    found = {"stroke_ink": None if drawn is None else pixels_in(drawn)}
    if decoded["status"] != STATUS_OK or image.shape[:2] != (CANVAS, CANVAS):
        return found | {"status": "corrupt"}
    inked = np.packbits((image < DARK).all(2))
    found["canvas_ink"] = pixels_in(inked)
    if drawn is None:
        return found | {"status": "no_log"}
    either = pixels_in(drawn | inked)
    overlap = pixels_in(drawn & inked) / either if either else 1.0
    return found | {"overlap": overlap, "status": "match" if overlap >= MATCH else "mismatch"}


def verify_canvases(uploads: DataFrame) -> DataFrame:
    """Whether each upload's ``content`` shows what its ``strokes`` draw; rows of one ``upload_id`` count once.

    ``status`` is 'corrupt' (not a whole image of the canvas's size), 'no_log' (no strokes), 'match' or 'mismatch'.
    Painting and comparing happen where the row lies; only the figures are shuffled.
    """
    fields = {"upload_id": pa.int64(), "client_id": pa.string(), "status": pa.string(), "stroke_ink": pa.int64(), "canvas_ink": pa.int64(), "overlap": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS):
                rows = batch.slice(start, OUTPUT_ROWS).to_pylist()
                decoded = decode_many([r["content"] for r in rows])
                found = [r | compared(r["strokes"], d) for r, d in zip(rows, decoded, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([f.get(n) for f in found], t) for n, t in fields.items()], list(fields))

    ship_package(uploads.sparkSession)
    rows = spread(uploads.select("upload_id", "client_id", "strokes", "content"))
    schema = "upload_id long, client_id string, status string, stroke_ink long, canvas_ink long, overlap double"
    return rows.mapInArrow(run, schema).dropDuplicates(["upload_id"])


def canvas_states(uploads: DataFrame) -> DataFrame:
    """``client_id``, ``drawn_at``, and whether the canvas is ``corrupt`` or ``blank``; rows of one ``upload_id`` count once."""
    decoded = decode_images(uploads, ["upload_id", "client_id", "drawn_at"], pixels=False, blank=True)
    corrupt = F.col("status") != STATUS_OK
    flags = decoded.select("upload_id", "client_id", "drawn_at", corrupt.alias("corrupt"), F.coalesce("blank", F.lit(False)).alias("blank"))
    return flags.dropDuplicates(["upload_id"]).drop("upload_id")


def client_sessions(uploads: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Uploads of a client grouped into sessions: a new one starts when more than the gap has passed since the last upload.

    ``uploads`` has the columns of ``canvas_states``. A null client is a client of its own. Uploads are put in order within
    each hour, and only one row for each client and hour goes on to link the hours, so that a client with very many uploads is
    spread over many tasks.
    """
    hourly = uploads.withColumn("hour", F.date_trunc("hour", "drawn_at"))
    within = Window.partitionBy("client_id", "hour").orderBy("drawn_at")
    across = Window.partitionBy("client_id").orderBy("hour")
    late = lambda now, before: F.unix_micros(now) - F.unix_micros(before) > F.lit(int(gap_minutes * 60_000_000))
    # Uploads of one moment are ties; the running sum treats them alike.
    begins = hourly.withColumn("begins", F.coalesce(late(F.col("drawn_at"), F.lag("drawn_at").over(within)), F.lit(False)).cast("long"))
    hours = begins.groupBy("client_id", "hour").agg(F.min("drawn_at").alias("first"), F.max("drawn_at").alias("last"), F.sum("begins").alias("inside"))
    fresh = F.coalesce(late(F.col("first"), F.lag("last").over(across)), F.lit(True)).cast("long")
    hours = hours.withColumn("fresh", fresh)
    earlier = F.sum(F.col("fresh") + F.col("inside")).over(across) - F.col("inside")
    hours = hours.select(F.col("client_id").alias("client"), F.col("hour").alias("of"), earlier.alias("earlier"))
    numbered = begins.withColumn("nth", F.sum("begins").over(within))
    joined = numbered.join(hours, F.col("client_id").eqNullSafe(F.col("client")) & (F.col("hour") == F.col("of")))
    share = lambda c: F.avg(F.col(c).cast("double")).alias(f"{c}_share")
    grouped = joined.groupBy("client_id", (F.col("earlier") + F.col("nth")).alias("session_no"))
    return grouped.agg(F.min("drawn_at").alias("started_at"), F.max("drawn_at").alias("ended_at"), F.count("*").alias("uploads"), share("blank"), share("corrupt"))
