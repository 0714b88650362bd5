"""Jobs over what drawing clients upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkstone.operators import uploads
from inkstone.sources.tables import read_table


def verify_uploaded_canvases(spark: SparkSession, root: str) -> DataFrame:
    """Whether each uploaded canvas shows what its own pen strokes draw, to find stale or incomplete uploads."""
    return uploads.verify_canvases(read_table(spark, root, "drawing_uploads"))


def upload_client_sessions(spark: SparkSession, root: str, gap_minutes: float = 30) -> DataFrame:
    """Each client's uploads by drawing session, with the shares of blank and corrupt canvases."""
    tables = [uploads.canvas_states(read_table(spark, root, name)) for name in ("drawing_uploads", "glyph_uploads")]
    return uploads.client_sessions(tables[0].unionByName(tables[1]), gap_minutes)
