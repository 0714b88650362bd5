"""Jobs over the drawing client's pen-stroke log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkstone.operators import strokes
from inkstone.sources.tables import read_table


def stroke_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per drawing: strokes, points, duration, brush changes and off-canvas points."""
    return strokes.stroke_sessions(read_table(spark, root, "pen_strokes"))


STROKE_SESSIONS_SQL = """WITH s AS (SELECT DISTINCT * FROM pen_strokes)
SELECT drawing_id, count(DISTINCT stroke_id) AS strokes, count(DISTINCT (stroke_id, seq)) AS points,
  ((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000)::BIGINT AS duration_ms,
  count(DISTINCT radius) AS radii,
  count(DISTINCT CASE WHEN x IS NOT NULL AND y IS NOT NULL AND (x < 0 OR x >= 300 OR y < 0 OR y >= 300)
                      THEN (stroke_id, seq) END) AS off_canvas,
  count(DISTINCT CASE WHEN x IS NULL OR y IS NULL THEN (stroke_id, seq) END) AS null_points,
  min(ts) AS started_at
FROM s GROUP BY drawing_id"""


def rasterize_strokes(spark: SparkSession, root: str) -> DataFrame:
    """One 300 x 300 grey canvas per drawing with its strokes in black, and the ink count."""
    return strokes.rasterize(read_table(spark, root, "pen_strokes"))
