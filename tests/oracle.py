"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "glyph_files", "glyph_embeddings", "glyph_uploads", "pen_strokes", "search_trials",
    "epoch_metrics", "run_configs", "batch_predictions", "label_maps", "head_weights",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2 and not isinstance(value[0][0], float):
            return tuple(sorted((k, _norm(v, places)) for k, v in value))
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(table, places: int = 6) -> list[tuple]:
    """Arrow table to sorted, normalised tuples (NULL and NaN kept apart)."""
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    out = [tuple(_norm(c[i], places) for c in cols) for i in range(table.num_rows)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con, sql: str, places: int = 6) -> tuple[list, list]:
    """Return (spark rows, duckdb rows), normalised and sorted, columns in Spark's order."""
    left = spark_df.toArrow()
    right = con.sql(sql).to_arrow_table()
    right = right.select(list(left.column_names))
    return rows_of(left, places), rows_of(right, places)
