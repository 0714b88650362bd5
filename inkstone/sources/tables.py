"""Readers for the project's Parquet tables.

Every table lives in one folder as ``<name>.parquet``. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "glyph_files",
    "glyph_embeddings",
    "glyph_uploads",
    "pen_strokes",
    "search_trials",
    "epoch_metrics",
    "run_configs",
    "batch_predictions",
    "label_maps",
    "head_weights",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names=TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        path = table_path(root, name)
        if os.path.exists(path):
            spark.read.parquet(path).createOrReplaceTempView(name)
