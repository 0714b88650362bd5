"""Streaming scoring of embeddings as they are appended.

Each micro-batch scores its rows with features (head loaded once per query
and shipped as a broadcast variable) and adds them to a predictions table as a
batch of its own. Of a file's rows, the one with the greatest (computed_at, backbone)
is current, so order doesn't matter, and a replayed batch only writes itself again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators.embeddings import Head, head_table, score_vectors
from inkstone.session import claim_dir, job_dir, shared_dir
from inkstone.sources.batches import read_batches, write_batch
from inkstone.sources.json_io import class_dictionary
from inkstone.sources.tables import read_table
from inkstone.streaming.uploads import _exists, _run, read_stream


def score_embeddings_stream(spark: SparkSession, root: str, model_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Newest embedding's prediction per file, maintained from a stream of embedding rows."""
    shared_dir(spark)
    out = claim_dir(spark, out_dir or job_dir(spark, "embedding_predictions", key=f"{root}:{model_id}"))
    table = os.path.join(out, "predictions")
    head = Head.load(head_table(read_table(spark, root, "head_weights"), model_id))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("features").isNotNull())
        scored = score_vectors(rows, head, keep=["file_id", "backbone", "computed_at"])
        write_batch(scored, table, batch_id)

    _run(read_stream(spark, root, "glyph_embeddings"), handle, os.path.join(out, "_checkpoint"))
    names = F.broadcast(class_dictionary(read_table(spark, root, "label_maps"), 1).select(
        F.col("class_idx").alias("pred_idx"), F.col("label").alias("pred_label")
    ))
    if not _exists(spark, table):
        return spark.createDataFrame(
            [], "file_id long, backbone string, computed_at timestamp, pred_idx int, pred_label string, confidence double"
        )
    newest = F.max(F.struct("computed_at", "backbone", "pred_idx", "probability")).alias("newest")
    current = read_batches(spark, table).groupBy("file_id").agg(newest).select("file_id", "newest.*")
    return current.join(names, "pred_idx", "left").select(
        "file_id", "backbone", "computed_at", "pred_idx", "pred_label", F.bround("probability", 4).alias("confidence")
    )
