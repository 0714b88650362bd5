"""Choosing the stored classifier head to serve."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import embeddings, evaluation, labels
from inkstone.operators.scoring import score_heads
from inkstone.session import claim_dir, cut_lineage, job_dir
from inkstone.sources.json_io import class_dictionary, write_class_dictionary
from inkstone.sources.tables import read_table


def judged_heads(vectors: DataFrame, heads: DataFrame) -> DataFrame:
    """Accuracy, macro F1 and mean loss of every head on the same labelled vectors, and which one is ``chosen``.

    ``vectors`` has ``file_id``, ``features`` and ``true_idx``. A file whose true class a head lacks is wrong and has no loss. The highest
    accuracy wins, then the highest macro F1, then the lowest ``model_id``.
    """
    scored = score_heads(vectors, heads).join(vectors.select("file_id", "true_idx"), "file_id")
    scored = cut_lineage(scored)
    right = F.count_if(F.col("pred_idx") == F.col("true_idx")) / F.count("*")
    figures = scored.groupBy("model_id").agg(F.count("*").alias("files"), right.alias("accuracy"), F.avg("loss").alias("mean_loss"), F.count_if(F.col("loss").isNull()).alias("unscorable"))
    macro = evaluation.macro_prf(scored, ("model_id",)).select("model_id", F.col("f1").alias("macro_f1"))
    figures = cut_lineage(figures.join(macro, "model_id"))
    best = figures.agg(F.max_by("model_id", F.struct("accuracy", "macro_f1", -F.col("model_id"))).alias("best")).first()["best"]
    return figures.select("model_id", "files", "accuracy", "macro_f1", "mean_loss", "unscorable", (F.col("model_id") == F.lit(best)).alias("chosen"))


def choose_serving_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Judge every stored head on all accepted, embedded and indexed glyphs, and write the chosen one with its class dictionary.

    The head goes to ``head/`` and the dictionary to ``class_to_idx.json/`` under ``out_dir``, by default a new folder.
    """
    names = class_dictionary(read_table(spark, root, "label_maps"), 1)
    files = labels.accepted_members(read_table(spark, root, "glyph_files")).select("file_id", "label")
    vectors = embeddings.current_vectors(read_table(spark, root, "glyph_embeddings"))
    labelled = files.join(names.select("label", F.col("class_idx").alias("true_idx")), "label").join(vectors, "file_id")
    heads = read_table(spark, root, "head_weights")
    judged = judged_heads(cut_lineage(labelled.select("file_id", "true_idx", "features")), heads)
    out = claim_dir(spark, out_dir or job_dir(spark, "serving_model"))
    chosen = heads.join(F.broadcast(judged.where("chosen").select("model_id")), "model_id", "left_semi")
    chosen.dropDuplicates(["class_idx"]).write.mode("overwrite").parquet(os.path.join(out, "head"))
    write_class_dictionary(names, os.path.join(out, "class_to_idx.json"))
    return judged
