"""Batch prediction over the glyph archive: bytes to features, and to class names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import features, glyph_model
from inkstone.plans import classifier
from inkstone.sources.json_io import class_dictionary
from inkstone.sources.tables import read_table


def extract_features(spark: SparkSession, root: str, model_dir: str | None = None, onnx_path: str | None = None) -> DataFrame:
    """Features of every member, null with status 'empty' or 'corrupt' when it does not decode.

    They are those of the image model in ``model_dir`` (by default one trained on these glyphs first), or
    what the ONNX file ``onnx_path`` makes of the evaluation tensors.
    """
    members = read_table(spark, root, "glyph_files").select("file_id", "content")
    if onnx_path:
        return features.extract_features(members, ["file_id"], onnx_path)
    learned, _ = classifier.load_model(spark, model_dir or classifier.train_model(spark, root)[0])
    return glyph_model.with_features(glyph_model.inked(members, ["file_id"], learned.side), ["file_id", "status"], learned)


def predict_glyph_files(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Class, label and confidence (4 places, half-even) of every member, or its decode status.

    The image model in ``model_dir`` is used, by default one trained on these glyphs first. ``pred_idx`` is
    the label's index in the class dictionary of map 1, null if that lacks it.
    """
    members = read_table(spark, root, "glyph_files").select("file_id", "content")
    model = classifier.load_model(spark, model_dir or classifier.train_model(spark, root)[0])
    dictionary = class_dictionary(read_table(spark, root, "label_maps"), 1)
    names = dictionary.select(F.col("class_idx").alias("pred_idx"), F.col("label").alias("pred_label"))
    found = classifier.name_images(members, "file_id", model).join(names, "pred_label", "left")
    return found.select("file_id", "status", "pred_idx", "pred_label", "confidence")
