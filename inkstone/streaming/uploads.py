"""Structured Streaming jobs over the drawing client's uploads.

Uploads are read as a file stream of the ``glyph_uploads`` table. A retried
request repeats an upload's row, so an upload counts once.

The intake and prediction jobs are ``foreachBatch`` sinks that write every
micro-batch to folders named after the batch id, with overwrite: a batch
replayed after a failure rewrites exactly its own output, and the stream
checkpoint makes a restart neither lose nor repeat uploads. Whether an upload
is new is decided by the stream's own state, which a replay restores. The jobs run with ``availableNow`` and return the
merged result over everything processed so far.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import images
from inkstone.plans import classifier
from inkstone.session import claim_dir, hadoop_path, job_dir, shared_dir
from inkstone.sources.json_io import class_dictionary
from inkstone.sources.tables import read_table, table_path

UPLOAD_FIELDS = ["upload_id", "drawn_at", "received_at", "client_id"]


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A file stream over table ``name`` (a Parquet file or a folder of them)."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    fs, folder, _ = hadoop_path(spark, path)
    if fs.getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _exists(spark: SparkSession, path: str) -> bool:
    fs, found, _ = hadoop_path(spark, path)
    return fs.exists(found)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _intake(spark: SparkSession, root: str, out: str, scorer: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Count all arrivals, and decode and route each upload the first time it arrives.

    Which uploads have been seen is the stream's state, kept by ``upload_id`` in Spark's
    state store, so a batch costs the same however long the stream has run.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("upload_id").agg(F.count("*").alias("rows")).write.mode("overwrite").parquet(os.path.join(out, "arrivals", f"batch_id={batch_id}"))

    def route(new: DataFrame, batch_id: int) -> None:
        decoded = images.decode_images(new, UPLOAD_FIELDS + ["content"], pixels=False, blank=True)
        intact = F.col("status") == images.STATUS_OK
        status = F.when(~intact, F.lit("corrupt")).when(F.col("blank"), F.lit("blank")).otherwise(F.lit("accepted"))
        sizes = [F.when(intact, F.col(c)).alias(c) for c in ("width", "height")]
        routed = decoded.select(*UPLOAD_FIELDS, status.alias("status"), *sizes, "content").persist()
        accepted = routed.filter(F.col("status") == "accepted")
        parts = {"uploads": routed.drop("content"), "accepted": accepted, "quarantine": routed.filter(F.col("status") != "accepted").drop("content")}
        if scorer is not None:
            parts["predictions"] = scorer(accepted)
        for name, rows in parts.items():
            rows.write.mode("overwrite").parquet(os.path.join(out, name, f"batch_id={batch_id}"))
        routed.unpersist()

    stream = read_stream(spark, root, "glyph_uploads")
    _run(stream.select("upload_id"), count, os.path.join(out, "_arrivals_checkpoint"))
    _run(stream.dropDuplicates(["upload_id"]), route, os.path.join(out, "_checkpoint"))


def _intake_result(spark: SparkSession, out: str) -> DataFrame:
    if not _exists(spark, os.path.join(out, "uploads")):
        return spark.createDataFrame(
            [],
            "upload_id long, drawn_at timestamp, received_at timestamp, client_id string, status string, "
            "width int, height int, retries long",
        )
    seen = spark.read.parquet(os.path.join(out, "arrivals")).groupBy("upload_id").agg(F.sum("rows").alias("rows"))
    decided = spark.read.parquet(os.path.join(out, "uploads")).drop("batch_id")
    return decided.join(seen, "upload_id").select(
        *UPLOAD_FIELDS, "status", "width", "height", (F.col("rows") - 1).cast("long").alias("retries")
    )


def upload_intake_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Streaming intake: drop retries, decode, quarantine blank or corrupt canvases, keep the rest.

    Output folders (under ``out_dir``, by default a stable folder for this
    input under the shared checkpoint dir, so a rerun resumes): ``accepted/``
    with the bytes, ``quarantine/``, ``uploads/`` (one decision per upload),
    ``arrivals/`` and the stream ``_checkpoint/``.
    """
    shared_dir(spark)
    out = claim_dir(spark, out_dir or job_dir(spark, "upload_intake", key=root))
    _intake(spark, root, out)
    return _intake_result(spark, out)


def predict_upload_stream(spark: SparkSession, root: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Name the character on uploads as they arrive; blank and corrupt canvases are rejected first.

    The image model is loaded once from ``model_dir``; by default one is trained on the glyph files and
    kept in the output folder for later runs. The result has one row per upload with its intake status and,
    when accepted, the predicted class, label and confidence.
    """
    shared_dir(spark)
    out = claim_dir(spark, out_dir or job_dir(spark, "upload_predictions", key=f"{root}:{model_dir}"))
    folder = model_dir or os.path.join(out, "model")
    if not model_dir and not _exists(spark, os.path.join(folder, "features.json", "_SUCCESS")):
        classifier.train_model(spark, root, out_dir=folder)
    model = classifier.load_model(spark, folder)
    _intake(spark, root, out, lambda accepted: classifier.name_images(accepted, "upload_id", model).drop("status"))
    intake = _intake_result(spark, out)
    names = class_dictionary(read_table(spark, root, "label_maps"), 1).select(F.col("class_idx").alias("pred_idx"), F.col("label").alias("pred_label"))
    if _exists(spark, os.path.join(out, "predictions")):
        preds = spark.read.parquet(os.path.join(out, "predictions")).drop("batch_id")
    else:
        preds = spark.createDataFrame([], "upload_id long, pred_label string, confidence double")
    return intake.join(preds, "upload_id", "left").join(names, "pred_label", "left").select(
        "upload_id", "client_id", "drawn_at", "status", "pred_idx", "pred_label", "confidence"
    )


def upload_volume_hourly(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Uploads per UTC hour of drawing time, distinct clients and late arrivals, from the stream.

    Each micro-batch only writes its uploads, without their images, to a folder
    of its own, so its cost doesn't grow with the history and a replay rewrites
    the same rows. Counting happens over all of them afterwards: uploads may
    arrive in any order and retries at any distance, and none is lost.
    """
    shared_dir(spark)
    out = claim_dir(spark, out_dir or job_dir(spark, "upload_volume", key=root))
    arrivals = os.path.join(out, "arrivals")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["upload_id"]).write.mode("overwrite").parquet(os.path.join(arrivals, f"batch_id={batch_id}"))

    stream = read_stream(spark, root, "glyph_uploads").select(*UPLOAD_FIELDS)
    _run(stream, write, os.path.join(out, "_checkpoint"))
    late = (F.unix_micros("received_at") - F.unix_micros("drawn_at")) > F.lit(10 * 60 * 1_000_000)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema)
    seen = spark.read.schema(fields).parquet(arrivals) if _exists(spark, arrivals) else spark.createDataFrame([], fields)
    return (
        seen.dropDuplicates(["upload_id"])
        .groupBy(F.window("drawn_at", "1 hour").alias("w"))
        .agg(F.count("*").alias("uploads"), F.count_distinct("client_id").alias("clients"), F.count_if(late).alias("late"))
        .select(F.col("w.start").alias("window_start"), "uploads", "clients", "late")
    )


UPLOAD_VOLUME_HOURLY_SQL = """WITH u AS (SELECT DISTINCT ON (upload_id) * FROM glyph_uploads)
SELECT date_trunc('hour', drawn_at) AS window_start, count(*) AS uploads, count(DISTINCT client_id) AS clients,
       count_if(epoch_us(received_at) - epoch_us(drawn_at) > 600000000) AS late
FROM u GROUP BY 1"""


def upload_latency_by_client(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per client (NULL is a group): uploads, approximate p50 and p95 delay, exact maximum delay.

    ``percentile_approx`` keeps a bounded sketch per client and merges sketches
    map-side, so a client sending a third of all uploads is not a hot task.
    Its rank error is at most ``1 / accuracy`` of the group size.
    """
    uploads = read_table(spark, root, "glyph_uploads").dropDuplicates(["upload_id"])
    delay = (F.unix_micros("received_at") - F.unix_micros("drawn_at")) / F.lit(1_000_000.0)
    return uploads.select("client_id", delay.alias("delay")).groupBy("client_id").agg(
        F.count("*").alias("uploads"),
        F.percentile_approx("delay", 0.5, accuracy).alias("p50"),
        F.percentile_approx("delay", 0.95, accuracy).alias("p95"),
        F.max("delay").alias("max_delay"),
    )
