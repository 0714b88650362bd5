"""JSON boundaries: class dictionaries and stored run parameters.

Both are parsed with Spark's JSON functions (``from_json``,
``json_object_keys``, ``get_json_object``), so malformed bodies become flagged
rows instead of failed tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Dropout rate the serving side falls back to when a run's parameter file is
# missing or unreadable.
DEFAULT_DROPOUT_RATE = 0.4329770563201687

RUN_PARAM_TYPES = (
    ("lr", "double"),
    ("batch_size", "int"),
    ("optimizer", "string"),
    ("weight_decay", "double"),
    ("scheduler", "string"),
    ("gamma", "double"),
    ("dropout_rate", "double"),
    ("step_size", "int"),
)


def parse_label_maps(maps: DataFrame) -> DataFrame:
    """Explode each JSON ``{label: index}`` body into (map_id, label, class_idx, status).

    A body that is not such an object gives one 'malformed' row with NULLs.
    Escapes are resolved by the JSON parser, so an ASCII-escaped copy of a map
    equals the raw one.
    """
    parsed = maps.select(
        "map_id",
        F.when(F.json_object_keys("body").isNotNull(), F.from_json("body", "map<string,int>")).alias("m"),
    )
    ok = parsed.filter(F.col("m").isNotNull()).select(
        "map_id", F.explode("m").alias("label", "class_idx")
    ).withColumn("status", F.lit("ok"))
    bad = parsed.filter(F.col("m").isNull()).select(
        "map_id",
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("int").alias("class_idx"),
        F.lit("malformed").alias("status"),
    )
    return ok.unionByName(bad)


def class_dictionary(maps: DataFrame, map_id: int = 1) -> DataFrame:
    """The (class_idx, label) rows of one stored map."""
    rows = parse_label_maps(maps.filter(F.col("map_id") == F.lit(map_id)))
    return rows.filter(F.col("status") == "ok").select(F.col("class_idx").cast("int"), "label")


def write_class_dictionary(classes: DataFrame, path: str) -> None:
    """Write ``(label, class_idx)`` rows as one JSON object ``{label: index}``.

    The dictionary is bounded by the class count; it is collected into a single
    map on one task and written as one text file.
    """
    body = classes.agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "class_idx"))))).alias("value")
    )
    body.coalesce(1).write.mode("overwrite").text(path)


def read_class_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary written by :func:`write_class_dictionary` (or any JSON object file)."""
    text = spark.read.option("wholetext", "true").text(path)
    return parse_label_maps(text.select(F.lit(0).alias("map_id"), F.col("value").alias("body"))).select(
        "label", F.col("class_idx").cast("int")
    )


def _number(text: Column, kind: str) -> Column:
    as_double = text.try_cast("double")
    if kind == "int":
        return F.when(as_double == F.floor(as_double), as_double.cast("long")).cast("int")
    return as_double


def resolve_run_params(configs: DataFrame) -> DataFrame:
    """Latest stored parameter file per run, parsed field by field.

    ``status`` is 'missing' for a NULL or blank body, 'malformed' when it is not
    a JSON object, else 'ok'. Numbers stored as strings are converted; absent
    keys are NULL; only the dropout rate has a fallback for unusable files.
    """
    latest = configs.groupBy("run_id").agg(
        F.max_by(F.struct("study_id", "body", "path"), F.struct("written_at", "path")).alias("c")
    ).select("run_id", "c.*")
    body = F.col("body")
    status = (
        F.when(body.isNull() | (F.trim(body) == ""), F.lit("missing"))
        .when(F.json_object_keys(body).isNull(), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    with_status = latest.withColumn("status", status)
    fields = []
    for name, kind in RUN_PARAM_TYPES:
        raw = F.get_json_object(body, f"$.{name}")
        value = raw if kind == "string" else _number(raw, kind)
        value = F.when(F.col("status") == "ok", value)
        if name == "dropout_rate":
            value = F.when(F.col("status") == "ok", value).otherwise(F.lit(DEFAULT_DROPOUT_RATE))
        fields.append(value.cast(kind).alias(name))
    return with_status.select("run_id", "study_id", "status", *fields)
