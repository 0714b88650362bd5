"""Evaluation operators over a per-sample prediction log.

The log has ``run_id, epoch, phase, batch_id, file_id, true_idx, pred_idx,
loss, confidence``. Every metric here is an aggregation that Spark runs with a
map-side partial aggregate, so a hot run or class never puts all its rows in
one task; only confusion-sized intermediate tables are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ("run_id", "epoch", "phase")
LOG_KEY = ("run_id", "epoch", "phase", "batch_id", "file_id")


def unique_predictions(log: DataFrame) -> DataFrame:
    """Drop re-logged batches: rows equal on the log key are copies."""
    return log.dropDuplicates(list(LOG_KEY))


def epoch_loss(log: DataFrame) -> DataFrame:
    """Mean per-sample loss (so batch means weighted by size) per group."""
    return log.groupBy(*GROUP).agg(F.avg("loss").alias("loss"), F.count("*").alias("rows"))


def epoch_accuracy(log: DataFrame) -> DataFrame:
    """Correct predictions, rows and their share per group."""
    return log.groupBy(*GROUP).agg(
        F.count_if(F.col("pred_idx") == F.col("true_idx")).alias("correct"),
        F.count("*").alias("rows"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def confusion_matrix(log: DataFrame, group=GROUP) -> DataFrame:
    """Counts of (true_idx, pred_idx) pairs that occur, per group."""
    return log.groupBy(*group, "true_idx", "pred_idx").agg(F.count("*").alias("count"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_from_confusion(confusion: DataFrame, group=GROUP) -> DataFrame:
    """Per-class actual, predicted, tp and zero-safe precision, recall and F1.

    Classes are those seen as a true or a predicted index in the group. Each
    confusion cell contributes to its true class and to its predicted class.
    """
    count = F.col("count").cast("long")
    zero = F.lit(0).cast("long")
    tp = F.when(F.col("true_idx") == F.col("pred_idx"), count).otherwise(zero)
    # One pass: each cell counts once for its true class and once for its predicted class.
    sides = F.array(
        F.struct(F.col("true_idx").alias("class_idx"), count.alias("actual"), zero.alias("predicted"), tp.alias("tp")),
        F.struct(F.col("pred_idx").alias("class_idx"), zero.alias("actual"), count.alias("predicted"), zero.alias("tp")),
    )
    per_class = (
        confusion.select(*group, F.explode(sides).alias("s"))
        .filter(F.col("s.class_idx").isNotNull())
        .groupBy(*group, F.col("s.class_idx").alias("class_idx"))
        .agg(F.sum("s.actual").alias("actual"), F.sum("s.predicted").alias("predicted"), F.sum("s.tp").alias("tp"))
    )
    return per_class.select(
        *group,
        "class_idx",
        "actual",
        "predicted",
        "tp",
        _ratio(F.col("tp"), F.col("predicted")).alias("precision"),
        _ratio(F.col("tp"), F.col("actual")).alias("recall"),
        _ratio(2 * F.col("tp"), F.col("actual") + F.col("predicted")).alias("f1"),
    )


def per_class_metrics(log: DataFrame, group=GROUP) -> DataFrame:
    return per_class_from_confusion(confusion_matrix(log, group), group)


def macro_prf(log: DataFrame, group=GROUP) -> DataFrame:
    """Plain means of per-class precision, recall and F1 (zero for 0/0)."""
    per_class = per_class_metrics(log, group)
    return per_class.groupBy(*group).agg(
        F.count("*").alias("classes"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    )


def last_val_epoch(log: DataFrame) -> DataFrame:
    """Greatest epoch with phase 'val' per run."""
    return log.filter(F.col("phase") == "val").groupBy("run_id").agg(F.max("epoch").alias("epoch"))


def top_confusions(log: DataFrame, labels: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The k most frequent wrong (true, pred) pairs of each run's last val epoch.

    ``labels`` is a small ``(class_idx, label)`` dictionary, broadcast.
    """
    last = last_val_epoch(log)
    wrong = (
        log.filter((F.col("phase") == "val") & (F.col("true_idx") != F.col("pred_idx")))
        .join(last, ["run_id", "epoch"], "left_semi")
        .groupBy("run_id", "epoch", "true_idx", "pred_idx")
        .agg(F.count("*").alias("count"))
    )
    w = Window.partitionBy("run_id").orderBy(F.col("count").desc(), F.col("true_idx"), F.col("pred_idx"))
    ranked = wrong.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    if labels is not None:
        t = F.broadcast(labels.select(F.col("class_idx").alias("true_idx"), F.col("label").alias("true_label")))
        p = F.broadcast(labels.select(F.col("class_idx").alias("pred_idx"), F.col("label").alias("pred_label")))
        ranked = ranked.join(t, "true_idx", "left").join(p, "pred_idx", "left")
    else:
        ranked = ranked.withColumn("true_label", F.lit(None).cast("string")).withColumn(
            "pred_label", F.lit(None).cast("string")
        )
    return ranked.select("run_id", "epoch", "rank", "true_idx", "pred_idx", "true_label", "pred_label", "count")


def running_sums(
    df: DataFrame, group: list[str], order: str, values: list[str], bucket_width: int = 65_536
) -> DataFrame:
    """Add ``<value>_so_far`` running sums over ``order`` (an integer) within ``group``.

    Rows are cut into ranges of ``bucket_width`` consecutive ``order`` values.
    Range totals and their running offsets are computed over the small range
    table, and the window runs only inside a range, so a group with very many
    rows is spread over many tasks instead of one.
    """
    keyed = df.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_width)))
    totals = keyed.groupBy(*group, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_b", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    inner = Window.partitionBy(*group, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = keyed.join(offsets, [*group, "_b"])
    return joined.select(
        *df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(inner)).alias(f"{v}_so_far") for v in values]
    )


def running_accuracy(log: DataFrame) -> DataFrame:
    """Cumulative accuracy after each batch, dividing by rows seen.

    Rows are first reduced to one per batch; running sums over batches use
    :func:`running_sums`, so a run with very many batches is not one task.
    """
    batches = log.groupBy(*GROUP, "batch_id").agg(
        F.count("*").alias("batch_rows"),
        F.count_if(F.col("pred_idx") == F.col("true_idx")).alias("batch_correct"),
    )
    summed = running_sums(batches, list(GROUP), "batch_id", ["batch_rows", "batch_correct"])
    return summed.select(
        *GROUP,
        "batch_id",
        "batch_rows",
        F.col("batch_rows_so_far").alias("seen"),
        F.col("batch_correct_so_far").alias("correct_so_far"),
    ).withColumn("running_accuracy", F.col("correct_so_far") / F.col("seen"))


def confidence_bin(conf: Column, bins: int = 10) -> Column:
    """1-based bin of a confidence in [0, 1]; bin b holds [(b-1)/bins, b/bins), the last also 1."""
    guess = F.least(F.greatest(F.floor(conf * bins), F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when(conf < guess / F.lit(float(bins)), guess - 1)
        .when((conf >= (guess + 1) / F.lit(float(bins))) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    return (F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).cast("int")


def calibration_bins(log: DataFrame, bins: int = 10) -> DataFrame:
    """Accuracy against mean confidence per confidence bin and group."""
    rows = log.filter(F.col("confidence").isNotNull()).withColumn("bin", confidence_bin(F.col("confidence"), bins))
    return rows.groupBy(*GROUP, "bin").agg(
        F.count("*").alias("rows"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg(F.when(F.col("pred_idx") == F.col("true_idx"), 1.0).otherwise(0.0)).alias("accuracy"),
    ).withColumn("gap", F.col("accuracy") - F.col("mean_confidence"))


def decode_predictions(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach true and predicted label names; an unknown index fails the job.

    ``labels`` is the ``(class_idx, label)`` dictionary; it is bounded by the
    class count and broadcast, so the log is never shuffled.
    """
    t = F.broadcast(labels.select(F.col("class_idx").alias("true_idx"), F.col("label").alias("true_name")))
    p = F.broadcast(labels.select(F.col("class_idx").alias("pred_idx"), F.col("label").alias("pred_name")))
    joined = log.join(t, "true_idx", "left").join(p, "pred_idx", "left")

    def checked(name: str, idx: str) -> Column:
        message = F.concat(F.lit(f"{idx} "), F.col(idx).cast("string"), F.lit(" is not in the class dictionary"))
        return F.when(F.col(name).isNull(), F.raise_error(message).cast("string")).otherwise(F.col(name))

    return joined.select(
        "run_id",
        "epoch",
        "phase",
        "batch_id",
        "file_id",
        checked("true_name", "true_idx").alias("true_label"),
        checked("pred_name", "pred_idx").alias("pred_label"),
        (F.col("true_idx") == F.col("pred_idx")).alias("correct"),
    )


def spot_check(log: DataFrame, labels: DataFrame, run_id: int, epoch: int | None = None, n: int = 10) -> DataFrame:
    """The first n validation predictions of one run's epoch, with names.

    The epoch defaults to the run's last 'val' epoch. Rows are ordered by
    (batch_id, file_id); the limit is the point of the report.
    """
    val = log.filter((F.col("phase") == "val") & (F.col("run_id") == F.lit(run_id)))
    if epoch is None:
        val = val.join(last_val_epoch(val), ["run_id", "epoch"], "left_semi")
    else:
        val = val.filter(F.col("epoch") == F.lit(epoch))
    first = val.groupBy("file_id").agg(
        F.min_by(F.struct("batch_id", "true_idx", "pred_idx", "confidence"), F.col("batch_id")).alias("r")
    )
    kept = first.select("file_id", "r.*").orderBy("batch_id", "file_id").limit(n)
    t = F.broadcast(labels.select(F.col("class_idx").alias("true_idx"), F.col("label").alias("true_label")))
    p = F.broadcast(labels.select(F.col("class_idx").alias("pred_idx"), F.col("label").alias("pred_label")))
    named = kept.join(t, "true_idx", "left").join(p, "pred_idx", "left")
    w_all = Window.partitionBy(F.lit(1))
    w_pos = Window.orderBy("batch_id", "file_id")
    return named.select(
        F.row_number().over(w_pos).cast("int").alias("position"),
        "file_id",
        "true_label",
        "pred_label",
        "confidence",
        (F.col("true_idx") == F.col("pred_idx")).alias("correct"),
        F.avg(F.when(F.col("true_idx") == F.col("pred_idx"), 1.0).otherwise(0.0)).over(w_all).alias("accuracy"),
    )
