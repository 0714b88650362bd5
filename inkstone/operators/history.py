"""Operators over per-epoch training history (``epoch_metrics``).

A restarted run re-logs some epochs, so the current value of a
``(run_id, epoch, phase)`` key is its row with the greatest ``logged_at``.
Reductions use ``max_by``/``max(struct)`` aggregates, which Spark runs as a
partial aggregate before the shuffle, so a run with many re-logs never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkstone.operators.studies import scheduled_lr

KEY = ("run_id", "epoch", "phase")
METRICS = ("loss", "accuracy", "precision", "recall", "f1")
LOGGED = METRICS + ("lr", "elapsed_s")


def latest_epoch_metrics(log: DataFrame) -> DataFrame:
    """One current row per (run_id, epoch, phase), plus ``versions`` seen.

    The winner is the greatest ``logged_at``; remaining columns break exact ties
    so reruns give the same row.
    """
    newest = F.max(F.struct(F.col("logged_at"), *[F.col(c) for c in LOGGED])).alias("w")
    return log.groupBy(*KEY).agg(newest, F.count("*").alias("versions")).select(
        *KEY, *[F.col(f"w.{c}").alias(c) for c in LOGGED], F.col("w.logged_at").alias("logged_at"), "versions"
    )


def learning_curves(log: DataFrame) -> DataFrame:
    """Train and val metrics side by side per run and 1-based epoch.

    The latest-row reduction and the pivot happen in one aggregation: for each
    phase ``max_by`` picks the metrics of the newest row of that phase.
    """
    aggs = []
    for phase in ("train", "val"):
        when_phase = F.when(F.col("phase") == phase, F.col("logged_at"))
        aggs.append(F.max_by(F.struct(*[F.col(m) for m in METRICS]), when_phase).alias(phase))
    grouped = log.groupBy("run_id", "epoch").agg(*aggs)
    return grouped.select(
        "run_id",
        (F.col("epoch") + 1).cast("int").alias("epoch"),
        *[F.col(f"{p}.{m}").alias(f"{p}_{m}") for p in ("train", "val") for m in METRICS],
    )


def val_accuracy(log: DataFrame) -> DataFrame:
    """Current validation accuracy per (run_id, epoch)."""
    val = log.filter(F.col("phase") == "val")
    return val.groupBy("run_id", "epoch").agg(F.max_by(F.col("accuracy"), F.col("logged_at")).alias("accuracy"))


def checkpoint_epochs(log: DataFrame) -> DataFrame:
    """Epochs whose validation accuracy beats every earlier epoch, starting from 0.

    The window is per run over at most one row per epoch, so its groups are
    bounded by the epoch count.
    """
    acc = val_accuracy(log)
    w = Window.partitionBy("run_id").orderBy("epoch")
    before = F.max("accuracy").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return acc.select(
        "run_id",
        "epoch",
        "accuracy",
        F.max("accuracy").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("best_so_far"),
        (F.col("accuracy") > F.coalesce(before, F.lit(0.0))).alias("checkpoint"),
    )


def best_epoch(log: DataFrame) -> DataFrame:
    """Earliest epoch with the highest validation accuracy per run."""
    acc = val_accuracy(log)
    return acc.groupBy("run_id").agg(
        F.max_by(F.col("epoch"), F.struct(F.col("accuracy"), -F.col("epoch"))).cast("int").alias("best_epoch"),
        F.max("accuracy").alias("best_accuracy"),
        F.count("*").alias("epochs"),
    )


def lr_log_audit(log: DataFrame, trials: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Logged learning rates that disagree with the trial's schedule.

    ``trials`` holds one row per trial. Runs without a trial drop out of the
    inner join; a NULL expected rate is always reported.
    """
    current = latest_epoch_metrics(log).select("run_id", "epoch", "phase", F.col("lr").alias("logged"))
    plan = trials.select(
        "run_id", "params_lr", "params_gamma", "params_step_size", "params_scheduler"
    )
    joined = current.join(plan, "run_id")
    expected = scheduled_lr(
        F.col("params_lr"), F.col("params_gamma"), F.col("params_step_size"), F.col("params_scheduler"), F.col("epoch")
    )
    out = joined.select("run_id", "epoch", "phase", "logged", expected.alias("expected"))
    bad = F.col("expected").isNull() | (
        F.abs(F.col("logged") - F.col("expected")) > F.lit(rel_tol) * F.abs(F.col("expected"))
    )
    return out.filter(bad)
