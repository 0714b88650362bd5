"""Operators over hyperparameter-search exports (one row per trial).

A trials table has ``trial_id, study_id, number, state, value`` and one
``params_<name>`` column per parameter. Exports can repeat a trial, and a failed
objective can leave ``NaN``; both are normalised by :func:`unique_trials` first,
because Spark sorts ``NaN`` above every number and would pick it as the best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARAM_PREFIX = "params_"
# The eight parameters of the search space, in the order the search draws them.
PARAM_NAMES = ("lr", "batch_size", "optimizer", "weight_decay", "scheduler", "gamma", "dropout_rate", "step_size")
CATEGORICAL_PARAMS = ("optimizer", "scheduler")
NUMERIC_PARAMS = ("batch_size", "dropout_rate", "gamma", "lr", "step_size", "weight_decay")
COMPLETE = "COMPLETE"


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def unique_trials(trials: DataFrame) -> DataFrame:
    """One row per ``trial_id`` with a NaN value turned into NULL.

    Repeated exports of a trial are identical rows, so any copy may stand for it.
    """
    return trials.dropDuplicates(["trial_id"]).withColumn("value", nan_to_null(F.col("value")))


def completed(trials: DataFrame) -> DataFrame:
    """Trials in state ``COMPLETE`` (exact, case-sensitive) with a value."""
    return trials.filter((F.col("state") == F.lit(COMPLETE)) & F.col("value").isNotNull())


def numeric_param_columns(trials: DataFrame) -> list[str]:
    """The ``params_*`` columns of integer or floating type, by schema."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [
        f.name
        for f in trials.schema.fields
        if f.name.startswith(PARAM_PREFIX) and isinstance(f.dataType, numeric)
    ]


def param_value_pairs(trials: DataFrame) -> DataFrame:
    """Each numeric parameter of each trial beside the trial's value.

    Expects :func:`unique_trials` output. Pairs with a missing side are dropped;
    trials of every state count.
    """
    cols = numeric_param_columns(trials)
    if not cols:
        raise ValueError("no numeric params_ columns")
    long = trials.select(
        "trial_id",
        "study_id",
        "value",
        *[F.col(c).cast("double").alias(c[len(PARAM_PREFIX):]) for c in cols],
    ).unpivot(
        ["trial_id", "study_id", "value"],
        [c[len(PARAM_PREFIX):] for c in cols],
        "param",
        "param_value",
    )
    return long.filter(F.col("param_value").isNotNull() & F.col("value").isNotNull()).select(
        "trial_id", "study_id", "param", "param_value", "value"
    )


def trial_statistics(done: DataFrame) -> DataFrame:
    """Count, mean, sample deviation (NULL for one trial), min and max per study."""
    return done.groupBy("study_id").agg(
        F.count("*").alias("completed"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def _step_size_if_step(prefix: str = PARAM_PREFIX) -> Column:
    return F.when(F.col(f"{prefix}scheduler") == "StepLR", F.col(f"{prefix}step_size"))


def best_trial(done: DataFrame) -> DataFrame:
    """Highest-value completed trial per study; the smallest number wins ties.

    ``max_by`` over a (value, -number) key keeps this a single partial/final
    aggregation instead of a sort per study.
    """
    payload = F.struct(
        F.col("number"),
        F.col("trial_id"),
        F.col("value"),
        F.col("run_id"),
        F.col("params_lr").alias("lr"),
        F.col("params_batch_size").alias("batch_size"),
        F.col("params_optimizer").alias("optimizer"),
        F.col("params_weight_decay").alias("weight_decay"),
        F.col("params_scheduler").alias("scheduler"),
        F.col("params_gamma").alias("gamma"),
        F.col("params_dropout_rate").alias("dropout_rate"),
        _step_size_if_step().alias("step_size"),
    )
    order = F.struct(F.col("value"), -F.col("number"))
    return done.groupBy("study_id").agg(F.max_by(payload, order).alias("b")).select("study_id", "b.*")


def optimization_history(done: DataFrame) -> DataFrame:
    """Each completed trial's value and the best value so far in its study."""
    w = Window.partitionBy("study_id").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return done.select("study_id", "number", "value", F.max("value").over(w).alias("best_so_far"))


def histogram_bin(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based bin of ``value`` in ``bins`` equal bins from ``lo``; the top edge is closed.

    The first guess ``floor((v - lo) / w)`` is corrected against the bin edges
    ``lo + i * w`` so a value on an edge lands where the edge comparison says.
    """
    guess = F.least(F.greatest(F.floor((value - lo) / width), F.lit(0)), F.lit(bins - 1))
    lower_edge = lo + guess * width
    upper_edge = lo + (guess + 1) * width
    fixed = (
        F.when(value < lower_edge, guess - 1)
        .when((value >= upper_edge) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    return (F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).cast("int")


def trial_histogram(trials: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of every non-null trial value per study.

    Bounds are min and max, widened by 0.5 each way when equal. Empty bins are
    kept: the bin grid comes from ``sequence`` on the per-study bounds row.
    """
    values = trials.filter(F.col("value").isNotNull()).select("study_id", "value")
    bounds = values.groupBy("study_id").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    bounds = bounds.select(
        "study_id",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    counts = (
        values.join(bounds, "study_id")
        .select("study_id", histogram_bin(F.col("value"), F.col("lo"), F.col("w"), bins).alias("bin"))
        .groupBy("study_id", "bin")
        .agg(F.count("*").alias("count"))
    )
    grid = bounds.select("study_id", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["study_id", "bin"], "left")
        .select(
            "study_id",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def param_importance(done: DataFrame, bins: int = 10) -> DataFrame:
    """Share of value variance explained between the groups of each parameter.

    Categorical parameters group by value; numeric ones by ``bins`` equal-width
    bins between their per-study min and max, NULL being a group of its own.
    The raw share (between-group over total sum of squares) is normalised to
    sum to 1 per study. All steps are aggregations with partial combine.
    """
    base = done.select(
        "study_id",
        "value",
        *[F.col(PARAM_PREFIX + p).cast("string").alias(p) for p in CATEGORICAL_PARAMS],
        *[F.col(PARAM_PREFIX + p).cast("double").alias(p) for p in NUMERIC_PARAMS],
    )
    study = base.groupBy("study_id").agg(
        F.avg("value").alias("mean"),
        *[F.min(p).alias(f"{p}__lo") for p in NUMERIC_PARAMS],
        *[F.max(p).alias(f"{p}__hi") for p in NUMERIC_PARAMS],
    )
    joined = base.join(study, "study_id")
    group_cols = []
    for p in CATEGORICAL_PARAMS:
        group_cols.append(F.col(p).alias(p))
    for p in NUMERIC_PARAMS:
        lo, hi = F.col(f"{p}__lo"), F.col(f"{p}__hi")
        width = (hi - lo) / F.lit(float(bins))
        binned = F.when(F.col(p).isNull(), F.lit(None).cast("string")).when(hi == lo, F.lit("1")).otherwise(
            histogram_bin(F.col(p), lo, width, bins).cast("string")
        )
        group_cols.append(binned.alias(p))
    names = list(CATEGORICAL_PARAMS) + list(NUMERIC_PARAMS)
    long = joined.select("study_id", "value", "mean", *group_cols).unpivot(
        ["study_id", "value", "mean"], names, "param", "grp"
    )
    groups = long.groupBy("study_id", "param", "grp").agg(
        F.count("*").alias("ng"),
        F.avg("value").alias("mg"),
        F.first("mean").alias("mean"),
        F.sum((F.col("value") - F.col("mean")) * (F.col("value") - F.col("mean"))).alias("ssg"),
    )
    # Each parameter's groups partition the study's trials, so summing the
    # within-group squares about the study mean gives the total sum of squares.
    raw = groups.groupBy("study_id", "param").agg(
        F.sum(F.col("ng") * (F.col("mg") - F.col("mean")) * (F.col("mg") - F.col("mean"))).alias("ssb"),
        F.sum("ssg").alias("sst"),
    ).select(
        "study_id",
        "param",
        F.when(F.col("sst") > 0, F.col("ssb") / F.col("sst")).otherwise(F.lit(0.0)).alias("raw"),
    )
    w_sum = Window.partitionBy("study_id")
    scored = raw.withColumn("raw_total", F.sum("raw").over(w_sum)).withColumn(
        "importance",
        F.when(F.col("raw_total") > 0, F.col("raw") / F.col("raw_total")).otherwise(F.lit(0.0)),
    )
    # Shares that are equal up to rounding noise (parameters that split the trials alike) tie, then go by name.
    w_rank = Window.partitionBy("study_id").orderBy(F.round("importance", 12).desc(), F.col("param"))
    return scored.select(
        "study_id", "param", "importance", F.row_number().over(w_rank).cast("int").alias("rank")
    )


def trial_state_report(trials: DataFrame) -> DataFrame:
    """Trials per study by exact state, failure share, NaN values and total time.

    Expects one row per trial, with NaN still present (so it can be counted).
    """
    state = F.col("state")
    known = state.isin("COMPLETE", "FAIL", "PRUNED", "RUNNING")
    return trials.groupBy("study_id").agg(
        F.count("*").alias("total"),
        F.count_if(state == "COMPLETE").alias("complete"),
        F.count_if(state == "FAIL").alias("fail"),
        F.count_if(state == "PRUNED").alias("pruned"),
        F.count_if(state == "RUNNING").alias("running"),
        F.count_if(~known | state.isNull()).alias("other"),
        (F.count_if(state == "FAIL") / F.count("*")).alias("fail_share"),
        F.count_if((state == "COMPLETE") & (F.col("value").isNull() | F.isnan("value"))).alias("nan_values"),
        F.sum("duration_s").alias("trial_seconds"),
    )


def scheduled_lr(lr: Column, gamma: Column, step_size: Column, scheduler: Column, epoch: Column) -> Column:
    """Learning rate at a 0-based epoch for the three schedules of the search.

    Step: ``lr * gamma^floor(e / step)``; Exponential: ``lr * gamma^e``; Cosine
    with a period of 10 epochs: ``lr * (1 + cos(pi e / 10)) / 2``. Any other name
    means Step; Step without a step size gives NULL.
    """
    e = epoch.cast("double")
    step = lr * F.pow(gamma, F.floor(e / step_size.cast("double")))
    return (
        F.when(scheduler == "ExponentialLR", lr * F.pow(gamma, e))
        .when(scheduler == "CosineAnnealingLR", lr * (F.lit(1.0) + F.cos(F.lit(3.141592653589793) * e / 10.0)) / 2.0)
        .otherwise(F.when(step_size.isNotNull() & (step_size > 0), step))
    )


def lr_schedule(trials: DataFrame, epochs: int = 3) -> DataFrame:
    """Rate of each trial at each epoch ``0 .. epochs-1``."""
    exploded = trials.select(
        "trial_id",
        "run_id",
        F.col("params_scheduler").alias("scheduler"),
        "params_lr",
        "params_gamma",
        "params_step_size",
        F.explode(F.sequence(F.lit(0), F.lit(int(epochs) - 1))).alias("epoch"),
    )
    return exploded.select(
        "trial_id",
        F.col("epoch").cast("int").alias("epoch"),
        "run_id",
        "scheduler",
        scheduled_lr(
            F.col("params_lr"), F.col("params_gamma"), F.col("params_step_size"), F.col("scheduler"), F.col("epoch")
        ).alias("lr"),
    )
