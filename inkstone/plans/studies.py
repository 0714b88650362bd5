"""Jobs over hyperparameter-search exports, parameter files and training history.

Each job is a function of ``(spark, tables_dir)`` that reads the project's
tables and returns a DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import history, studies, training
from inkstone.session import claim_dir, job_dir
from inkstone.sources.json_io import resolve_run_params as parse_run_params
from inkstone.sources.batches import read_batches, write_batch
from inkstone.sources.tables import read_table

_UNIQUE_TRIALS_SQL = """
t AS (SELECT * EXCLUDE (value), CASE WHEN isnan(value) THEN NULL ELSE value END AS value
      FROM (SELECT DISTINCT ON (trial_id) * FROM search_trials ORDER BY trial_id)),
done AS (SELECT * FROM t WHERE state = 'COMPLETE' AND value IS NOT NULL)"""


def _trials(spark: SparkSession, root: str) -> DataFrame:
    return studies.unique_trials(read_table(spark, root, "search_trials"))


def completed_trials(spark: SparkSession, root: str) -> DataFrame:
    """Trials that finished with a value."""
    done = studies.completed(_trials(spark, root))
    return done.select("trial_id", "study_id", "number", "value", "run_id")


COMPLETED_TRIALS_SQL = f"""WITH {_UNIQUE_TRIALS_SQL}
SELECT trial_id, study_id, number, value, run_id FROM done"""


def param_value_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Numeric parameter values beside trial values, for parameter plots."""
    return studies.param_value_pairs(_trials(spark, root))


PARAM_VALUE_PAIRS_SQL = f"""WITH {_UNIQUE_TRIALS_SQL},
long AS (
  UNPIVOT (SELECT trial_id, study_id, value,
                  params_batch_size::DOUBLE AS batch_size, params_dropout_rate::DOUBLE AS dropout_rate,
                  params_gamma::DOUBLE AS gamma, params_lr::DOUBLE AS lr,
                  params_step_size::DOUBLE AS step_size, params_weight_decay::DOUBLE AS weight_decay FROM t)
  ON batch_size, dropout_rate, gamma, lr, step_size, weight_decay INTO NAME param VALUE param_value)
SELECT trial_id, study_id, param, param_value, value FROM long
WHERE param_value IS NOT NULL AND value IS NOT NULL"""


def trial_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation, min and max of completed values per study."""
    return studies.trial_statistics(studies.completed(_trials(spark, root)))


TRIAL_STATISTICS_SQL = f"""WITH {_UNIQUE_TRIALS_SQL}
SELECT study_id, count(*) AS completed, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max FROM done GROUP BY study_id"""


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Best completed trial per study with its parameters."""
    return studies.best_trial(studies.completed(_trials(spark, root)))


BEST_TRIAL_SQL = f"""WITH {_UNIQUE_TRIALS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY value DESC, number) AS rn FROM done)
SELECT study_id, number, trial_id, value, run_id, params_lr AS lr, params_batch_size AS batch_size,
       params_optimizer AS optimizer, params_weight_decay AS weight_decay, params_scheduler AS scheduler,
       params_gamma AS gamma, params_dropout_rate AS dropout_rate,
       CASE WHEN params_scheduler = 'StepLR' THEN params_step_size END AS step_size
FROM r WHERE rn = 1"""


def optimization_history(spark: SparkSession, root: str) -> DataFrame:
    """Completed values with the running best per study."""
    return studies.optimization_history(studies.completed(_trials(spark, root)))


OPTIMIZATION_HISTORY_SQL = f"""WITH {_UNIQUE_TRIALS_SQL}
SELECT study_id, number, value,
       max(value) OVER (PARTITION BY study_id ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS best_so_far
FROM done"""


def trial_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width bins of trial values per study."""
    return studies.trial_histogram(_trials(spark, root), bins=20)


TRIAL_HISTOGRAM_SQL = f"""WITH {_UNIQUE_TRIALS_SQL},
v AS (SELECT study_id, value FROM t WHERE value IS NOT NULL),
b0 AS (SELECT study_id, min(value) AS lo0, max(value) AS hi0 FROM v GROUP BY study_id),
b AS (SELECT study_id, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bw AS (SELECT *, (hi - lo) / 20.0 AS w FROM b),
g AS (SELECT v.study_id, value, lo, w,
             least(greatest(floor((value - lo) / w), 0), 19) AS g0 FROM v JOIN bw USING (study_id)),
f AS (SELECT study_id,
             least(greatest(CASE WHEN value < lo + g0 * w THEN g0 - 1
                                 WHEN value >= lo + (g0 + 1) * w AND g0 < 19 THEN g0 + 1
                                 ELSE g0 END, 0), 19) + 1 AS bin FROM g),
c AS (SELECT study_id, bin, count(*) AS cnt FROM f GROUP BY ALL),
grid AS (SELECT study_id, lo, w, unnest(range(1, 21)) AS bin FROM bw)
SELECT grid.study_id, grid.bin::INT AS bin, lo + (grid.bin - 1) * w AS lower, lo + grid.bin * w AS upper,
       coalesce(cnt, 0) AS count
FROM grid LEFT JOIN c ON grid.study_id = c.study_id AND grid.bin = c.bin"""


def param_importance(spark: SparkSession, root: str) -> DataFrame:
    """Parameters ranked by the share of value variance between their groups."""
    return studies.param_importance(studies.completed(_trials(spark, root)), bins=10)


def trial_state_report(spark: SparkSession, root: str) -> DataFrame:
    """Trials by state, failure share, NaN values and total trial time per study."""
    trials = read_table(spark, root, "search_trials").dropDuplicates(["trial_id"])
    return studies.trial_state_report(trials)


TRIAL_STATE_REPORT_SQL = """WITH t AS (SELECT DISTINCT ON (trial_id) * FROM search_trials ORDER BY trial_id)
SELECT study_id, count(*) AS total, count_if(state = 'COMPLETE') AS complete, count_if(state = 'FAIL') AS fail,
       count_if(state = 'PRUNED') AS pruned, count_if(state = 'RUNNING') AS running,
       count_if(state IS NULL OR state NOT IN ('COMPLETE', 'FAIL', 'PRUNED', 'RUNNING')) AS other,
       count_if(state = 'FAIL') / count(*) AS fail_share,
       count_if(state = 'COMPLETE' AND (value IS NULL OR isnan(value))) AS nan_values,
       sum(duration_s) AS trial_seconds
FROM t GROUP BY study_id"""


def lr_schedule(spark: SparkSession, root: str, epochs: int = 3) -> DataFrame:
    """Scheduled learning rate of each trial run per epoch."""
    trials = read_table(spark, root, "search_trials").dropDuplicates(["trial_id"])
    return studies.lr_schedule(trials, epochs=epochs)


_SCHEDULE_SQL = """CASE WHEN params_scheduler = 'ExponentialLR' THEN params_lr * pow(params_gamma, e)
     WHEN params_scheduler = 'CosineAnnealingLR' THEN params_lr * (1 + cos(pi() * e / 10)) / 2
     WHEN params_step_size IS NOT NULL AND params_step_size > 0
       THEN params_lr * pow(params_gamma, floor(e / params_step_size::DOUBLE)) END"""

LR_SCHEDULE_SQL = f"""WITH t AS (SELECT DISTINCT ON (trial_id) * FROM search_trials ORDER BY trial_id),
x AS (SELECT *, unnest(range(0, 3)) AS e FROM t)
SELECT trial_id, e::INT AS epoch, run_id, params_scheduler AS scheduler, {_SCHEDULE_SQL} AS lr FROM x"""


def resolve_run_params(spark: SparkSession, root: str) -> DataFrame:
    """Each run's stored parameters, with the dropout fallback for bad files."""
    return parse_run_params(read_table(spark, root, "run_configs")).drop("study_id")


def refit_matches_best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Whether each refit run's stored parameters equal its study's best trial."""
    configs = read_table(spark, root, "run_configs")
    trials = _trials(spark, root)
    refits = parse_run_params(configs).join(trials.select("run_id").distinct(), "run_id", "left_anti")
    best = studies.best_trial(studies.completed(trials)).select(
        "study_id",
        F.col("number").alias("best_trial_number"),
        *[F.col(p).alias(f"best_{p}") for p in studies.PARAM_NAMES],
    )
    joined = refits.join(best, "study_id", "left")
    names = sorted(studies.PARAM_NAMES)
    differs = [F.when(~_same(p), F.lit(p)) for p in names]
    mismatched = F.filter(F.array(*differs), lambda x: x.isNotNull())
    return joined.select(
        "run_id",
        "study_id",
        "best_trial_number",
        (F.col("best_trial_number").isNotNull() & (F.size(mismatched) == 0)).alias("matches"),
        mismatched.alias("mismatched"),
    )


def _same(param: str):
    mine, best = F.col(param), F.col(f"best_{param}")
    if param in ("batch_size", "step_size"):
        return mine.cast("long").eqNullSafe(best.cast("long"))
    if param in ("optimizer", "scheduler"):
        return mine.eqNullSafe(best)
    return mine.cast("double").eqNullSafe(best.cast("double"))


def study_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-study summary of the search and its refit, written as JSON and text.

    ``final_accuracy`` is the best validation accuracy among the study's refit
    runs (run_configs runs that are no trial's run). The report files go to
    ``out_dir`` (a fresh folder under the shared checkpoint dir by default).
    """
    trials = _trials(spark, root)
    done = studies.completed(trials)
    counts = trials.groupBy("study_id").agg(
        F.count("*").alias("total_trials"),
        F.count_if((F.col("state") == "COMPLETE") & F.col("value").isNotNull()).alias("completed_trials"),
    )
    best = studies.best_trial(done)
    params = F.map_filter(
        F.create_map(
            *[x for p in studies.PARAM_NAMES for x in (F.lit(p), F.col(p).cast("string"))]
        ),
        lambda k, v: v.isNotNull(),
    )
    best = best.select(
        "study_id",
        F.col("number").alias("best_trial_number"),
        F.col("value").alias("best_value"),
        params.alias("best_params"),
    )
    stats = studies.trial_statistics(done).drop("completed")
    configs = read_table(spark, root, "run_configs").select("run_id", "study_id").distinct()
    refits = configs.join(trials.select("run_id").distinct(), "run_id", "left_anti")
    run_best = history.best_epoch(read_table(spark, root, "epoch_metrics"))
    final = refits.join(run_best, "run_id").groupBy("study_id").agg(F.max("best_accuracy").alias("final_accuracy"))
    summary = (
        counts.join(best, "study_id")
        .join(final, "study_id", "left")
        .join(stats, "study_id", "left")
        .withColumn(
            "improvement",
            F.when(F.col("final_accuracy").isNull(), F.lit(None).cast("double"))
            .when(F.col("best_value") == 0, F.lit(0.0))
            .otherwise(F.col("final_accuracy") - F.col("best_value")),
        )
        .select(
            "study_id",
            "total_trials",
            "completed_trials",
            "best_trial_number",
            "best_value",
            "best_params",
            "final_accuracy",
            "improvement",
            "mean",
            "std",
            "min",
            "max",
        )
    )
    out = claim_dir(spark, out_dir or job_dir(spark, "study_summary"))
    write_study_report(summary, out)
    return summary


def write_study_report(summary: DataFrame, out_dir: str) -> None:
    """Write one nested JSON record and one text block per study.

    JSON groups the fields into study, best trial and statistics sections; the
    text report prints every number with four decimals.
    """
    nested = summary.select(
        F.struct("study_id", "total_trials", "completed_trials").alias("study"),
        F.struct(
            F.col("best_trial_number").alias("number"),
            F.col("best_value").alias("value"),
            F.col("best_params").alias("params"),
            "final_accuracy",
            "improvement",
        ).alias("best_trial"),
        F.struct("mean", "std", "min", "max").alias("statistics"),
    )
    nested.write.mode("overwrite").json(os.path.join(out_dir, "summary_json"))

    def four(c: str):
        return F.coalesce(F.format_string("%.4f", F.col(c)), F.lit("n/a"))

    text = summary.select(
        F.concat_ws(
            "\n",
            F.concat(F.lit("study "), F.col("study_id").cast("string")),
            F.concat(F.lit("  trials: "), F.col("total_trials").cast("string"),
                     F.lit(" total, "), F.col("completed_trials").cast("string"), F.lit(" completed")),
            F.concat(F.lit("  best trial: "), F.col("best_trial_number").cast("string"),
                     F.lit(" value "), four("best_value")),
            F.concat(F.lit("  final accuracy: "), four("final_accuracy"),
                     F.lit(" improvement "), four("improvement")),
            F.concat(F.lit("  mean "), four("mean"), F.lit(" std "), four("std"),
                     F.lit(" min "), four("min"), F.lit(" max "), four("max")),
        ).alias("value")
    )
    text.write.mode("overwrite").text(os.path.join(out_dir, "summary_txt"))


def latest_epoch_metrics(spark: SparkSession, root: str, target: str | None = None, batch: str = "all") -> DataFrame:
    """Current row per (run, epoch, phase) of a standing history table, after this log has been added as ``batch``."""
    current = history.latest_epoch_metrics(read_table(spark, root, "epoch_metrics"))
    path = target or job_dir(spark, "epoch_history", key=root)
    write_batch(current, path, batch)
    rest = [c for c in current.columns if c not in (*history.KEY, "logged_at", "versions")]
    newest = F.max(F.struct("logged_at", "versions", *rest)).alias("newest")
    return read_batches(spark, path).groupBy(*history.KEY).agg(newest).select(*history.KEY, "newest.*").select(*current.columns)


LATEST_EPOCH_METRICS_SQL = """SELECT run_id, epoch, phase,
  arg_max(loss, logged_at) AS loss, arg_max(accuracy, logged_at) AS accuracy,
  arg_max(precision, logged_at) AS precision, arg_max(recall, logged_at) AS recall,
  arg_max(f1, logged_at) AS f1, arg_max(lr, logged_at) AS lr, arg_max(elapsed_s, logged_at) AS elapsed_s,
  max(logged_at) AS logged_at, count(*) AS versions
FROM epoch_metrics GROUP BY ALL"""

_LATEST_SQL = """latest AS (SELECT run_id, epoch, phase, arg_max(loss, logged_at) AS loss,
  arg_max(accuracy, logged_at) AS accuracy, arg_max(precision, logged_at) AS precision,
  arg_max(recall, logged_at) AS recall, arg_max(f1, logged_at) AS f1, arg_max(lr, logged_at) AS lr
  FROM epoch_metrics GROUP BY ALL)"""


def learning_curves(spark: SparkSession, root: str) -> DataFrame:
    """Both phases' metrics per run and 1-based epoch."""
    return history.learning_curves(read_table(spark, root, "epoch_metrics"))


LEARNING_CURVES_SQL = f"""WITH {_LATEST_SQL}
SELECT run_id, (epoch + 1)::INT AS epoch,
  max(loss) FILTER (phase = 'train') AS train_loss, max(accuracy) FILTER (phase = 'train') AS train_accuracy,
  max(precision) FILTER (phase = 'train') AS train_precision, max(recall) FILTER (phase = 'train') AS train_recall,
  max(f1) FILTER (phase = 'train') AS train_f1,
  max(loss) FILTER (phase = 'val') AS val_loss, max(accuracy) FILTER (phase = 'val') AS val_accuracy,
  max(precision) FILTER (phase = 'val') AS val_precision, max(recall) FILTER (phase = 'val') AS val_recall,
  max(f1) FILTER (phase = 'val') AS val_f1
FROM latest GROUP BY run_id, epoch"""


def checkpoint_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Epochs at which each run would save a checkpoint."""
    return history.checkpoint_epochs(read_table(spark, root, "epoch_metrics"))


CHECKPOINT_EPOCHS_SQL = f"""WITH {_LATEST_SQL}
SELECT run_id, epoch, accuracy,
  max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS best_so_far,
  accuracy > coalesce(max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS checkpoint
FROM latest WHERE phase = 'val'"""


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Earliest epoch with the best validation accuracy per run."""
    return history.best_epoch(read_table(spark, root, "epoch_metrics"))


BEST_EPOCH_SQL = f"""WITH {_LATEST_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, epoch) AS rn,
             count(*) OVER (PARTITION BY run_id) AS epochs FROM latest WHERE phase = 'val')
SELECT run_id, epoch::INT AS best_epoch, accuracy AS best_accuracy, epochs FROM r WHERE rn = 1"""


def lr_log_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged learning rates of trial runs that disagree with the schedule."""
    trials = read_table(spark, root, "search_trials").dropDuplicates(["trial_id"])
    return history.lr_log_audit(read_table(spark, root, "epoch_metrics"), trials)


LR_LOG_AUDIT_SQL = f"""WITH {_LATEST_SQL},
t AS (SELECT DISTINCT ON (trial_id) * FROM search_trials ORDER BY trial_id),
j AS (SELECT latest.run_id, epoch, phase, latest.lr AS logged, epoch::DOUBLE AS e, t.*
      FROM latest JOIN t ON latest.run_id = t.run_id),
x AS (SELECT run_id, epoch, phase, logged, {_SCHEDULE_SQL} AS expected FROM j)
SELECT * FROM x WHERE expected IS NULL OR abs(logged - expected) > 1e-9 * abs(expected)"""


def refit_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Per refit run (a stored run that is no trial's run): parameters status, epochs, best epoch and rates.

    The history is first reduced to the latest row per (run, epoch, phase).
    ``first_lr`` and ``last_lr`` are the logged rates of the first and last
    validation epochs; ``final_val_loss`` is the last validation epoch's loss.
    """
    configs = read_table(spark, root, "run_configs")
    trials = read_table(spark, root, "search_trials").select("run_id").distinct()
    params = parse_run_params(configs).join(trials, "run_id", "left_anti").select("run_id", "study_id", "status")
    current = history.latest_epoch_metrics(read_table(spark, root, "epoch_metrics"))
    val = current.filter(F.col("phase") == "val")
    per_run = val.groupBy("run_id").agg(
        F.count("*").alias("epochs"),
        F.max_by(F.col("epoch"), F.struct(F.col("accuracy"), -F.col("epoch"))).cast("int").alias("best_epoch"),
        F.max("accuracy").alias("best_accuracy"),
        F.max_by("loss", "epoch").alias("final_val_loss"),
        F.min_by("lr", "epoch").alias("first_lr"),
        F.max_by("lr", "epoch").alias("last_lr"),
    )
    return params.join(per_run, "run_id", "left").select(
        "run_id",
        "study_id",
        F.col("status").alias("params_status"),
        F.coalesce("epochs", F.lit(0)).cast("long").alias("epochs"),
        "best_epoch",
        "best_accuracy",
        "final_val_loss",
        "first_lr",
        "last_lr",
    )


REFIT_HISTORY_REPORT_SQL = f"""WITH {_LATEST_SQL},
cfg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, path DESC) AS rn
                       FROM run_configs) WHERE rn = 1),
refit AS (SELECT run_id, study_id,
                 CASE WHEN body IS NULL OR trim(body) = '' THEN 'missing'
                      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
                      ELSE 'ok' END AS params_status
          FROM cfg WHERE run_id NOT IN (SELECT run_id FROM search_trials)),
val AS (SELECT * FROM latest WHERE phase = 'val'),
r AS (SELECT run_id, count(*) AS epochs, arg_max(epoch, (accuracy, -epoch))::INT AS best_epoch,
             max(accuracy) AS best_accuracy, arg_max(loss, epoch) AS final_val_loss,
             arg_min(lr, epoch) AS first_lr, arg_max(lr, epoch) AS last_lr
      FROM val GROUP BY run_id)
SELECT refit.run_id, study_id, params_status, coalesce(epochs, 0) AS epochs, best_epoch, best_accuracy,
       final_val_loss, first_lr, last_lr
FROM refit LEFT JOIN r USING (run_id)"""


_RUN_PARAMS_SQL = """cfg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY written_at DESC, path DESC) AS rn
                 FROM run_configs) WHERE rn = 1),
st AS (SELECT *, CASE WHEN body IS NULL OR trim(body) = '' THEN 'missing'
                      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
                      ELSE 'ok' END AS status FROM cfg),
num AS (SELECT run_id, study_id, status, body,
               TRY_CAST(json_extract_string(body, '$.lr') AS DOUBLE) AS lr,
               TRY_CAST(json_extract_string(body, '$.batch_size') AS DOUBLE) AS batch_size_d,
               json_extract_string(body, '$.optimizer') AS optimizer,
               TRY_CAST(json_extract_string(body, '$.weight_decay') AS DOUBLE) AS weight_decay,
               json_extract_string(body, '$.scheduler') AS scheduler,
               TRY_CAST(json_extract_string(body, '$.gamma') AS DOUBLE) AS gamma,
               TRY_CAST(json_extract_string(body, '$.dropout_rate') AS DOUBLE) AS dropout_rate,
               TRY_CAST(json_extract_string(body, '$.step_size') AS DOUBLE) AS step_size_d
        FROM st WHERE status = 'ok'),
params AS (
  SELECT st.run_id, st.study_id, st.status, num.lr,
         CASE WHEN batch_size_d = floor(batch_size_d) THEN batch_size_d::BIGINT::INT END AS batch_size,
         num.optimizer, num.weight_decay, num.scheduler, num.gamma,
         CASE WHEN st.status = 'ok' THEN num.dropout_rate ELSE 0.4329770563201687 END AS dropout_rate,
         CASE WHEN step_size_d = floor(step_size_d) THEN step_size_d::BIGINT::INT END AS step_size
  FROM st LEFT JOIN num USING (run_id))"""

RESOLVE_RUN_PARAMS_SQL = f"""WITH {_RUN_PARAMS_SQL}
SELECT run_id, status, lr, batch_size, optimizer, weight_decay, scheduler, gamma, dropout_rate, step_size FROM params"""

REFIT_MATCHES_BEST_TRIAL_SQL = f"""WITH {_RUN_PARAMS_SQL}, {_UNIQUE_TRIALS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY value DESC, number) AS rn FROM done),
best AS (SELECT study_id, number, params_lr, params_batch_size, params_optimizer, params_weight_decay,
                params_scheduler, params_gamma, params_dropout_rate,
                CASE WHEN params_scheduler = 'StepLR' THEN params_step_size END AS params_step_size
         FROM r WHERE rn = 1),
refit AS (SELECT * FROM params WHERE run_id NOT IN (SELECT run_id FROM search_trials)),
cmp AS (SELECT refit.run_id, refit.study_id, best.number AS best_trial_number,
               list_filter([
                 CASE WHEN batch_size::BIGINT IS DISTINCT FROM params_batch_size::BIGINT THEN 'batch_size' END,
                 CASE WHEN dropout_rate IS DISTINCT FROM params_dropout_rate THEN 'dropout_rate' END,
                 CASE WHEN gamma IS DISTINCT FROM params_gamma THEN 'gamma' END,
                 CASE WHEN lr IS DISTINCT FROM params_lr THEN 'lr' END,
                 CASE WHEN optimizer IS DISTINCT FROM params_optimizer THEN 'optimizer' END,
                 CASE WHEN scheduler IS DISTINCT FROM params_scheduler THEN 'scheduler' END,
                 CASE WHEN step_size::BIGINT IS DISTINCT FROM params_step_size::BIGINT THEN 'step_size' END,
                 CASE WHEN weight_decay IS DISTINCT FROM params_weight_decay THEN 'weight_decay' END
               ], lambda x: x IS NOT NULL) AS mismatched
        FROM refit LEFT JOIN best ON refit.study_id = best.study_id)
SELECT run_id, study_id, best_trial_number, best_trial_number IS NOT NULL AND len(mismatched) = 0 AS matches,
       mismatched FROM cmp"""


def _bin_sql(p: str) -> str:
    """Group of numeric parameter ``p`` among a study's completed trials (10 equal bins, edges checked)."""
    v, lo, hi = f"params_{p}::DOUBLE", f"lo_{p}", f"hi_{p}"
    w = f"(({hi} - {lo}) / 10.0)"
    g0 = f"least(greatest(floor(({v} - {lo}) / {w}), 0), 9)"
    fixed = (f"CASE WHEN {v} < {lo} + {g0} * {w} THEN {g0} - 1 "
             f"WHEN {v} >= {lo} + ({g0} + 1) * {w} AND {g0} < 9 THEN {g0} + 1 ELSE {g0} END")
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {hi} = {lo} THEN '1' "
            f"ELSE CAST(CAST(least(greatest({fixed}, 0), 9) + 1 AS INTEGER) AS VARCHAR) END")


_NUMERIC = ("batch_size", "dropout_rate", "gamma", "lr", "step_size", "weight_decay")

PARAM_IMPORTANCE_SQL = f"""WITH {_UNIQUE_TRIALS_SQL},
b AS (SELECT study_id, avg(value) AS mean,
             {", ".join(f"min(params_{p}::DOUBLE) AS lo_{p}, max(params_{p}::DOUBLE) AS hi_{p}" for p in _NUMERIC)}
      FROM done GROUP BY study_id),
j AS (SELECT done.*, b.* EXCLUDE (study_id) FROM done JOIN b USING (study_id)),
long AS (
  {" UNION ALL ".join(
      [f"SELECT study_id, value, mean, '{p}' AS param, params_{p}::VARCHAR AS grp FROM j" for p in ("optimizer", "scheduler")]
      + [f"SELECT study_id, value, mean, '{p}' AS param, {_bin_sql(p)} AS grp FROM j" for p in _NUMERIC])}),
g AS (SELECT study_id, param, grp, count(*) AS ng, avg(value) AS mg, any_value(mean) AS mean,
             sum((value - mean) * (value - mean)) AS ssg FROM long GROUP BY study_id, param, grp),
raw AS (SELECT study_id, param,
               CASE WHEN sum(ssg) > 0 THEN sum(ng * (mg - mean) * (mg - mean)) / sum(ssg) ELSE 0 END AS raw
        FROM g GROUP BY study_id, param),
n AS (SELECT *, sum(raw) OVER (PARTITION BY study_id) AS total FROM raw),
s AS (SELECT study_id, param, CASE WHEN total > 0 THEN raw / total ELSE 0 END AS importance FROM n)
SELECT study_id, param, importance,
       row_number() OVER (PARTITION BY study_id ORDER BY round(importance, 12) DESC, param)::INT AS rank FROM s"""


def next_search_trials(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """The next ``n`` trials of every study, drawn from the full search space and numbered on from its last one.

    Each draw is a hash of the seed, study, trial number and parameter, so a
    rerun gives the same trials on any number of machines.
    """
    last = read_table(spark, root, "search_trials").groupBy("study_id").agg(F.max("number").alias("last"))
    new = last.select("study_id", F.explode(F.sequence(F.col("last") + 1, F.col("last") + n)).alias("number"))

    def uniform(name: str):
        return F.pmod(F.xxhash64(F.lit(seed), "study_id", "number", F.lit(name)), F.lit(1 << 53)) / F.lit(float(1 << 53))

    def between(name: str, low: float, high: float):
        return F.lit(low) + uniform(name) * F.lit(high - low)

    def log_between(name: str, low: float, high: float):
        return F.exp(between(name, math.log(low), math.log(high)))

    def choice(name: str, options: tuple):
        return F.get(F.array(*map(F.lit, options)), F.floor(uniform(name) * len(options)).cast("int"))

    low, high = training.STEP_SIZE_RANGE
    stepped = F.col("scheduler") == "StepLR"
    drawn = new.withColumn("scheduler", choice("scheduler", training.SCHEDULERS))
    return drawn.select(
        "study_id",
        "number",
        log_between("lr", *training.LR_RANGE).alias("lr"),
        choice("batch_size", training.BATCH_SIZES).cast("long").alias("batch_size"),
        choice("optimizer", training.OPTIMIZERS).alias("optimizer"),
        log_between("weight_decay", *training.WEIGHT_DECAY_RANGE).alias("weight_decay"),
        "scheduler",
        F.when(stepped, choice("step_size", tuple(range(low, high + 1))).cast("long")).alias("step_size"),
        F.when(stepped, between("gamma", *training.STEP_GAMMA_RANGE))
        .otherwise(between("gamma", *training.OTHER_GAMMA_RANGE))
        .alias("gamma"),
        between("dropout_rate", *training.DROPOUT_RANGE).alias("dropout_rate"),
    )
