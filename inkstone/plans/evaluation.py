"""Jobs over the per-sample prediction log of training runs.

Every job first drops re-logged batches (rows equal on run, epoch, phase,
batch and file are copies). The ``*_SQL`` constants are DuckDB statements of
the same results over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import evaluation
from inkstone.sources.json_io import class_dictionary
from inkstone.sources.json_io import parse_label_maps as parse_maps
from inkstone.sources.tables import read_table

_LOG_SQL = """log AS (SELECT DISTINCT ON (run_id, epoch, phase, batch_id, file_id) * FROM batch_predictions)"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.unique_predictions(read_table(spark, root, "batch_predictions"))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return class_dictionary(read_table(spark, root, "label_maps"), map_id=1)


def epoch_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-sample loss per run, epoch and phase."""
    return evaluation.epoch_loss(_log(spark, root))


EPOCH_LOSS_SQL = f"""WITH {_LOG_SQL}
SELECT run_id, epoch, phase, avg(loss) AS loss, count(*) AS rows FROM log GROUP BY ALL"""


def epoch_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct predictions per run, epoch and phase."""
    return evaluation.epoch_accuracy(_log(spark, root))


EPOCH_ACCURACY_SQL = f"""WITH {_LOG_SQL}
SELECT run_id, epoch, phase, count_if(pred_idx = true_idx) AS correct, count(*) AS rows,
       count_if(pred_idx = true_idx) / count(*) AS accuracy FROM log GROUP BY ALL"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """(true, predicted) pair counts per run, epoch and phase."""
    return evaluation.confusion_matrix(_log(spark, root))


CONFUSION_MATRIX_SQL = f"""WITH {_LOG_SQL}
SELECT run_id, epoch, phase, true_idx, pred_idx, count(*) AS count FROM log GROUP BY ALL"""

_PER_CLASS_SQL = """cls AS (SELECT run_id, epoch, phase, true_idx AS class_idx FROM log
             UNION SELECT run_id, epoch, phase, pred_idx FROM log),
pc AS (SELECT c.run_id, c.epoch, c.phase, c.class_idx,
         (SELECT count(*) FROM log l WHERE l.run_id = c.run_id AND l.epoch = c.epoch AND l.phase = c.phase
            AND l.true_idx = c.class_idx) AS actual,
         (SELECT count(*) FROM log l WHERE l.run_id = c.run_id AND l.epoch = c.epoch AND l.phase = c.phase
            AND l.pred_idx = c.class_idx) AS predicted,
         (SELECT count(*) FROM log l WHERE l.run_id = c.run_id AND l.epoch = c.epoch AND l.phase = c.phase
            AND l.pred_idx = c.class_idx AND l.true_idx = c.class_idx) AS tp
       FROM cls c),
pcm AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
               CASE WHEN actual = 0 THEN 0.0 ELSE tp / actual END AS recall,
               CASE WHEN actual + predicted = 0 THEN 0.0 ELSE 2 * tp / (actual + predicted) END AS f1 FROM pc)"""


def per_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-class support, true positives, precision, recall and F1."""
    return evaluation.per_class_metrics(_log(spark, root))


PER_CLASS_METRICS_SQL = f"""WITH {_LOG_SQL}, {_PER_CLASS_SQL}
SELECT run_id, epoch, phase, class_idx, actual, predicted, tp, precision, recall, f1 FROM pcm"""


def macro_prf(spark: SparkSession, root: str) -> DataFrame:
    """Macro precision, recall and F1 per run, epoch and phase."""
    return evaluation.macro_prf(_log(spark, root))


MACRO_PRF_SQL = f"""WITH {_LOG_SQL}, {_PER_CLASS_SQL}
SELECT run_id, epoch, phase, count(*) AS classes, avg(precision) AS precision, avg(recall) AS recall,
       avg(f1) AS f1 FROM pcm GROUP BY ALL"""

def top_confusions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent wrong pairs of each run's last validation epoch."""
    return evaluation.top_confusions(_log(spark, root), _labels(spark, root), k=k)


def running_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative accuracy after each batch within a run's epoch and phase."""
    return evaluation.running_accuracy(_log(spark, root))


RUNNING_ACCURACY_SQL = f"""WITH {_LOG_SQL},
b AS (SELECT run_id, epoch, phase, batch_id, count(*) AS batch_rows, count_if(pred_idx = true_idx) AS bc
      FROM log GROUP BY ALL)
SELECT run_id, epoch, phase, batch_id, batch_rows,
  sum(batch_rows) OVER w AS seen, sum(bc) OVER w AS correct_so_far,
  sum(bc) OVER w / sum(batch_rows) OVER w AS running_accuracy
FROM b WINDOW w AS (PARTITION BY run_id, epoch, phase ORDER BY batch_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy against mean confidence in ten confidence bins."""
    return evaluation.calibration_bins(_log(spark, root), bins=10)


CALIBRATION_BINS_SQL = f"""WITH {_LOG_SQL},
g AS (SELECT *, least(greatest(floor(confidence * 10), 0), 9) AS g0 FROM log WHERE confidence IS NOT NULL),
f AS (SELECT *, least(greatest(CASE WHEN confidence < g0 / 10.0 THEN g0 - 1
                                   WHEN confidence >= (g0 + 1) / 10.0 AND g0 < 9 THEN g0 + 1
                                   ELSE g0 END, 0), 9) + 1 AS bin FROM g)
SELECT run_id, epoch, phase, bin::INT AS bin, count(*) AS rows, avg(confidence) AS mean_confidence,
       avg(CASE WHEN pred_idx = true_idx THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN pred_idx = true_idx THEN 1.0 ELSE 0.0 END) - avg(confidence) AS gap
FROM f GROUP BY ALL"""


def first_val_run(log: DataFrame) -> int | None:
    """Smallest run id with validation rows (the default run of run-level reports)."""
    row = log.filter(F.col("phase") == "val").agg(F.min("run_id")).first()
    return None if row is None else row[0]


def spot_check(spark: SparkSession, root: str, run_id: int | None = None, epoch: int | None = None,
               n: int = 10) -> DataFrame:
    """The first n validation predictions of a run's epoch with names and accuracy.

    Without ``run_id`` the smallest run with validation rows is reported.
    """
    log = _log(spark, root)
    if run_id is None:
        run_id = first_val_run(log)
    return evaluation.spot_check(log, _labels(spark, root), run_id=run_id, epoch=epoch, n=n)


def decode_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Prediction log with class names; fails on an index absent from the map."""
    log = read_table(spark, root, "batch_predictions")
    return evaluation.decode_predictions(log, _labels(spark, root))


def parse_label_maps(spark: SparkSession, root: str) -> DataFrame:
    """Stored class dictionaries as (label, index) rows, bad bodies flagged."""
    return parse_maps(read_table(spark, root, "label_maps"))


def label_map_diff(spark: SparkSession, root: str, base_map: int = 1) -> DataFrame:
    """How every stored class dictionary differs from map ``base_map``.

    One row per (map_id, label) that is added, removed or re-indexed relative to
    the base map, plus one 'malformed' row per map that does not parse. A
    serving head indexed by one map must not be read with another. ``samples`` counts the logged
    predictions whose true class the change affects.
    """
    parsed = parse_maps(read_table(spark, root, "label_maps"))
    ok = parsed.filter(F.col("status") == "ok")
    base = ok.filter(F.col("map_id") == F.lit(base_map)).select("label", F.col("class_idx").alias("base_idx"))
    others = ok.filter(F.col("map_id") != F.lit(base_map)).select("map_id", "label", "class_idx")
    changed = others.join(F.broadcast(base), "label", "left").select(
        "map_id",
        "label",
        "base_idx",
        "class_idx",
        F.when(F.col("base_idx").isNull(), F.lit("added"))
        .when(F.col("class_idx") != F.col("base_idx"), F.lit("reindexed"))
        .alias("change"),
    ).filter(F.col("change").isNotNull())
    # Removed labels: for each base label, the parsed maps that lack it.
    all_maps = others.agg(F.collect_set("map_id").alias("all_maps")).withColumn("_one", F.lit(1))
    holders = others.groupBy("label").agg(F.collect_set("map_id").alias("holders"))
    removed = (
        base.join(holders, "label", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(all_maps), "_one")
        .select(
            F.explode(F.array_except("all_maps", F.coalesce("holders", F.array().cast("array<int>")))).alias("map_id"),
            "label",
            "base_idx",
            F.lit(None).cast("int").alias("class_idx"),
            F.lit("removed").alias("change"),
        )
    )
    bad = parsed.filter(F.col("status") == "malformed").select(
        "map_id",
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("int").alias("base_idx"),
        F.lit(None).cast("int").alias("class_idx"),
        F.lit("malformed").alias("change"),
    )
    changes = changed.unionByName(removed).unionByName(bad)
    counts = logged_classes(spark, root).withColumnRenamed("true_idx", "base_idx")
    return changes.join(counts, "base_idx", "left").select(*changes.columns, F.coalesce("samples", F.lit(0).cast("long")).alias("samples"))


def logged_classes(spark: SparkSession, root: str) -> DataFrame:
    """``samples`` in the prediction log by ``true_idx``; batches logged twice count once."""
    log = evaluation.unique_predictions(read_table(spark, root, "batch_predictions"))
    return log.groupBy("true_idx").agg(F.count("*").alias("samples"))


_LOGGED_SQL = f"""{_LOG_SQL},
logged AS (SELECT true_idx, count(*) AS samples FROM log GROUP BY 1)"""

LABEL_MAP_DIFF_SQL = f"""WITH {_LOGGED_SQL}, ok AS (
  SELECT map_id, unnest(map_keys(m)) AS label, unnest(map_values(m)) AS class_idx FROM (
    SELECT map_id, from_json(body, '"MAP(VARCHAR, INTEGER)"') AS m FROM (
      SELECT * FROM label_maps WHERE json_valid(body) AND json_type(body) = 'OBJECT'))),
base AS (SELECT label, class_idx AS base_idx FROM ok WHERE map_id = 1),
others AS (SELECT * FROM ok WHERE map_id <> 1),
expected AS (SELECT DISTINCT o.map_id, b.label, b.base_idx FROM others o CROSS JOIN base b),
joined AS (SELECT coalesce(e.map_id, o.map_id) AS map_id, coalesce(e.label, o.label) AS label, e.base_idx, o.class_idx
         FROM expected e FULL OUTER JOIN others o ON e.map_id = o.map_id AND e.label = o.label),
d AS (SELECT *, CASE WHEN base_idx IS NULL THEN 'added' WHEN class_idx IS NULL THEN 'removed'
                     WHEN class_idx <> base_idx THEN 'reindexed' END AS change FROM joined)
SELECT map_id, label, base_idx, class_idx, change, coalesce(samples, 0) AS samples
FROM d LEFT JOIN logged ON base_idx = true_idx WHERE change IS NOT NULL
UNION ALL
SELECT map_id, NULL, NULL, NULL, 'malformed', 0 FROM label_maps WHERE NOT json_valid(body) OR json_type(body) <> 'OBJECT'"""


def head_coverage(spark: SparkSession, root: str, map_id: int = 1) -> DataFrame:
    """Per serving model: dictionary classes with and without a head row, and head rows without a class.

    A model that lacks classes can never predict them; one with extra rows
    predicts indices the dictionary cannot name. ``missed_samples`` counts the logged predictions
    whose true class the model lacks.
    """
    names = class_dictionary(read_table(spark, root, "label_maps"), map_id=map_id).select("class_idx").distinct()
    heads = read_table(spark, root, "head_weights").select("model_id", "class_idx").distinct()
    known = F.broadcast(names.withColumn("in_map", F.lit(True)))
    counts = heads.join(known, "class_idx", "left").groupBy("model_id").agg(
        F.count_if(F.col("in_map").isNotNull()).alias("covered"),
        F.count_if(F.col("in_map").isNull()).alias("extra"),
    )
    all_models = heads.agg(F.collect_set("model_id").alias("all_models")).withColumn("_one", F.lit(1))
    holders = heads.groupBy("class_idx").agg(F.collect_set("model_id").alias("holders"))
    missing = (
        names.join(holders, "class_idx", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(all_models), "_one")
        .select(
            "class_idx",
            F.explode(F.array_except("all_models", F.coalesce("holders", F.array().cast("array<bigint>")))).alias(
                "model_id"
            ),
        )
        .join(logged_classes(spark, root).withColumnRenamed("true_idx", "class_idx"), "class_idx", "left")
        .groupBy("model_id")
        .agg(F.count("*").alias("missing"), F.sort_array(F.collect_list("class_idx")).alias("missing_classes"), F.sum("samples").alias("missed"))
    )
    return counts.join(missing, "model_id", "left").select(
        "model_id",
        "covered",
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        "extra",
        F.coalesce("missing_classes", F.array().cast("array<int>")).alias("missing_classes"),
        F.coalesce("missed", F.lit(0)).cast("long").alias("missed_samples"),
    )


HEAD_COVERAGE_SQL = f"""WITH {_LOGGED_SQL}, names AS (
  SELECT unnest(map_values(from_json(body, '"MAP(VARCHAR, INTEGER)"'))) AS class_idx FROM (
    SELECT * FROM label_maps WHERE map_id = 1 AND json_valid(body))),
heads AS (SELECT DISTINCT model_id, class_idx FROM head_weights),
models AS (SELECT DISTINCT model_id FROM heads),
expected AS (SELECT model_id, class_idx FROM models CROSS JOIN names)
SELECT coalesce(e.model_id, h.model_id) AS model_id,
       count_if(e.class_idx IS NOT NULL AND h.class_idx IS NOT NULL) AS covered,
       count_if(e.class_idx IS NOT NULL AND h.class_idx IS NULL) AS missing,
       count_if(e.class_idx IS NULL) AS extra,
       coalesce(list_sort(list(e.class_idx) FILTER (WHERE h.class_idx IS NULL AND e.class_idx IS NOT NULL)), []) AS missing_classes,
       coalesce(sum(samples) FILTER (WHERE h.class_idx IS NULL), 0)::BIGINT AS missed_samples
FROM expected e FULL OUTER JOIN heads h ON e.model_id = h.model_id AND e.class_idx = h.class_idx
LEFT JOIN logged ON e.class_idx = true_idx
GROUP BY 1"""


_MAP1_SQL = """lm AS (
  SELECT unnest(map_keys(m)) AS label, unnest(map_values(m)) AS class_idx FROM (
    SELECT from_json(body, '"MAP(VARCHAR, INTEGER)"') AS m FROM (
      SELECT * FROM label_maps WHERE map_id = 1 AND json_valid(body))))"""

TOP_CONFUSIONS_SQL = f"""WITH {_LOG_SQL}, {_MAP1_SQL},
last AS (SELECT run_id, max(epoch) AS epoch FROM log WHERE phase = 'val' GROUP BY run_id),
wrong AS (SELECT l.run_id, l.epoch, true_idx, pred_idx, count(*) AS count FROM log l JOIN last USING (run_id, epoch)
          WHERE phase = 'val' AND true_idx <> pred_idx GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY count DESC, true_idx, pred_idx) AS rank FROM wrong)
SELECT run_id, epoch, rank::INT AS rank, true_idx, pred_idx, t.label AS true_label, p.label AS pred_label, count
FROM r LEFT JOIN lm t ON t.class_idx = r.true_idx LEFT JOIN lm p ON p.class_idx = r.pred_idx WHERE rank <= 10"""

SPOT_CHECK_SQL = f"""WITH {_LOG_SQL}, {_MAP1_SQL},
run AS (SELECT min(run_id) AS run_id FROM log WHERE phase = 'val'),
v AS (SELECT log.* FROM log JOIN run USING (run_id) WHERE phase = 'val'),
e AS (SELECT max(epoch) AS epoch FROM v),
f AS (SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY file_id ORDER BY batch_id) AS rn
                     FROM v JOIN e USING (epoch)) WHERE rn = 1),
k AS (SELECT *, row_number() OVER (ORDER BY batch_id, file_id) AS position FROM f QUALIFY position <= 10)
SELECT position::INT AS position, file_id, t.label AS true_label, p.label AS pred_label, confidence,
       true_idx = pred_idx AS correct, avg(CASE WHEN true_idx = pred_idx THEN 1.0 ELSE 0.0 END) OVER () AS accuracy
FROM k LEFT JOIN lm t ON t.class_idx = k.true_idx LEFT JOIN lm p ON p.class_idx = k.pred_idx"""

DECODE_PREDICTIONS_SQL = f"""WITH {_MAP1_SQL}
SELECT run_id, epoch, phase, batch_id, file_id, t.label AS true_label, p.label AS pred_label,
       true_idx = pred_idx AS correct
FROM batch_predictions b JOIN lm t ON t.class_idx = b.true_idx JOIN lm p ON p.class_idx = b.pred_idx"""

PARSE_LABEL_MAPS_SQL = """WITH ok AS (
  SELECT map_id, unnest(map_keys(m)) AS label, unnest(map_values(m)) AS class_idx, 'ok' AS status FROM (
    SELECT map_id, from_json(body, '"MAP(VARCHAR, INTEGER)"') AS m FROM (
      SELECT * FROM label_maps WHERE json_valid(body) AND json_type(body) = 'OBJECT')))
SELECT * FROM ok
UNION ALL
SELECT map_id, NULL, NULL, 'malformed' FROM label_maps WHERE NOT json_valid(body) OR json_type(body) <> 'OBJECT'"""
