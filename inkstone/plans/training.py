"""Training jobs: fit a softmax head on frozen glyph embeddings, search and refit.

Inputs are the current embeddings of accepted files on the stratified 80/20
split, labelled by the class dictionary of map 1 in ``label_maps``. A run
writes, under its folder: per-epoch ``history/`` and per-sample ``predictions/``
(partitioned by epoch and phase, in the layout of a batch prediction log), the optimiser ``state/`` after
every epoch (to resume after a stop), ``checkpoints/`` whenever validation
accuracy strictly improves, and at the end the best epoch's ``model/`` with its
``class_to_idx.json`` and the run's ``params.json``.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.operators import embeddings as emb
from inkstone.functions.hashing import seeded_uniform
from inkstone.operators import evaluation, sampling, training
from inkstone.operators.training import Params, State
from inkstone.plans.splits import split_samples
from inkstone.session import claim_dir, cut_lineage, job_dir
from inkstone.sources.json_io import class_dictionary, write_class_dictionary
from inkstone.sources.tables import read_table

HISTORY_COLUMNS = ["epoch", "phase", "loss", "accuracy", "precision", "recall", "f1"]
HISTORY_SCHEMA = "epoch int, phase string, loss double, accuracy double, precision double, recall double, f1 double"


def training_data(spark: SparkSession, root: str, seed: int = 42) -> tuple[DataFrame, DataFrame, int, DataFrame]:
    """(train rows, val rows, K, class dictionary); rows are ``file_id, y, features``, materialised.

    Validation is the whole side of the split: a file without an embedding, or whose label the dictionary lacks,
    stays with nulls and counts as wrong. Training leaves such files out.
    """
    split = split_samples(spark, root, seed)
    names = class_dictionary(read_table(spark, root, "label_maps"), map_id=1)
    classes = names.count()
    vectors = emb.current_vectors(read_table(spark, root, "glyph_embeddings"))
    rows = split.join(F.broadcast(names.withColumnRenamed("class_idx", "y")), "label", "left").join(vectors, "file_id", "left")
    rows = cut_lineage(rows.select("file_id", "split", F.col("y").cast("int").alias("y"), "features"))
    train = training.shard_rows(training.scorable(rows.filter(F.col("split") == "train")).drop("split"), seed=seed)
    val = rows.filter(F.col("split") == "val").drop("split")
    return train, val, classes, names


def fingerprint(rows: DataFrame) -> str:
    """Changes with any of the rows, whatever their order."""
    found = rows.agg(F.count("*"), F.sum(F.xxhash64("file_id", "y", "features").cast("decimal(38,0)"))).first()
    return f"{found[0]}:{found[1]}"


def phase_metrics(log: DataFrame, epoch: int) -> list[dict]:
    """Loss, accuracy and macro precision, recall and F1 per phase of an epoch's per-row log.

    ``log`` has ``phase, true_idx, pred_idx, loss``; one aggregation pass serves
    both phases. Phases without rows are absent.
    """
    tagged = log.select(F.lit(epoch).alias("epoch"), "phase", "true_idx", "pred_idx", "loss")
    group = ("epoch", "phase")
    basic = tagged.groupBy(*group).agg(
        F.avg("loss").alias("loss"),
        F.avg(F.when(F.col("pred_idx") == F.col("true_idx"), 1.0).otherwise(0.0)).alias("accuracy"),
    )
    macro = evaluation.macro_prf(tagged, group)
    rows = basic.join(macro, list(group)).collect()
    return sorted(({c: r[c] for c in HISTORY_COLUMNS} for r in rows), key=lambda r: r["phase"])


def _state_frame(spark: SparkSession, state: State, epoch: int) -> DataFrame:
    k = state.w.shape[0]
    pdf = pd.DataFrame(
        {
            "epoch": np.full(k, epoch, dtype=np.int32),
            "class_idx": np.arange(k, dtype=np.int32),
            "weights": state.w.tolist(),
            "bias": state.b,
            "moment1": state.mw.tolist(),
            "moment2": state.vw.tolist(),
            "bias_moment1": state.mb,
            "bias_moment2": state.vb,
            "step": np.full(k, state.t, dtype=np.int64),
        }
    )
    return spark.createDataFrame(pdf, STATE_SCHEMA)


STATE_SCHEMA = (
    "epoch int, class_idx int, weights array<double>, bias double, moment1 array<double>, moment2 array<double>, "
    "bias_moment1 double, bias_moment2 double, step long"
)


def _load_state(spark: SparkSession, path: str) -> State:
    t = spark.read.parquet(path).orderBy("class_idx").toArrow()
    return State(
        emb.matrix(t.column("weights")),
        t.column("bias").to_numpy(),
        emb.matrix(t.column("moment1")),
        emb.matrix(t.column("moment2")),
        t.column("bias_moment1").to_numpy(),
        t.column("bias_moment2").to_numpy(),
        int(t.column("step").to_numpy().max()),
    )


def _done_epochs(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def fit(
    spark: SparkSession,
    train: DataFrame,
    val: DataFrame,
    classes: int,
    params: Params,
    epochs: int,
    out_dir: str | None,
    seed: int = 42,
) -> tuple[list[dict], State, int, float]:
    """Train for ``epochs``; return (history rows, best state, best epoch, best val accuracy).

    With ``out_dir`` every epoch's history and state is written there, a
    checkpoint is written on each strict improvement, and a rerun resumes
    after the last completed epoch.
    """
    if out_dir:
        claim_dir(spark, out_dir)
    history: list[dict] = []
    best_acc, best_epoch, best_state = 0.0, -1, None
    start = 0
    if out_dir:
        done = _done_epochs(spark, os.path.join(out_dir, "state"))
        if done:
            last = done[-1]
            state = _load_state(spark, os.path.join(out_dir, "state", f"epoch={last}"))
            old = spark.read.parquet(os.path.join(out_dir, "history")).filter(F.col("epoch") <= last)
            history = [r.asDict() for r in old.orderBy("epoch", "phase").collect()]
            for r in history:
                if r["phase"] == "val" and r["accuracy"] is not None and r["accuracy"] > best_acc:
                    best_acc, best_epoch = r["accuracy"], r["epoch"]
            ckpts = _done_epochs(spark, os.path.join(out_dir, "checkpoints"))
            if ckpts:
                best_state = _load_state(spark, os.path.join(out_dir, "checkpoints", f"epoch={ckpts[-1]}"))
            start = last + 1
        else:
            state = training.imprint(train, classes)
    else:
        state = training.imprint(train, classes)
    if out_dir and start < epochs:
        # Validation keeps one seeded order in every epoch; its batches are numbered once.
        order = seeded_uniform(seed, "val_order", F.col("file_id"))
        val = cut_lineage(
            sampling.positions(val, [], order, "file_id")
            .withColumn("batch_id", F.floor((F.col("pos") - 1) / F.lit(params.batch_size)).cast("int"))
            .drop("pos", "group_rows")
        )
    for epoch in range(start, epochs):
        state, train_log = training.train_epoch(train, state, params, epoch, seed)
        val_log = training.score_rows(val, state)
        if "batch_id" not in val_log.columns:
            val_log = val_log.withColumn("batch_id", F.lit(None).cast("int"))
        cols = ["batch_id", "file_id", "true_idx", "pred_idx", "loss", "confidence"]
        epoch_log = (
            train_log.select(F.lit("train").alias("phase"), *cols)
            .unionByName(val_log.select(F.lit("val").alias("phase"), *cols))
            .persist()
        )
        if out_dir:
            # The per-sample log of the epoch, in the layout of a batch prediction log.
            epoch_log.withColumn("confidence", F.bround("confidence", 4)).write.mode("overwrite").partitionBy(
                "phase"
            ).parquet(os.path.join(out_dir, "predictions", f"epoch={epoch}"))
        rows = phase_metrics(epoch_log, epoch)
        epoch_log.unpersist()
        history.extend(rows)
        acc = next((r["accuracy"] for r in rows if r["phase"] == "val"), None) or 0.0
        improved = acc > best_acc
        if improved:
            best_acc, best_epoch = acc, epoch
            best_state = State(state.w.copy(), state.b.copy(), state.mw.copy(), state.vw.copy(),
                               state.mb.copy(), state.vb.copy(), state.t)
        if out_dir:
            hist = spark.createDataFrame([tuple(r[c] for c in HISTORY_COLUMNS) for r in rows], HISTORY_SCHEMA)
            hist.drop("epoch").write.mode("overwrite").parquet(os.path.join(out_dir, "history", f"epoch={epoch}"))
            if improved:
                _state_frame(spark, state, epoch).drop("epoch").write.mode("overwrite").parquet(
                    os.path.join(out_dir, "checkpoints", f"epoch={epoch}")
                )
            _state_frame(spark, state, epoch).drop("epoch").write.mode("overwrite").parquet(
                os.path.join(out_dir, "state", f"epoch={epoch}")
            )
    if best_state is None:
        best_state = state
    return history, best_state, best_epoch, best_acc


def export_model(spark: SparkSession, state: State, names: DataFrame, params: Params, out_dir: str) -> None:
    """Write the head (``class_idx, weights, bias``), its class dictionary and the run's parameters."""
    claim_dir(spark, out_dir)
    model = _state_frame(spark, state, 0).select("class_idx", "weights", "bias")
    model.write.mode("overwrite").parquet(os.path.join(out_dir, "model", "head"))
    write_class_dictionary(names, os.path.join(out_dir, "model", "class_to_idx.json"))
    _write_text(spark, os.path.join(out_dir, "params.json"), json.dumps(params.as_dict()))


def train_classifier_head(
    spark: SparkSession,
    root: str,
    params: Params | None = None,
    epochs: int = 10,
    out_dir: str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Whole training job; returns one history row per (epoch, phase).

    Without ``out_dir`` the run folder is keyed by the training and validation rows and the parameters
    under the shared checkpoint dir, so a rerun resumes instead of starting over, but never on other data.
    """
    params = params or Params()
    train, val, classes, names = training_data(spark, root, seed)
    key = f"{fingerprint(train)}:{fingerprint(val)}:{json.dumps(params.as_dict(), sort_keys=True)}:{epochs}:{seed}"
    out = out_dir or job_dir(spark, "train_head", key=key)
    _, best, _, _ = fit(spark, train, val, classes, params, epochs, out, seed)
    export_model(spark, best, names, params, out)
    return spark.read.parquet(os.path.join(out, "history")).select(
        F.col("epoch").cast("int"), *HISTORY_COLUMNS[1:]
    )


def _trial_row(number: int, params: Params, state: str, value) -> dict:
    return {
        "number": number,
        "state": state,
        "value": value,
        "params_lr": params.lr,
        "params_batch_size": params.batch_size,
        "params_optimizer": params.optimizer,
        "params_weight_decay": params.weight_decay,
        "params_scheduler": params.scheduler,
        "params_gamma": params.gamma,
        "params_dropout_rate": params.dropout_rate,
        "params_step_size": params.step_size,
    }


TRIAL_SCHEMA = (
    "number long, state string, value double, params_lr double, params_batch_size long, params_optimizer string, "
    "params_weight_decay double, params_scheduler string, params_gamma double, params_dropout_rate double, "
    "params_step_size long"
)


def search(
    spark: SparkSession, train: DataFrame, val: DataFrame, classes: int, trials: int, epochs: int, seed: int
) -> list[dict]:
    """Train all sampled configurations together: one scan of the training rows per epoch serves every trial.

    A trial whose own updates fail is recorded as FAIL and the others go on (errors of the cluster are raised);
    a trial's value is its best validation accuracy over the epochs.
    """
    configs = dict(enumerate(training.sample_search_space(trials, seed)))
    start = training.imprint(train, classes)
    states = {t: State(start.w.copy(), start.b.copy(), start.mw.copy(), start.vw.copy(), start.mb.copy(),
                       start.vb.copy(), 0) for t in configs}
    best: dict[int, float] = {t: 0.0 for t in configs}
    failed: dict[int, str] = {}
    for epoch in range(epochs):
        live = {t: s for t, s in states.items() if t not in failed}
        if not live:
            break
        states, errors = training.train_trials_epoch(train, live, {t: configs[t] for t in live}, epoch, seed)
        failed.update(errors)
        for t, acc in training.trials_accuracy(val, states).items():
            best[t] = max(best[t], acc)
    return [
        _trial_row(t, configs[t], "FAIL" if t in failed else "COMPLETE", None if t in failed else float(best[t]))
        for t in sorted(configs)
    ]


def run_trials(spark: SparkSession, root: str, trials: int = 5, epochs: int = 3, seed: int = 42) -> DataFrame:
    """Sampled configurations, each trained for ``epochs``; value = best validation accuracy."""
    train, val, classes, _ = training_data(spark, root, seed)
    return spark.createDataFrame(search(spark, train, val, classes, trials, epochs, seed), TRIAL_SCHEMA)


def tune_and_refit(
    spark: SparkSession,
    root: str,
    trials: int = 5,
    trial_epochs: int = 3,
    epochs: int = 10,
    run_search: bool = True,
    seed: int = 42,
    out_dir: str | None = None,
) -> DataFrame:
    """Whole tuning job: search, take the best (or default) parameters, retrain, store everything.

    Writes ``trials/``, the refit run (history, checkpoints, model, params)
    under ``refit/`` and a one-row ``summary/`` JSON; returns the summary.
    """
    out = claim_dir(
        spark, out_dir or job_dir(spark, "tune_and_refit", key=f"{root}:{trials}:{trial_epochs}:{epochs}:{run_search}:{seed}")
    )
    train, val, classes, names = training_data(spark, root, seed)
    rows = search(spark, train, val, classes, trials, trial_epochs, seed) if run_search else []
    trials_df = spark.createDataFrame(rows, TRIAL_SCHEMA)
    trials_df.write.mode("overwrite").parquet(os.path.join(out, "trials"))
    done = [r for r in rows if r["state"] == "COMPLETE" and r["value"] is not None]
    best = max(done, key=lambda r: (r["value"], -r["number"])) if done else None
    if best:
        params = Params(
            best["params_lr"], int(best["params_batch_size"]), best["params_optimizer"], best["params_weight_decay"],
            best["params_scheduler"], best["params_gamma"], best["params_dropout_rate"],
            None if best["params_step_size"] is None else int(best["params_step_size"]),
        )
    else:
        params = Params()
    refit_dir = os.path.join(out, "refit")
    _, state, _, final_acc = fit(spark, train, val, classes, params, epochs, refit_dir, seed)
    export_model(spark, state, names, params, refit_dir)
    best_value = best["value"] if best else None
    improvement = None if best_value is None else (0.0 if best_value == 0 else final_acc - best_value)
    summary = spark.createDataFrame(
        [
            (
                len(rows), len(done), None if best is None else int(best["number"]), best_value,
                {k: str(v) for k, v in params.as_dict().items() if v is not None}, float(final_acc), improvement,
            )
        ],
        "total_trials long, completed_trials long, best_trial_number long, best_value double, "
        "best_params map<string,string>, final_accuracy double, improvement double",
    )
    summary.coalesce(1).write.mode("overwrite").json(os.path.join(out, "summary"))
    return spark.read.schema(summary.schema).json(os.path.join(out, "summary"))


def load_model(spark: SparkSession, run_dir: str) -> tuple[emb.Head, DataFrame]:
    """The exported head and class dictionary of a training run; a missing model is an error."""
    head_path = os.path.join(run_dir, "model", "head")
    names_path = os.path.join(run_dir, "model", "class_to_idx.json")
    if not (_done(spark, head_path) and _done(spark, names_path)):
        raise FileNotFoundError(f"no exported model under {run_dir}")
    from inkstone.sources.json_io import read_class_dictionary

    return emb.Head.load(spark.read.parquet(head_path)), read_class_dictionary(spark, names_path)


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
