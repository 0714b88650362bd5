"""Training a softmax head on frozen embeddings, as Spark jobs.

Data never leaves the executors: each epoch is one Spark job. Training rows are
cut into shards of at most ``rows_per_shard`` rows (by a seeded hash); a shard
runs mini-batch updates in one grouped Arrow task, starting from the epoch's
weights (shipped as a broadcast variable), and returns its final weights and
optimiser moments. The driver averages them over shards (parameter averaging,
Zinkevich et al., 2010, "Parallelized Stochastic Gradient Descent"). This holds at
every size; no shard ever has all rows. Validation scores every
held-out row with the averaged weights in an Arrow-batched map, and all metrics
are Spark aggregations over the per-row predictions.

The head starts from the training-class centroids (weight imprinting: ``W_c``
is the class mean and ``b_c = -|W_c|^2 / 2``, so the untrained head is the
nearest-centroid rule), which gives the short, low-rate schedules of the
search a sensible starting point.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.functions.hashing import seeded_uniform
from inkstone.operators.embeddings import MAX_MODEL_VALUES, class_means, matrix
from inkstone.session import ship_package

#: Training is always shared: by at least so many shards, and more when they would pass so many rows.
MIN_SHARDS, ROWS_PER_SHARD = 8, 50_000


@dataclass
class Params:
    """Hyperparameters of one training run (defaults: the recorded best trial)."""

    lr: float = 0.0001329291894316216
    batch_size: int = 32
    optimizer: str = "Adam"
    weight_decay: float = 0.0003967605077052988
    scheduler: str = "ExponentialLR"
    gamma: float = 0.9364594334728974
    dropout_rate: float = 0.4329770563201687
    step_size: int | None = None

    def as_dict(self) -> dict:
        return asdict(self)

    def rate(self, epoch: int) -> float:
        """Learning rate of a 0-based epoch (same rule as the schedule column expression)."""
        if self.scheduler == "ExponentialLR":
            return self.lr * self.gamma ** epoch
        if self.scheduler == "CosineAnnealingLR":
            return self.lr * (1 + math.cos(math.pi * epoch / 10)) / 2
        step = self.step_size or 0
        if step <= 0:
            raise ValueError("StepLR needs a positive step_size")
        return self.lr * self.gamma ** (epoch // step)


# The search space: learning rate and weight decay log-uniform, the rest
# uniform or categorical; gamma's range depends on the scheduler, and
# step_size exists only under StepLR.
LR_RANGE = (1e-5, 1e-2)
BATCH_SIZES = (32, 64, 128)
OPTIMIZERS = ("Adam", "AdamW", "SGD")
WEIGHT_DECAY_RANGE = (1e-6, 1e-2)
SCHEDULERS = ("StepLR", "ExponentialLR", "CosineAnnealingLR")
STEP_SIZE_RANGE = (2, 8)
STEP_GAMMA_RANGE = (0.1, 0.9)
OTHER_GAMMA_RANGE = (0.5, 0.95)
DROPOUT_RANGE = (0.1, 0.5)


def sample_search_space(
    trials: int, seed: int = 42, weight_decay: tuple[float, float] = WEIGHT_DECAY_RANGE
) -> list[Params]:
    """Independent random draws from the search space, one ``Params`` per trial.

    One NumPy ``RandomState(seed)`` stream is read in the order lr, batch
    size, optimizer, weight decay, scheduler, [step size,] gamma, dropout; a
    categorical takes the largest of one draw per choice.
    """
    rs = np.random.RandomState(seed)

    def log_uniform(lo: float, hi: float) -> float:
        return math.exp(rs.uniform(math.log(lo), math.log(hi)))

    def choice(options):
        return options[int(np.argmax(rs.random_sample(len(options))))]

    out = []
    for _ in range(int(trials)):
        lr = log_uniform(*LR_RANGE)
        batch = choice(BATCH_SIZES)
        opt = choice(OPTIMIZERS)
        wd = log_uniform(*weight_decay)
        sched = choice(SCHEDULERS)
        step = None
        if sched == "StepLR":
            lo, hi = STEP_SIZE_RANGE
            step = int(lo + math.floor(rs.random_sample() * (hi - lo + 1)))
            gamma = rs.uniform(*STEP_GAMMA_RANGE)
        else:
            gamma = rs.uniform(*OTHER_GAMMA_RANGE)
        dropout = rs.uniform(*DROPOUT_RANGE)
        out.append(Params(lr, batch, opt, wd, sched, float(gamma), float(dropout), step))
    return out


@dataclass
class State:
    """Head weights and optimiser state: W (K x D), b (K), first and second moments, step count."""

    w: np.ndarray
    b: np.ndarray
    mw: np.ndarray
    vw: np.ndarray
    mb: np.ndarray
    vb: np.ndarray
    t: int = 0

    @classmethod
    def imprinted(cls, classes: int, dim: int, centroids: dict[int, np.ndarray]) -> "State":
        w = np.zeros((classes, dim))
        b = np.zeros(classes)
        for c, mu in centroids.items():
            w[c] = mu
            b[c] = -0.5 * float(mu @ mu)
        if centroids:
            missing = [c for c in range(classes) if c not in centroids]
            b[missing] = b[list(centroids)].min() - 1.0
        return cls(w, b, np.zeros_like(w), np.zeros_like(w), np.zeros_like(b), np.zeros_like(b), 0)


def _step(state: State, gw: np.ndarray, gb: np.ndarray, lr: float, p: Params) -> None:
    """One optimiser update of weights and biases in place.

    Adam and SGD add L2 decay to the gradients; AdamW decouples it.
    """
    state.t += 1
    if p.optimizer == "SGD":
        gw, gb = gw + p.weight_decay * state.w, gb + p.weight_decay * state.b
        state.mw *= 0.9
        state.mw += gw
        state.mb *= 0.9
        state.mb += gb
        state.w -= lr * state.mw
        state.b -= lr * state.mb
        return
    if p.optimizer == "AdamW":
        state.w *= 1 - lr * p.weight_decay
        state.b *= 1 - lr * p.weight_decay
    else:
        gw, gb = gw + p.weight_decay * state.w, gb + p.weight_decay * state.b
    b1, b2, eps = 0.9, 0.999, 1e-8
    for param, g, m, v in ((state.w, gw, state.mw, state.vw), (state.b, gb, state.mb, state.vb)):
        m *= b1
        m += (1 - b1) * g
        v *= b2
        v += (1 - b2) * g * g
        m_hat = m / (1 - b1 ** state.t)
        v_hat = v / (1 - b2 ** state.t)
        param -= lr * m_hat / (np.sqrt(v_hat) + eps)


def _softmax_grad(x: np.ndarray, y: np.ndarray, state: State):
    z = x @ state.w.T + state.b
    zmax = z.max(axis=1, keepdims=True)
    e = np.exp(z - zmax)
    total = e.sum(axis=1, keepdims=True)
    prob = e / total
    loss = (np.log(total[:, 0]) + zmax[:, 0]) - z[np.arange(len(y)), y]
    pred = np.argmax(z, axis=1)
    confidence = prob[np.arange(len(y)), pred].copy()
    prob[np.arange(len(y)), y] -= 1.0
    prob /= len(y)
    return prob.T @ x, prob.sum(axis=0), loss, pred, confidence


ROW_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("true_idx", T.IntegerType()),
        T.StructField("pred_idx", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("w", T.ArrayType(T.DoubleType())),
        T.StructField("mw", T.ArrayType(T.DoubleType())),
        T.StructField("vw", T.ArrayType(T.DoubleType())),
        T.StructField("b", T.DoubleType()),
        T.StructField("mb", T.DoubleType()),
        T.StructField("vb", T.DoubleType()),
        T.StructField("t", T.LongType()),
    ]
)


def train_epoch(rows: DataFrame, state: State, params: Params, epoch: int, seed: int = 42) -> tuple[State, DataFrame]:
    """Run one epoch over ``rows`` (``shard, file_id, y, features``); return the averaged state and per-row log.

    The per-row log has ``batch_id, file_id, true_idx, pred_idx, loss,
    confidence`` (batch ids count within a shard), computed with
    the weights in use at each row's batch, with dropout on, as training
    metrics are.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast(state)
    lr = params.rate(epoch)
    ordered = rows.withColumn("_draw", seeded_uniform(seed, "shuffle", F.lit(epoch), F.col("file_id")))

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        st0 = shipped.value
        st = State(st0.w.copy(), st0.b.copy(), st0.mw.copy(), st0.vw.copy(), st0.mb.copy(), st0.vb.copy(), st0.t)
        pdf = pdf.sort_values(["_draw", "file_id"], kind="mergesort")
        shard = int(pdf["shard"].iloc[0])
        rng = np.random.default_rng([seed, epoch, shard])
        x_all = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        y_all = pdf["y"].to_numpy(dtype=np.int64)
        ids = pdf["file_id"].to_numpy(dtype=np.int64)
        losses = np.empty(len(ids))
        preds = np.empty(len(ids), dtype=np.int64)
        confs = np.empty(len(ids))
        batch_ids = np.arange(len(ids)) // params.batch_size
        keep = 1.0 - params.dropout_rate
        for s in range(0, len(ids), params.batch_size):
            x = x_all[s:s + params.batch_size]
            y = y_all[s:s + params.batch_size]
            if params.dropout_rate > 0:
                x = x * (rng.random(x.shape) < keep) / keep
            gw, gb, loss, pred, conf = _softmax_grad(x, y, st)
            losses[s:s + len(y)] = loss
            confs[s:s + len(y)] = conf
            preds[s:s + len(y)] = pred
            _step(st, gw, gb, lr, params)
        k = st.w.shape[0]
        log = pd.DataFrame(
            {"kind": "row", "file_id": ids, "true_idx": y_all.astype(np.int32), "pred_idx": preds.astype(np.int32),
             "loss": losses, "batch_id": batch_ids.astype(np.int32), "confidence": confs}
        )
        weights = pd.DataFrame(
            {
                "kind": "state",
                "class_idx": np.arange(k, dtype=np.int32),
                "w": list(st.w),
                "mw": list(st.mw),
                "vw": list(st.vw),
                "b": st.b,
                "mb": st.mb,
                "vb": st.vb,
                "t": np.full(k, st.t, dtype=np.int64),
            }
        )
        both = pd.concat([log, weights], ignore_index=True)[[f.name for f in ROW_SCHEMA.fields]]
        for c in ("w", "mw", "vw"):
            both[c] = both[c].astype(object).where(both[c].notna(), None)
        return both

    out = ordered.groupBy("shard").applyInPandas(local, ROW_SCHEMA).persist()
    averaged = out.filter(F.col("kind") == "state").groupBy("class_idx").agg(
        *[Summarizer.mean(array_to_vector(c)).alias(c) for c in ("w", "mw", "vw")],
        *[F.avg(c).alias(c) for c in ("b", "mb", "vb")],
        F.max("t").alias("t"),
    ).select("class_idx", *[vector_to_array(c).alias(c) for c in ("w", "mw", "vw")], "b", "mb", "vb", "t")
    table = averaged.orderBy("class_idx").toArrow()
    new = State(
        matrix(table.column("w")),
        table.column("b").to_numpy(),
        matrix(table.column("mw")),
        matrix(table.column("vw")),
        table.column("mb").to_numpy(),
        table.column("vb").to_numpy(),
        int(table.column("t").to_numpy().max()),
    )
    log = out.filter(F.col("kind") == "row").select("batch_id", "file_id", "true_idx", "pred_idx", "loss", "confidence")
    return new, log


def scorable(rows: DataFrame) -> DataFrame:
    return rows.where("features IS NOT NULL AND y IS NOT NULL")


def score_rows(rows: DataFrame, state: State) -> DataFrame:
    """``[batch_id,] file_id, true_idx, pred_idx, loss, confidence`` of every row, no dropout.

    A ``batch_id`` column of ``rows`` is passed through. Rows without features or a class
    have no prediction and no loss.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast((state.w, state.b))
    keep = [c for c in ("batch_id", "file_id") if c in rows.columns]
    in_fields = [f for f in rows.select(*keep).schema.fields]
    schema = T.StructType(
        in_fields
        + [
            T.StructField("true_idx", T.IntegerType()),
            T.StructField("pred_idx", T.IntegerType()),
            T.StructField("loss", T.DoubleType()),
            T.StructField("confidence", T.DoubleType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, b = shipped.value
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            x = matrix(batch.column(batch.schema.get_field_index("features")))
            y = batch.column(batch.schema.get_field_index("y")).to_numpy(zero_copy_only=False).astype(np.int64)
            z = x @ w.T + b
            zmax = z.max(axis=1)
            total = np.exp(z - zmax[:, None]).sum(axis=1)
            lse = zmax + np.log(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(k)) for k in keep]
                + [
                    pa.array(y.astype(np.int32)),
                    pa.array(np.argmax(z, axis=1).astype(np.int32)),
                    pa.array(lse - z[np.arange(n), y]),
                    pa.array(1.0 / total),
                ],
                names=keep + ["true_idx", "pred_idx", "loss", "confidence"],
            )

    found = scorable(rows).select(*keep, "y", "features").mapInArrow(run, schema)
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("pred_idx", "int"), ("loss", "double"), ("confidence", "double"))]
    return found.unionByName(rows.where("features IS NULL OR y IS NULL").select(*keep, F.col("y").alias("true_idx"), *nothing))


def shard_rows(train: DataFrame, rows_per_shard: int = ROWS_PER_SHARD, seed: int = 42) -> DataFrame:
    """Add a ``shard`` column: ``MIN_SHARDS`` or more shards by seeded hash of file_id."""
    shards = max(MIN_SHARDS, math.ceil(train.count() / rows_per_shard))
    return train.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), F.col("file_id")), F.lit(shards)))


def imprint(train: DataFrame, classes: int) -> State:
    """Initial state from per-class training means (one JVM aggregation, K rows collected)."""
    if classes * max(len(train.select("features").first()[0] or []), 1) > MAX_MODEL_VALUES:
        raise ValueError(f"a head of {classes} classes is too large to train on the driver's broadcast")
    means = class_means(train.select(F.col("y").alias("class_idx"), "features"), "class_idx").toArrow()
    ids = means.column("class_idx").to_pylist()
    cents = matrix(means.column("centroid")) if ids else np.zeros((0, 0))
    dim = cents.shape[1] if ids else 0
    return State.imprinted(classes, dim, {int(c): cents[i] for i, c in enumerate(ids)})



TRIAL_ROW_SCHEMA = T.StructType(
    [
        T.StructField("trial", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("class_idx", T.IntegerType()),
        T.StructField("w", T.ArrayType(T.DoubleType())),
        T.StructField("mw", T.ArrayType(T.DoubleType())),
        T.StructField("vw", T.ArrayType(T.DoubleType())),
        T.StructField("b", T.DoubleType()),
        T.StructField("mb", T.DoubleType()),
        T.StructField("vb", T.DoubleType()),
        T.StructField("t", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def train_trials_epoch(
    rows: DataFrame, states: dict[int, State], params: dict[int, Params], epoch: int, seed: int = 42
) -> tuple[dict[int, State], dict[int, str]]:
    """One epoch of several configurations over one scan of the training rows.

    Every shard task trains each live trial on its rows in turn (each with its
    own rate, batch size, optimiser and dropout) and returns the trials' final
    states; a trial whose update raises is reported as failed without stopping
    the others. States are averaged per (trial, class) across shards.
    Returns the new states and the errors of failed trials.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast((states, params))
    ordered = rows.withColumn("_draw", seeded_uniform(seed, "shuffle", F.lit(epoch), F.col("file_id")))

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        all_states, all_params = shipped.value
        pdf = pdf.sort_values(["_draw", "file_id"], kind="mergesort")
        shard = int(pdf["shard"].iloc[0])
        x_all = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        y_all = pdf["y"].to_numpy(dtype=np.int64)
        parts = []
        for trial, st0 in all_states.items():
            p = all_params[trial]
            try:
                st = State(st0.w.copy(), st0.b.copy(), st0.mw.copy(), st0.vw.copy(), st0.mb.copy(), st0.vb.copy(), st0.t)
                lr = p.rate(epoch)
                rng = np.random.default_rng([seed, trial, epoch, shard])
                keep = 1.0 - p.dropout_rate
                for s in range(0, len(y_all), p.batch_size):
                    x = x_all[s:s + p.batch_size]
                    y = y_all[s:s + p.batch_size]
                    if p.dropout_rate > 0:
                        x = x * (rng.random(x.shape) < keep) / keep
                    gw, gb, _, _, _ = _softmax_grad(x, y, st)
                    _step(st, gw, gb, lr, p)
                k = st.w.shape[0]
                parts.append(
                    pd.DataFrame(
                        {
                            "trial": np.full(k, trial, dtype=np.int32),
                            "kind": "state",
                            "class_idx": np.arange(k, dtype=np.int32),
                            "w": list(st.w),
                            "mw": list(st.mw),
                            "vw": list(st.vw),
                            "b": st.b,
                            "mb": st.mb,
                            "vb": st.vb,
                            "t": np.full(k, st.t, dtype=np.int64),
                            "error": None,
                        }
                    )
                )
            except Exception as exc:
                parts.append(pd.DataFrame({"trial": [trial], "kind": ["fail"], "error": [f"{type(exc).__name__}: {exc}"]}))
        out = pd.concat(parts, ignore_index=True).reindex(columns=[f.name for f in TRIAL_ROW_SCHEMA.fields])
        for c in ("w", "mw", "vw", "error"):
            out[c] = out[c].astype(object).where(out[c].notna(), None)
        return out

    out = ordered.groupBy("shard").applyInPandas(local, TRIAL_ROW_SCHEMA).persist()
    failed = {r["trial"]: r["error"] for r in out.filter(F.col("kind") == "fail").select("trial", "error").collect()}
    averaged = (
        out.filter((F.col("kind") == "state") & ~F.col("trial").isin(list(failed) or [-1]))
        .groupBy("trial", "class_idx")
        .agg(
            *[Summarizer.mean(array_to_vector(c)).alias(c) for c in ("w", "mw", "vw")],
            *[F.avg(c).alias(c) for c in ("b", "mb", "vb")],
            F.max("t").alias("t"),
        )
        .select("trial", "class_idx", *[vector_to_array(c).alias(c) for c in ("w", "mw", "vw")], "b", "mb", "vb", "t")
        .orderBy("trial", "class_idx")
        .toArrow()
    )
    out.unpersist()
    new: dict[int, State] = {}
    trials = averaged.column("trial").to_numpy()
    for trial in sorted(set(int(t) for t in trials)):
        idx = np.flatnonzero(trials == trial)
        part = averaged.take(pa.array(idx))
        new[trial] = State(
            matrix(part.column("w")),
            part.column("b").to_numpy(),
            matrix(part.column("mw")),
            matrix(part.column("vw")),
            part.column("mb").to_numpy(),
            part.column("vb").to_numpy(),
            int(part.column("t").to_numpy().max()),
        )
    return new, failed


def trials_accuracy(rows: DataFrame, states: dict[int, State]) -> dict[int, float]:
    """Accuracy of every trial's weights on ``rows`` in one pass (per-batch counts summed by trial).

    A row without features or a class is wrong.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shipped = spark.sparkContext.broadcast({t: (s.w, s.b) for t, s in states.items()})
    schema = T.StructType(
        [T.StructField("trial", T.IntegerType()), T.StructField("correct", T.LongType()), T.StructField("rows", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shipped.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = matrix(batch.column(batch.schema.get_field_index("features")))
            y = batch.column(batch.schema.get_field_index("y")).to_numpy(zero_copy_only=False).astype(np.int64)
            trials = sorted(weights)
            correct = [int((np.argmax(x @ weights[t][0].T + weights[t][1], axis=1) == y).sum()) for t in trials]
            yield pa.RecordBatch.from_arrays(
                [pa.array(trials, pa.int32()), pa.array(correct, pa.int64()), pa.array([len(y)] * len(trials), pa.int64())],
                names=["trial", "correct", "rows"],
            )

    totals = scorable(rows).select("y", "features").mapInArrow(run, schema).groupBy("trial").agg(
        F.sum("correct").alias("correct"), F.sum("rows").alias("rows")
    )
    everything = rows.count()
    return {int(r["trial"]): r["correct"] / everything for r in totals.collect()}
