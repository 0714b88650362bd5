"""Optimiser steps against worked numbers, new search trials, and hourly counts in any order of arrival."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.operators.training import Params, State, _step
from inkstone.plans.studies import latest_epoch_metrics, next_search_trials
from inkstone.sources.tables import read_table
from inkstone.streaming import uploads


@pytest.mark.parametrize(
    "optimizer, weight, bias",
    [
        # decayed gradients 0.5 + 0.1 * 2 = 0.7 and 0.25 + 0.1 * 1 = 0.35
        ("SGD", 2 - 0.01 * 0.7, 1 - 0.01 * 0.35),
        # the first Adam step has length lr
        ("Adam", 2 - 0.01, 1 - 0.01),
        ("AdamW", 2 * 0.999 - 0.01, 1 * 0.999 - 0.01),
    ],
)
def test_first_step(optimizer, weight, bias):
    state = State(np.array([[2.0]]), np.array([1.0]), *(np.zeros(s) for s in ((1, 1), (1, 1), 1, 1)))
    params = Params(0.01, 32, optimizer, 0.1, "ExponentialLR", 0.9, 0.0, None)
    _step(state, np.array([[0.5]]), np.array([0.25]), 0.01, params)
    assert state.w[0, 0] == pytest.approx(weight, abs=1e-7) and state.b[0] == pytest.approx(bias, abs=1e-7)


def test_new_trials_cover_the_search_space(spark, sf001):
    rows = next_search_trials(spark, sf001, n=200).collect()
    last = {r.study_id: r.last for r in read_table(spark, sf001, "search_trials").groupBy("study_id").agg(F.max("number").alias("last")).collect()}
    assert sorted((r.study_id, r.number) for r in rows) == sorted((s, n + k) for s, n in last.items() for k in range(1, 201))
    near = lambda share, wanted, n: abs(share - wanted) <= 2.5 / math.sqrt(n)
    for name, options in (("batch_size", (32, 64, 128)), ("optimizer", ("Adam", "AdamW", "SGD")), ("scheduler", ("StepLR", "ExponentialLR", "CosineAnnealingLR"))):
        assert all(near(sum(r[name] == o for r in rows) / len(rows), 1 / 3, len(rows)) for o in options)
    for name, low, high, middle in (("lr", 1e-5, 1e-2, 10**-3.5), ("weight_decay", 1e-6, 1e-2, 1e-4), ("dropout_rate", 0.1, 0.5, 0.3)):
        assert all(low <= r[name] <= high for r in rows) and near(sum(r[name] < middle for r in rows) / len(rows), 0.5, len(rows))
    assert all((r.step_size in range(2, 9)) == (r.scheduler == "StepLR") for r in rows)
    assert rows == next_search_trials(spark, sf001, n=200).collect()


def test_hourly_counts_in_any_order_of_arrival(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "glyph_uploads")
    middle = table.approxQuantile("upload_id", [0.5], 0.01)[0]
    folder = str(tmp_path / "glyph_uploads.parquet")
    # The later half comes first; each upload of the other half is retried long after.
    early = table.where(F.col("upload_id") <= middle)
    parts = [table.where(F.col("upload_id") > middle), early, early]
    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(folder, f"part={number}"))
        got = uploads.upload_volume_hourly(spark, str(tmp_path), str(tmp_path / "out"))
    wanted = uploads.upload_volume_hourly(spark, sf001, str(tmp_path / "whole"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, wanted.collect()))
    assert got.agg(F.sum("uploads")).first()[0] == table.select("upload_id").distinct().count()


def test_batches_are_replaced_and_the_newest_rows_count(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "epoch_metrics")
    middle = log.select(F.percentile_approx("logged_at", 0.5)).first()[0]
    target = str(tmp_path / "history")
    # An earlier state of the log, the whole log twice, and the earlier state again.
    for name, rows in (("a", log.where(F.col("logged_at") < middle)), ("b", log), ("b", log), ("c", log.where(F.col("logged_at") < middle))):
        folder = str(tmp_path / f"{name}-{len(os.listdir(tmp_path))}")
        rows.write.parquet(os.path.join(folder, "epoch_metrics.parquet"))
        found = latest_epoch_metrics(spark, folder, target, batch=name)
    whole = latest_epoch_metrics(spark, sf001, str(tmp_path / "whole"))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, whole.collect()))
