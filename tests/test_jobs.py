"""Whole jobs on the regular tables: ingest outputs, training, pixel stages."""

from __future__ import annotations

import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from inkstone.operators import training as tr
from inkstone.plans import  ingest, strokes, training
from inkstone.sources.json_io import read_class_dictionary
from inkstone.sources.tables import read_table


def test_ingest_writes_samples_dictionary_and_quarantine(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ingest.ingest_glyph_dataset(spark, sf001, out_dir=out)
    rows = first.collect()
    assert len({r.file_name for r in rows}) == len(rows)
    labels = sorted({r.label for r in rows}, key=lambda s: s.encode("utf-8"))
    assert {r.label: r.class_idx for r in rows} == {lab: i for i, lab in enumerate(labels)}
    stored = {r.label: r.class_idx for r in read_class_dictionary(spark, os.path.join(out, "class_to_idx.json")).collect()}
    assert stored == {lab: i for i, lab in enumerate(labels)}
    samples = spark.read.parquet(os.path.join(out, "samples"))
    assert samples.count() == len(rows)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    members = read_table(spark, sf001, "glyph_files").count()
    assert quarantine.count() + len(rows) == members
    again = ingest.ingest_glyph_dataset(spark, sf001, out_dir=out)
    assert again.count() == len(rows) and spark.read.parquet(os.path.join(out, "samples")).count() == len(rows)


def test_rasterize_draws_segments(spark):
    # Made-up strokes: one horizontal line, one lone dot, one point with a null x.
    rows = [
        (1, 0, 0, 10.0, 10.0, 2), (1, 0, 1, 50.0, 10.0, 2), (1, 0, 1, 50.0, 10.0, 2),
        (1, 1, 0, 100.0, 100.0, 4), (1, 2, 0, None, 5.0, 4), (2, 0, 0, -50.0, -50.0, 4),
    ]
    df = spark.createDataFrame(rows, "drawing_id long, stroke_id int, seq int, x double, y double, radius int")
    df = df.withColumn("ts", F.current_timestamp())
    from inkstone.operators import strokes as ops

    got = {r.drawing_id: r for r in ops.rasterize(df).collect()}
    canvas = np.frombuffer(got[1].pixels, dtype=np.uint8).reshape(300, 300)
    assert canvas[10, 30] == 0 and canvas[10, 60] == 255 and canvas[100, 100] == 0 and canvas[200, 200] == 255
    assert got[1].ink == int((canvas == 0).sum())
    assert got[2].ink == 0
    sessions = {r.drawing_id: r for r in ops.stroke_sessions(df).collect()}
    assert (sessions[1].strokes, sessions[1].points, sessions[1].null_points, sessions[2].off_canvas) == (3, 4, 1, 1)


def test_param_importance_matches_pandas(spark, sf001):
    from inkstone.plans import studies as plans

    got = {(r.study_id, r.param): r for r in plans.param_importance(spark, sf001).collect()}
    t = read_table(spark, sf001, "search_trials").dropDuplicates(["trial_id"]).toPandas()
    t = t[(t.state == "COMPLETE") & t.value.notna() & ~np.isnan(t.value.astype(float))]
    for study, s in t.groupby("study_id"):
        raw = {}
        total = ((s.value - s.value.mean()) ** 2).sum()
        for p in ["optimizer", "scheduler", "batch_size", "dropout_rate", "gamma", "lr", "step_size", "weight_decay"]:
            col = s["params_" + p]
            if p in ("optimizer", "scheduler"):
                groups = col.astype(object).where(col.notna(), None)
            else:
                v = col.astype(float)
                lo, hi = v.min(), v.max()
                if hi == lo:
                    groups = v.where(v.isna(), 1.0)
                else:
                    w = (hi - lo) / 10
                    b = np.clip(np.floor((v - lo) / w), 0, 9)
                    groups = b
            key = groups.astype(str)
            ssb = sum(len(g) * (g.mean() - s.value.mean()) ** 2 for _, g in s.value.groupby(key.values))
            raw[p] = ssb / total if total > 0 else 0.0
        norm = sum(raw.values())
        for p, r in raw.items():
            want = r / norm if norm > 0 else 0.0
            assert got[(study, p)].importance == pytest.approx(want, abs=1e-6)


def test_rasterize_tiles_merge_exactly(spark, sf001):
    from inkstone.functions.kernels import paint_segments
    from inkstone.operators import strokes as ops

    df = read_table(spark, sf001, "pen_strokes")
    got = {r.drawing_id: r for r in ops.rasterize(df, per_tile=50).collect()}
    segs = ops.segments(df).toPandas()
    assert set(got) == set(segs.drawing_id)
    for d, g in segs.groupby("drawing_id"):
        grid = np.full((300, 300), 255, np.uint8)
        paint_segments(grid, g.x0.to_numpy(), g.y0.to_numpy(), g.x1.to_numpy(), g.y1.to_numpy(), g.radius.to_numpy(float))
        assert bytes(got[d].pixels) == grid.tobytes() and got[d].ink == int((grid == 0).sum())


def test_segments_do_not_depend_on_range_width(spark, sf001):
    from inkstone.operators import strokes as ops

    df = read_table(spark, sf001, "pen_strokes")
    wide = sorted(tuple(r) for r in ops.segments(df).collect())
    narrow = sorted(tuple(r) for r in ops.segments(df, bucket_width=3).collect())
    assert wide == narrow and wide


def test_failed_trial_does_not_stop_the_search(spark, sf001):
    train, val, classes, _ = training.training_data(spark, sf001)
    start = tr.imprint(train, classes)
    configs = {0: tr.Params(), 1: tr.Params(scheduler="StepLR", step_size=None), 2: tr.Params(optimizer="SGD", lr=0.01)}
    states, failed = tr.train_trials_epoch(train, {t: start for t in configs}, configs, epoch=0)
    assert set(failed) == {1} and set(states) == {0, 2}
    acc = tr.trials_accuracy(val, states)
    for t in (0, 2):
        scored = tr.score_rows(val, states[t]).agg(F.count_if(F.col("pred_idx") == F.col("true_idx")) / F.count("*")).first()[0]
        assert acc[t] == pytest.approx(scored)
    rows = training.run_trials(spark, sf001, trials=3, epochs=1).collect()
    assert [r.number for r in rows] == [0, 1, 2] and all(r.state == "COMPLETE" for r in rows)
