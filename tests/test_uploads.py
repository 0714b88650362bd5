"""Canvas checks, client sessions and the choice of a serving head against direct versions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.functions.png import encode_png
from inkstone.operators import uploads
from inkstone.plans import serving
from inkstone.sources.json_io import read_class_dictionary


def inside(points: list[tuple], size: int = 300) -> np.ndarray:
    """Pixels within the radius of a stroke's segments or lone points."""
    ys, xs = np.mgrid[:size, :size] + 0.5
    ink = np.zeros((size, size), bool)
    strokes: dict = {}
    for stroke, x, y, r in points:
        strokes.setdefault(stroke, []).append((x, y, r))
    for line in strokes.values():
        for (ax, ay, _), (bx, by, r) in zip(line, line[1:]) if len(line) > 1 else [(line[0], line[0])]:
            length = (bx - ax) ** 2 + (by - ay) ** 2
            t = np.clip(((xs - ax) * (bx - ax) + (ys - ay) * (by - ay)) / length, 0, 1) if length else 0
            ink |= (xs - ax - t * (bx - ax)) ** 2 + (ys - ay - t * (by - ay)) ** 2 <= r * r
    return ink


def canvas(ink: np.ndarray) -> bytes:
    return encode_png(np.where(ink[..., None], 0, 255).repeat(3, 2).astype(np.uint8))


def test_canvases_are_held_against_their_strokes(spark):
    one = [(0, 20.0, 20.0, 4), (1, 200.0, 250.5, 9), (0, 90.0, 70.0, 6), (0, 280.0, -40.0, 3)]
    other = [(0, 10.0, 200.0, 5), (0, 200.0, 200.0, 5)]
    gap = one[:2] + [(0, None, 5.0, 4), None, (None, 1.0, 1.0, 4), (0, float("nan"), 5.0, 4)] + one[2:]
    a, b, none = inside(one), inside(other), np.zeros((300, 300), bool)
    both = (a & b).sum() / (a | b).sum()
    small = encode_png(np.zeros((20, 300, 3), np.uint8))
    cases = {
        1: (one, canvas(a), ("match", a.sum(), a.sum(), 1.0)),
        2: (gap, canvas(a), ("match", a.sum(), a.sum(), 1.0)),
        3: (one, canvas(b), ("mismatch", a.sum(), b.sum(), both)),
        4: (None, canvas(b), ("no_log", None, b.sum(), None)),
        5: ([], canvas(none), ("match", 0, 0, 1.0)),
        6: (one, canvas(a)[:-30], ("corrupt", a.sum(), None, None)),
        7: (None, small, ("corrupt", None, None, None)),
        8: ([], canvas(a), ("mismatch", 0, a.sum(), 0.0)),
    }
    rows = [(i, "c", s, c) for i, (s, c, _) in cases.items()]
    schema = "upload_id long, client_id string, strokes array<struct<stroke_id: int, x: double, y: double, radius: int>>, content binary"
    found = {r.upload_id: r for r in uploads.verify_canvases(spark.createDataFrame(rows + rows[:3], schema)).collect()}
    assert found.keys() == cases.keys()
    for i, (*_, want) in cases.items():
        r = found[i]
        assert (r.status, r.stroke_ink, r.canvas_ink, r.overlap) == (want[0], want[1], want[2], None if want[3] is None else pytest.approx(want[3])), i


def test_sessions_match_a_walk_through_each_client(spark):
    chance, start = random.Random(4), datetime(2026, 3, 1, 23, 10)
    rows = []
    for client in ("a", "A", None):
        at = start
        for _ in range(80):
            at += chance.choice([timedelta(0), timedelta(seconds=50), timedelta(minutes=30), timedelta(minutes=30, microseconds=1), timedelta(hours=5)])
            rows.append((client, at, chance.random() < 0.2, chance.random() < 0.3))
    want = {}
    for client in ("a", "A", None):
        number, last = 0, datetime.min
        for _, at, corrupt, blank in (r for r in rows if r[0] == client):
            number += at - last > timedelta(minutes=30)
            last = at
            want.setdefault((client, number), []).append((at, corrupt, blank))
    chance.shuffle(rows)
    given = spark.createDataFrame(rows, "client_id string, drawn_at timestamp_ntz, corrupt boolean, blank boolean").withColumn("drawn_at", F.col("drawn_at").cast("timestamp"))
    found = uploads.client_sessions(given).withColumn("started_at", F.col("started_at").cast("timestamp_ntz")).withColumn("ended_at", F.col("ended_at").cast("timestamp_ntz")).collect()
    assert len(found) == len(want)
    for r in found:
        own = want[r.client_id, r.session_no]
        assert (r.started_at, r.ended_at, r.uploads) == (own[0][0], own[-1][0], len(own))
        assert (r.corrupt_share, r.blank_share) == (pytest.approx(sum(o[1] for o in own) / len(own)), pytest.approx(sum(o[2] for o in own) / len(own)))


def test_heads_are_judged_alike_and_the_best_is_chosen(spark):
    x = [(i, i % 3, [float(i % 3 == c) for c in range(3)]) for i in range(9)]
    vectors = spark.createDataFrame(x, "file_id long, true_idx int, features array<double>")
    good = np.eye(3) * 5
    heads = [(5, c, good[c].tolist(), 7.0) for c in range(3)] + [(4, c, good[c].tolist(), 0.0) for c in range(3)]
    heads += [(1, c, good[c].tolist(), 0.0) for c in range(2)] + [(2, c, [0.0] * 3, 0.0) for c in range(3)]
    found = {r.model_id: r for r in serving.judged_heads(vectors, spark.createDataFrame(heads, "model_id long, class_idx int, weights array<double>, bias double")).collect()}
    loss = float(np.log(np.exp(5) + 2) - 5)
    assert [m for m, r in found.items() if r.chosen] == [4]
    assert all((found[m].files, found[m].accuracy, found[m].macro_f1, found[m].unscorable) == (9, 1, 1, 0) and found[m].mean_loss == pytest.approx(loss) for m in (4, 5))
    # Without class 2, its files go to class 0: F1 is 2 * 3 / (3 + 6) there, 1 for class 1 and 0 for class 2.
    assert (found[1].accuracy, found[1].unscorable) == (pytest.approx(6 / 9), 3) and found[1].macro_f1 == pytest.approx((6 / 9 + 1) / 3)
    assert found[2].accuracy == pytest.approx(1 / 3) and found[2].mean_loss == pytest.approx(np.log(3))


def test_the_chosen_head_is_written(spark, sf001, tmp_path):
    out = str(tmp_path / "model")
    judged = serving.choose_serving_model(spark, sf001, out).collect()
    chosen = [r.model_id for r in judged if r.chosen]
    assert len(judged) == 3 and len(chosen) == 1
    head = spark.read.parquet(os.path.join(out, "head"))
    assert [r.model_id for r in head.select("model_id").distinct().collect()] == chosen
    assert read_class_dictionary(spark, os.path.join(out, "class_to_idx.json")).count() >= head.count()
