"""Whole jobs whose parts are tested elsewhere: the validation side, tuning, reports and subsets."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.functions import kernels
from inkstone.operators import labels
from inkstone.plans import ingest, predict, studies, training
from inkstone.sources.tables import read_table


def test_rows_without_a_vector_are_wrong(spark):
    from inkstone.operators import training as steps

    rows = spark.createDataFrame([(1, 0, [1.0, 0.0]), (2, 1, None), (3, None, [1.0, 0.0]), (4, 1, [0.0, 1.0])], "file_id long, y int, features array<double>")
    state = steps.State(np.eye(2), np.zeros(2), 0, 0, 0, 0)
    log = steps.score_rows(rows, state)
    assert {r.file_id: (r.pred_idx, r.loss is None) for r in log.collect()} == {1: (0, False), 2: (None, True), 3: (None, True), 4: (1, False)}
    figures = training.phase_metrics(log.withColumn("phase", F.lit("val")), 0)[0]
    # Class 0: precision and recall 1. Class 1: precision 1, recall 1/2.
    assert (figures["accuracy"], figures["precision"], figures["recall"]) == (0.5, 1.0, 0.75)
    assert steps.trials_accuracy(rows, {7: state}) == {7: 0.5}


def test_tuning_refits_the_best_trial(spark, data_dir, tmp_path):
    out = str(tmp_path / "tuned")
    summary = training.tune_and_refit(spark, os.path.join(data_dir, "sf0.001"), trials=2, trial_epochs=1, epochs=1, out_dir=out).collect()
    trials = {r.number: r for r in spark.read.parquet(os.path.join(out, "trials")).collect()}
    best = max(trials.values(), key=lambda r: (r.value, -r.number))
    assert len(summary) == 1 and (summary[0].total_trials, summary[0].completed_trials) == (2, 2)
    assert (summary[0].best_trial_number, summary[0].best_value) == (best.number, best.value)
    stored = json.loads(spark.read.text(os.path.join(out, "refit", "params.json")).first()[0])
    assert (stored["lr"], stored["optimizer"]) == (best.params_lr, best.params_optimizer)
    assert summary[0].improvement == pytest.approx(summary[0].final_accuracy - best.value if best.value else 0)


def test_study_summaries_agree_with_their_parts(spark, sf001):
    rows = {r.study_id: r for r in studies.study_summary(spark, sf001).collect()}
    best = {r.study_id: r for r in studies.best_trial(spark, sf001).collect()}
    done = {r.study_id: r for r in studies.trial_statistics(spark, sf001).collect()}
    assert rows and rows.keys() <= best.keys()
    for study, r in rows.items():
        fields = r.asDict(recursive=True)
        assert best[study].value in fields.values() or any(best[study].value in v.values() for v in fields.values() if isinstance(v, dict))
        assert done[study].asDict().keys() & {"mean", "mean_value"}


def test_subsets_hold_the_asked_files(spark, sf001):
    run = read_table(spark, sf001, "batch_predictions").filter("phase = 'val'").select("run_id").first()[0]
    asked = {r.file_id for r in read_table(spark, sf001, "batch_predictions").filter(f"phase = 'val' AND run_id = {run}").collect()}
    accepted = {r.file_id for r in labels.accepted_members(read_table(spark, sf001, "glyph_files")).select("file_id").collect()}
    assert {r.file_id for r in ingest.subset_by_ids(spark, sf001, run).collect()} == asked & accepted


def test_features_come_from_the_trained_model(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = predict.extract_features(spark, root).collect()
    assert len(rows) == read_table(spark, root, "glyph_files").count()
    assert all((r.features is None) == (r.status != "ok") for r in rows)
    lengths = {len(r.features) for r in rows if r.features}
    # Blank images have no ink and so no direction.
    assert len(lengths) == 1 and all(min(abs(size - 1), size) < 1e-4 for size in (np.linalg.norm(r.features) for r in rows if r.features))


def test_several_automata_find_the_same_labels(spark, monkeypatch):
    monkeypatch.setattr(labels, "LABELS_AT_ONCE", 2)
    names = ["ab_b", "xbc", "zzz", "bcab", "𠀀b"]
    known = ["a", "ab", "b", "bc", "c", "𠀀", ""]
    files = spark.createDataFrame([(i, n, "ab") for i, n in enumerate(names)], "file_id long, file_name string, label string")
    found = {r.file_name: (r.label, r.agrees) for r in labels.assign_files_to_classes(files, spark.createDataFrame([(k,) for k in known], "label string")).collect()}
    assert found == {"ab_b": ("ab", True), "xbc": ("bc", False), "bcab": ("bc", False), "𠀀b": ("𠀀", False)}


def test_augmentation_kernels_at_real_values():
    image = np.zeros((5, 5, 3), np.uint8)
    image[0, 2], image[2, 2], image[2, 4] = (200, 100, 50), (10, 20, 30), (7, 7, 7)
    turned = kernels.rotate_nearest(image, 90)
    # A quarter turn takes the top to one side and the right to the top or bottom; the centre stays.
    assert tuple(turned[2, 2]) == (10, 20, 30)
    counterclockwise = tuple(turned[2, 0]) == (200, 100, 50) and tuple(turned[0, 2]) == (7, 7, 7)
    assert counterclockwise
    flat = np.array([[[200, 100, 50], [10, 20, 30]]], np.uint8)
    grey = [(19595 * r + 38470 * g + 7471 * b + 32768) >> 16 for r, g, b in flat[0].tolist()]
    bright = np.clip(flat * 1.2, 0, 255)
    np.testing.assert_allclose(kernels.adjust_brightness(flat, 1.2), bright, atol=1)
    mean = sum(grey) / 2
    np.testing.assert_allclose(kernels.adjust_contrast(flat, 0.8), np.clip(mean + 0.8 * (flat - mean), 0, 255), atol=1)
    both = kernels.color_jitter(flat, 1.2, 0.8, "bc")
    np.testing.assert_array_equal(both, kernels.adjust_contrast(kernels.adjust_brightness(flat, 1.2), 0.8))
