"""Small hand-worked cases built in the tests, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkstone.functions import kernels
from inkstone.functions.png import SIGNATURE, PngError, decode_png, decode_pngs, encode_png
from inkstone.operators import evaluation, history, labels, sampling, studies
from inkstone.operators.images import decode_many
from inkstone.operators.training import Params, sample_search_space
from inkstone.sources.json_io import DEFAULT_DROPOUT_RATE, parse_label_maps, resolve_run_params


def members(spark, rows):
    return spark.createDataFrame(
        [(i, "hwdb_001_01.zip", m, len(c), bytearray(c)) for i, (m, c) in enumerate(rows)],
        "file_id long, archive string, member string, length long, content binary",
    )


def png(value=0, size=(4, 4), channels=3):
    return encode_png(np.full((size[1], size[0], channels), value, dtype=np.uint8))


def test_labels_from_names(spark):
    rows = [
        ("cleaned_data(50_50)/一_0.png", png()),
        ("cleaned_data(50_50)/丁_1_b.png", png()),
        ("a.png", png()),
        ("README", b"text"),
        ("_x.png", png()),
        ("cleaned_data(50_50)/deep/永_1.png", png()),
        ("cleaned_data(50_50)/", b""),
    ]
    got = {r.file_name: (r.label, r.status) for r in labels.derive_sample_labels(members(spark, rows)).collect()}
    assert got == {
        "一_0.png": ("一", "ok"),
        "丁_1_b.png": ("丁", "ok"),
        "a.png": ("a.png", "ok"),
        "_x.png": ("", "empty_label"),
    }


def test_class_index_is_code_point_order(spark):
    df = spark.createDataFrame([(x,) for x in ["丁", "一", "a", "10", "2", "2"]], "label string")
    got = {r.label: r.class_idx for r in labels.class_index(df).collect()}
    assert got == {"10": 0, "2": 1, "a": 2, "一": 3, "丁": 4}


def test_assign_prefers_earliest_then_longest(spark):
    files = spark.createDataFrame([(1, "2_1.png", "2"), (2, "x12_3.png", "x12")], "file_id long, file_name string, label string")
    known = spark.createDataFrame([("1",), ("2",), ("12",)], "label string")
    got = {r.file_id: r.label for r in labels.assign_files_to_classes(files, known).collect()}
    assert got == {1: "2", 2: "12"}


def test_decode_rgba_grey_and_corrupt():
    # The junk and truncated bytes below are made up for the test.
    rgba = encode_png(np.array([[[10, 20, 30, 0]]], dtype=np.uint8))
    image, channels = decode_png(rgba)
    assert channels == 4 and image.tolist() == [[[10, 20, 30]]]
    grey = encode_png(np.array([[128]], dtype=np.uint8))
    image, channels = decode_png(grey)
    assert channels == 1 and image.tolist() == [[[128, 128, 128]]]
    found = decode_many([b"xx", b"", None, rgba[:-5], rgba])
    assert [f["status"] for f in found] == ["corrupt", "empty", "empty", "corrupt", "ok"]


def test_pixel_kernels():
    assert kernels.grayscale(np.array([[[10, 20, 30]]], dtype=np.uint8))[0, 0].tolist() == [18, 18, 18]
    white = kernels.to_tensor(np.full((1, 1, 3), 255, dtype=np.uint8))
    black = kernels.to_tensor(np.zeros((1, 1, 3), dtype=np.uint8))
    assert np.allclose(white, [2.248908, 2.428571, 2.64], atol=1e-5)
    assert np.allclose(black, [-2.117904, -2.035714, -1.804444], atol=1e-5)
    img = np.random.RandomState(1).randint(0, 256, (9, 7, 3)).astype(np.uint8)
    assert (kernels.rotate_nearest(img, 0) == img).all()
    assert (kernels.translate(img, 0, 0) == img).all()
    assert (kernels.color_jitter(img, 1.0, 1.0, "bc") == img).all()
    assert (kernels.resize_bilinear(img, 7, 9) == img).all()
    flat = np.full((30, 50, 3), 77, dtype=np.uint8)
    assert set(np.unique(kernels.resize_bilinear(flat, 224, 224))) == {77}
    t = kernels.to_tensor(img)
    back = kernels.tensor_to_image(kernels.denormalize(t, 3), 9, 7)
    assert np.abs(back.astype(int) - img.astype(int)).max() <= 1
    shifted = kernels.translate(img, 2, -1)
    assert (shifted[:8, 2:] == img[1:, :5]).all() and (shifted[:, :2] == 0).all()


def test_blank_detection(spark):
    rows = [("w_1.png", png(255)), ("g_2.png", png(255) if False else encode_png(np.pad(np.full((3, 3, 3), 255, np.uint8), ((0, 0), (0, 0), (0, 0)))))]
    almost = np.full((3, 3, 3), 255, dtype=np.uint8)
    almost[1, 1, 2] = 254
    rows.append(("a_3.png", encode_png(almost)))
    rgba = np.full((3, 3, 4), 255, dtype=np.uint8)
    rgba[..., 3] = 0
    rows.append(("t_4.png", encode_png(rgba)))
    from inkstone.operators.images import decode_images

    got = {r.file_id: r.blank for r in decode_images(members(spark, rows), ["file_id"], pixels=False, blank=True).collect()}
    assert got == {0: True, 1: True, 2: False, 3: True}


def test_stratified_split_quotas(spark):
    rows = [(f"{lab}{i}", lab) for lab, n in (("a", 7), ("b", 5), ("c", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "file_name string, label string")
    out = sampling.stratified_split(df)
    got = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert got == {("a", "train"): 6, ("a", "val"): 1, ("b", "train"): 4, ("b", "val"): 1, ("c", "train"): 2, ("c", "val"): 1}
    again = {(r.file_name, r.split) for r in sampling.stratified_split(df.repartition(5)).collect()}
    assert again == {(r.file_name, r.split) for r in out.collect()}
    half = sampling.stratified_subsample(out, 0.5, subsample_val=False)
    got = {(r.label, r.split): r["count"] for r in half.groupBy("label", "split").count().collect()}
    assert got[("a", "train")] == 3 and got[("b", "train")] == 2 and got[("c", "train")] == 1
    with pytest.raises(ValueError):
        sampling.stratified_subsample(out, 0.5)
    half = sampling.proportional_subsample(out, 0.5).groupBy("label", "split").count().collect()
    assert {r.label: r["count"] for r in half if r.split == "train"} == {"a": 3, "b": 2, "c": 1}
    assert [r["count"] for r in half if r.split == "val"] == [1]
    whole = sampling.proportional_subsample(out, 0.5, subsample_val=False)
    assert whole.filter("split = 'val'").count() == 3
    single = spark.createDataFrame([("x1", "x"), ("y1", "y"), ("y2", "y")], "file_name string, label string")
    with pytest.raises(ValueError):
        sampling.stratified_split(single)
    # Of 10 rows 8 are for training: the remainders are 0.8 for each single row and 0.4 for the class of 8.
    rows = [("x", "x"), ("y", "y")] + [(f"z{i}", "z") for i in range(8)]
    kept = sampling.stratified_split(spark.createDataFrame(rows, "file_name string, label string"), small_classes="keep")
    assert {r.label: r["count"] for r in kept.filter("split = 'train'").groupBy("label").count().collect()} == {
        "x": 1, "y": 1, "z": 6
    }


def test_positions_do_not_depend_on_bucket_size(spark):
    from inkstone.functions.hashing import seeded_uniform

    df = spark.createDataFrame([(f"k{i}", "x" if i % 3 else "y") for i in range(400)], "file_name string, label string")
    draw = seeded_uniform(7, "t", F.col("file_name"))
    small = sampling.positions(df, ["label"], draw, "file_name", rows_per_bucket=5)
    large = sampling.positions(df, ["label"], draw, "file_name")
    assert sorted(small.select("file_name", "pos").collect()) == sorted(large.select("file_name", "pos").collect())
    per = small.groupBy("label").agg(F.min("pos"), F.max("pos"), F.count("*"), F.countDistinct("pos")).collect()
    for r in per:
        assert r[1] == 1 and r[2] == r[3] == r[4]


def test_batches_and_random_splits(spark):
    rows = spark.createDataFrame([(f"f{i}", "train") for i in range(72)], "file_name string, split string")
    sizes = sorted(r["count"] for r in sampling.epoch_batches(rows, 1, 32).groupBy("batch_id").count().collect())
    assert sizes == [8, 32, 32]
    samples = spark.createDataFrame([(f"f{i}", "a") for i in range(101)], "file_name string, label string")
    split = sampling.random_split_exact(samples)
    assert split.filter("split = 'train'").count() == 80
    sub = sampling.subsample_then_split(samples, 0.5)
    assert sub.count() == 50 and sub.filter("split = 'train'").count() == 40


def test_metric_cases(spark):
    log = spark.createDataFrame(
        [(1, 0, "val", 0, i, t, p, 0.0, 0.5) for i, (t, p) in enumerate(zip([0, 0, 0, 0, 1, 1, 2], [0, 0, 0, 1, 1, 3, 1]))],
        "run_id long, epoch int, phase string, batch_id int, file_id long, true_idx int, pred_idx int, loss double, confidence double",
    )
    acc = evaluation.epoch_accuracy(log).first()
    assert acc.accuracy == pytest.approx(0.571429, abs=1e-6)
    m = evaluation.macro_prf(log).first()
    assert (m.classes, round(m.precision, 6), round(m.recall, 6), round(m.f1, 6)) == (4, 0.333333, 0.3125, 0.314286)
    sizes = spark.createDataFrame(
        [(1, 0, "train", b, b * 100 + i, 0, 0, loss, 0.5) for b, (n, loss) in enumerate([(32, 1.0), (32, 0.5), (8, 2.0)]) for i in range(n)],
        log.schema,
    )
    assert evaluation.epoch_loss(sizes).first().loss == pytest.approx(0.888889, abs=1e-6)


def test_checkpoints_and_best_epoch(spark):
    ts = dt.datetime(2026, 3, 1)
    rows = [(7, e, "val", 0.0, a, 0.0, 0.0, 0.0, 0.001, 1.0, ts) for e, a in enumerate([0.0, 0.5, 0.7, 0.7, 0.6])]
    rows.append((7, 4, "val", 0.0, 0.1, 0.0, 0.0, 0.0, 0.001, 1.0, ts - dt.timedelta(hours=1)))
    log = spark.createDataFrame(
        rows,
        "run_id long, epoch int, phase string, loss double, accuracy double, precision double, recall double, "
        "f1 double, lr double, elapsed_s double, logged_at timestamp",
    )
    flags = {r.epoch: r.checkpoint for r in history.checkpoint_epochs(log).collect()}
    assert [e for e, f in sorted(flags.items()) if f] == [1, 2]
    best = history.best_epoch(log).first()
    assert (best.best_epoch, best.best_accuracy, best.epochs) == (2, 0.7, 5)


def trials(spark, values, states):
    ts = dt.datetime(2026, 3, 1)
    rows = [
        (i, 1, i, s, v, ts, ts, 1.0, 32, 0.3, 0.5, 0.001, "Adam", "StepLR", 2, 0.0001, 100 + i)
        for i, (v, s) in enumerate(zip(values, states))
    ]
    return spark.createDataFrame(
        rows,
        "trial_id long, study_id long, number long, state string, value double, datetime_start timestamp, "
        "datetime_complete timestamp, duration_s double, params_batch_size long, params_dropout_rate double, "
        "params_gamma double, params_lr double, params_optimizer string, params_scheduler string, "
        "params_step_size long, params_weight_decay double, run_id long",
    )


def test_trial_statistics_and_best(spark):
    t = studies.unique_trials(trials(spark, [0.8, 0.9, None, 0.9, 0.6], ["COMPLETE", "COMPLETE", "FAIL", "COMPLETE", "COMPLETE"]))
    done = studies.completed(t)
    stats = studies.trial_statistics(done).first()
    assert stats.completed == 4 and stats.mean == pytest.approx(0.8) and stats.std == pytest.approx(0.141421, abs=1e-6)
    assert studies.best_trial(done).first().number == 1
    nan = studies.unique_trials(trials(spark, [float("nan"), 0.1], ["COMPLETE", "COMPLETE"]))
    assert studies.best_trial(studies.completed(nan)).first().number == 1


def test_histogram_bins(spark):
    t = studies.unique_trials(trials(spark, [0.0, 0.5, 1.0], ["COMPLETE"] * 3))
    got = {r.bin: r["count"] for r in studies.trial_histogram(t).collect() if r["count"]}
    assert got == {1: 1, 11: 1, 20: 1}
    same = studies.unique_trials(trials(spark, [0.3, 0.3], ["COMPLETE"] * 2))
    rows = studies.trial_histogram(same).orderBy("bin").collect()
    assert len(rows) == 20 and rows[0].lower == pytest.approx(-0.2) and sum(r["count"] for r in rows) == 2


def test_lr_schedule_cases(spark):
    t = trials(spark, [0.5], ["COMPLETE"]).withColumn("params_lr", F.lit(0.001)).withColumn("params_gamma", F.lit(0.5))
    rates = [r.lr for r in studies.lr_schedule(t, epochs=5).orderBy("epoch").collect()]
    assert rates == pytest.approx([0.001, 0.001, 0.0005, 0.0005, 0.00025])
    cos = t.withColumn("params_scheduler", F.lit("CosineAnnealingLR"))
    assert studies.lr_schedule(cos, epochs=6).orderBy("epoch").collect()[5].lr == pytest.approx(0.0005)
    assert Params(lr=0.001, scheduler="StepLR", step_size=2, gamma=0.5).rate(4) == pytest.approx(0.00025)


def test_run_params_fallback(spark):
    ts = dt.datetime(2026, 3, 1)
    # Parameter files made up for the test, including a malformed one.
    rows = [
        (1, 9, ts, "a.json", None),
        (2, 9, ts, "b.json", '{"lr": 0.1, "dropout'),
        (3, 9, ts, "c.json", '{"lr": "0.01", "batch_size": 64, "dropout_rate": 0.2, "extra": 1}'),
        (3, 9, ts - dt.timedelta(days=1), "c0.json", '{"lr": 0.5}'),
    ]
    df = spark.createDataFrame(rows, "run_id long, study_id long, written_at timestamp, path string, body string")
    got = {r.run_id: r for r in resolve_run_params(df).collect()}
    assert got[1].status == "missing" and got[1].dropout_rate == DEFAULT_DROPOUT_RATE and got[1].lr is None
    assert got[2].status == "malformed" and got[2].dropout_rate == DEFAULT_DROPOUT_RATE
    assert (got[3].status, got[3].lr, got[3].batch_size, got[3].dropout_rate) == ("ok", 0.01, 64, 0.2)


def test_label_maps_escaped_equal_raw(spark):
    # Dictionaries made up for the test; map 3 is cut short on purpose.
    maps = spark.createDataFrame(
        [(1, '{"一": 0, "10": 1}'), (2, '{"\\u4e00": 0, "10": 1}'), (3, '{"一": 0, "1')], "map_id int, body string"
    )
    rows = parse_label_maps(maps).collect()
    by_map = {m: sorted((r.label, r.class_idx) for r in rows if r.map_id == m) for m in (1, 2)}
    assert by_map[1] == by_map[2] == [("10", 1), ("一", 0)]
    assert [r.status for r in rows if r.map_id == 3] == ["malformed"]


def test_search_space_reproduces_recorded_trial():
    # The recorded trial comes from a search that drew weight decay from a narrower range.
    first = sample_search_space(1, seed=42, weight_decay=(1e-6, 1e-3))[0]
    assert first == Params()
    many = sample_search_space(50, seed=1)
    assert all(1e-6 <= p.weight_decay <= 1e-2 for p in many) and any(p.weight_decay > 1e-3 for p in many)
    for p in many:
        assert 1e-5 <= p.lr <= 1e-2 and p.batch_size in (32, 64, 128) and 0.1 <= p.dropout_rate <= 0.5
        assert (p.step_size is not None) == (p.scheduler == "StepLR")
        if p.step_size is not None:
            assert 2 <= p.step_size <= 8 and 0.1 <= p.gamma <= 0.9
        else:
            assert 0.5 <= p.gamma <= 0.95


def test_foreign_output_folder_is_refused(spark, tmp_path):
    from inkstone.session import claim_dir

    foreign = tmp_path / "someone_elses"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        claim_dir(spark, str(foreign))
    assert (foreign / "keep.txt").read_text() == "not ours"
    fresh = tmp_path / "fresh"
    claim_dir(spark, str(fresh))
    claim_dir(spark, str(fresh))


@settings(max_examples=40, deadline=None)
@given(
    st.integers(1, 40),
    st.integers(1, 40),
    st.sampled_from([1, 3, 4]),
    st.integers(0, 2**31 - 1),
)
def test_png_round_trip(width, height, channels, seed):
    pixels = np.random.RandomState(seed % (2**32 - 1)).randint(0, 256, (height, width, channels)).astype(np.uint8)
    image, reported = decode_png(encode_png(pixels))
    assert reported == channels and image.shape == (height, width, 3)
    expected = np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[..., :3]
    assert (image == expected).all()


def _filtered_png(pixels, kinds):
    """The image with scanline ``y`` filtered by ``kinds[y]``, pixel by pixel from the format's definition."""
    height, width, channels = pixels.shape

    def at(y, x, c):
        return int(pixels[y, x, c]) if y >= 0 and x >= 0 else 0

    lines = bytearray()
    for y in range(height):
        lines.append(kinds[y])
        for x in range(width):
            for c in range(channels):
                left, above, corner = at(y, x - 1, c), at(y - 1, x, c), at(y - 1, x - 1, c)
                estimate = left + above - corner
                nearest = min((left, above, corner), key=lambda v: abs(estimate - v))
                guess = (0, left, above, (left + above) // 2, nearest)[kinds[y]]
                lines.append((at(y, x, c) - guess) % 256)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(lines))) + chunk(b"IEND", b"")


def test_filtered_pngs_decode_together():
    rng = np.random.RandomState(7)
    shapes = [(6, 9, 3)] * 4 + [(9, 6, 4), (1, 7, 3), (7, 1, 3), (5, 5, 1), (1, 1, 3)]
    images = [rng.randint(0, 256, shape).astype(np.uint8) for shape in shapes]
    files = [_filtered_png(image, rng.randint(0, 5, image.shape[0])) for image in images]
    got = decode_pngs([files[0], b"no image", *files[1:]])
    assert isinstance(got.pop(1), PngError)
    for image, (decoded, channels) in zip(images, got):
        assert channels == image.shape[2]
        assert (decoded == (np.repeat(image, 3, axis=2) if channels == 1 else image[..., :3])).all()
    with pytest.raises(PngError):
        decode_png(_filtered_png(images[0], [0] * 6).replace(b"IDAT", b"IDAX"))


def test_global_rank_matches_sorted_order(spark):
    rows = [(f"k{i % 37}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, v long")
    ranked = sampling.global_rank(df, [F.col("key"), F.col("v").desc()], partitions=7).collect()
    want = sorted(rows, key=lambda r: (r[0], -r[1]))
    got = sorted(ranked, key=lambda r: r.row_rank)
    assert [r.row_rank for r in got] == list(range(1, 501))
    assert [(r.key, r.v) for r in got] == want
