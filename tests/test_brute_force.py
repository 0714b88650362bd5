"""Ingest reports against plain-Python recomputations over the same rows."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkstone.functions.png import PngError, decode_png
from inkstone.operators import labels, sampling
from inkstone.plans import ingest
from inkstone.sources.tables import read_table

WRAPPER = "cleaned_data(50_50)/"
EXTS = {"jpg", "jpeg", "png", "ppm", "bmp", "pgm", "tif", "tiff", "webp"}


def _members(spark, root):
    return read_table(spark, root, "glyph_files").select("file_id", "archive", "member", "content").collect()


def _candidate(member):
    name = member.rsplit("/", 1)[-1]
    flat = "/" not in member or (member.startswith(WRAPPER) and "/" not in member[len(WRAPPER):])
    return flat and len(name) > 1 and "." in name, name


def _accepted(rows):
    out = {}
    for r in rows:
        ok, name = _candidate(r.member)
        label = name.split("_", 1)[0]
        ext = name.rsplit(".", 1)[-1].lower()
        if not ok or label == "" or ext not in EXTS:
            continue
        try:
            decode_png(bytes(r.content))
        except (PngError, ValueError, IndexError):
            continue
        if name not in out or r.file_id < out[name][0]:
            out[name] = (r.file_id, label)
    return out


def test_census_distribution_and_index(spark, sf001):
    accepted = _accepted(_members(spark, sf001))
    per_label = {}
    for _, label in accepted.values():
        per_label[label] = per_label.get(label, 0) + 1
    census = ingest.dataset_census(spark, sf001).first()
    assert (census.classes, census.samples) == (len(per_label), len(accepted))
    assert census.mean_per_class == len(accepted) / len(per_label)
    assert (census.min_per_class, census.max_per_class) == (min(per_label.values()), max(per_label.values()))
    dist = {r.label: r for r in ingest.class_distribution(spark, sf001).collect()}
    for label, n in per_label.items():
        assert dist[label].samples == n
        assert dist[label].rank == 1 + sum(1 for m in per_label.values() if m > n)
        assert abs(dist[label].share - n / len(accepted)) < 1e-12
    order = sorted(per_label, key=lambda s: s.encode("utf-8"))
    index = {r.label: r.class_idx for r in ingest.class_index(spark, sf001).collect()}
    assert index == {lab: i for i, lab in enumerate(order)}


def test_directory_rollup(spark, sf001):
    rows = {(r.archive, r.member) for r in _members(spark, sf001)}
    dirs, files_in, below, subdirs = set(), {}, {}, {}
    for archive, member in rows:
        full = f"{archive}/{member}"
        is_dir = member.endswith("/")
        parts = full.rstrip("/").split("/")
        upto = len(parts) if is_dir else len(parts) - 1
        for k in range(1, upto + 1):
            d = "/".join(parts[:k])
            dirs.add(d)
            if k > 1:
                subdirs.setdefault("/".join(parts[: k - 1]), set()).add(d)
        if not is_dir:
            files_in.setdefault("/".join(parts[:-1]), set()).add(full)
            for k in range(1, len(parts)):
                below.setdefault("/".join(parts[:k]), set()).add(full)
    got = {r.dir: r for r in ingest.directory_rollup(spark, sf001).collect()}
    assert set(got) == dirs
    for d in dirs:
        r = got[d]
        assert r.depth == d.count("/")
        assert r.subdirs == len(subdirs.get(d, ()))
        assert r.files == len(files_in.get(d, ()))
        assert r.total_files == len(below.get(d, ()))


def test_label_unicode_audit(spark, sf001):
    counts = {}
    for r in _members(spark, sf001):
        ok, name = _candidate(r.member)
        if ok:
            label = name.split("_", 1)[0]
            counts[label] = counts.get(label, 0) + 1
    want = {}
    for label, n in counts.items():
        normal = unicodedata.normalize("NFKC", label).strip(labels.WHITE_SPACE)
        if normal != label:
            want[label] = (normal, n, normal in counts)
    got = {r.label: (r.normal, r.samples, r.merges_with_existing) for r in ingest.label_unicode_audit(spark, sf001).collect()}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c", "d"]), min_size=8, max_size=60), st.integers(1, 7))
def test_split_sizes_are_exact_for_any_input(spark, labels_drawn, parts):
    counts = {lab: labels_drawn.count(lab) for lab in set(labels_drawn)}
    rows = [(f"f{i}", lab) for i, lab in enumerate(labels_drawn)]
    df = spark.createDataFrame(rows, "file_name string, label string").repartition(parts)
    out = sampling.random_split_exact(df)
    assert out.filter(F.col("split") == "train").count() == int(len(rows) * 4 // 5)
    assert out.select("file_name").distinct().count() == len(rows)
    if all(n >= 2 for n in counts.values()):
        try:
            split = sampling.stratified_split(df).collect()
        except ValueError:
            return
        n_total = len(rows)
        val = -(-n_total // 5)
        assert sum(1 for r in split if r.split == "val") == val
        for lab, n in counts.items():
            tr = sum(1 for r in split if r.label == lab and r.split == "train")
            base = n * (n_total - val) // n_total
            assert tr in (base, base + 1)
