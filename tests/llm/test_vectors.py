"""Vector operators against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstone.llm import negatives, similar_vectors, whitening, zone_blocks
from inkstone.llm.feast import count_below, leading_pairs

SCHEMA = "vec_id long, label int, embedding array<float>, content string"
ODD = [(-1, 1, None), (-2, 1, []), (-3, 1, [0.0] * 8), (-4, 1, [None] + [1.0] * 7), (-5, 1, [math.nan] * 8), (-6, 1, [math.inf] * 8), (-7, None, [0.5] * 8)]


def table(spark, rows):
    return spark.createDataFrame([(i, label, None if v is None else [x if x is None else float(x) for x in v], "x") for i, label, v in rows], SCHEMA)


def clustered(n: int, seed: int = 3) -> list[tuple]:
    """Vectors around a few centres, in two labels, with exact copies, scaled ones and a crowd."""
    chance = np.random.default_rng(seed)
    centres = chance.standard_normal((6, 8))
    rows = [(i, i % 2, np.float32(centres[i % 6] + 0.15 * chance.standard_normal(8)).tolist()) for i in range(n)]
    rows += [(n + i, 0, rows[0][2]) for i in range(5)] + [(n + 9, 0, [2 * x for x in rows[0][2]])]
    return rows + [(n + 20 + i, 1, np.float32(centres[0] * 3 + 0.05 * chance.standard_normal(8)).tolist()) for i in range(60)]


@pytest.mark.parametrize("chunk", [16, 2048])
def test_near_duplicates_match_brute_force(spark, chunk):
    rows = clustered(150)
    links = {i: 0 for i, *_ in rows}
    group = dict(zip(links, links, strict=True))
    for n, (i, label, v) in enumerate(rows):
        for j, other, w in rows[:n]:
            if label == other and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i], links[j] = links[i] + 1, links[j] + 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    # A recall this high leaves no pair of so few out.
    found = similar_vectors.near_duplicate_vectors(table(spark, rows + ODD), chunk=chunk, recall=1 - 1e-9)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert max(links.values()) > 50
    assert got == {i: (links[i], group[i]) for i in links} | {i: (0, i) for i, *_ in ODD}


def test_repeated_rows_are_near_duplicates_and_empty_tables_work(spark):
    one = table(spark, [(5, 1, [1, 2]), (5, 1, [1, 2]), (6, 2, [1, 2]), (7, 1, [1, 2, 0])])
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in similar_vectors.near_duplicate_vectors(one).collect())
    assert got == [(5, 1, 5), (5, 1, 5), (6, 0, 6), (7, 0, 7)]
    assert similar_vectors.near_duplicate_vectors(one.limit(0)).count() == 0


def test_tables_keep_the_recall_at_every_size():
    for n in (1, 10**3, 10**6, 10**12):
        planes, tables = similar_vectors.planes_and_tables(n, 0.98)
        assert 1 - (1 - (1 - math.acos(0.98) / math.pi) ** planes) ** tables >= similar_vectors.RECALL


def test_inertia_counts_and_leading_pairs():
    chance = np.random.default_rng(1)
    a = chance.standard_normal((30, 30))
    values = np.linalg.eigvalsh(a + a.T)
    assert all(count_below(a + a.T, x) == (values < x).sum() for x in chance.uniform(-12, 12, 60))
    for matrix, expected in ((a @ a.T, 8), (np.eye(9), 8), (np.diag([3.0, 3, 3, 1, 0, 0]), 4), (a[:, :2] @ a[:, :2].T, 2), (np.zeros((3, 3)), 0)):
        found, vectors = leading_pairs(matrix, 8)
        assert len(found) == expected
        np.testing.assert_allclose(found, np.linalg.eigvalsh(matrix)[::-1][:expected], rtol=1e-12)
        np.testing.assert_allclose(vectors @ vectors.T, np.eye(expected), atol=1e-12)
        np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11 * max(1, np.abs(matrix).max()))


def test_whitening_matches_a_direct_computation(spark, tmp_path):
    rows = clustered(200)
    # Left out: odd rows but for zeros and the one without a label, and a vector of another length.
    table(spark, rows + ODD + [(-8, 1, [1, 2, 3]), (-9, 1, [1e30] * 8)]).write.parquet(str(tmp_path / "embeddings.parquet"))
    used = rows + [ODD[2], ODD[6]]
    x = np.floor(1024 * np.array([v for _, _, v in used], np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - sums / n) @ turn[:, ::-1] / np.sqrt(values[::-1])
    got = {(r.vec_id, r.component): r for r in whitening.whitened_vectors(spark, str(tmp_path)).collect()}
    assert len(got) == 8 * n
    for k in range(8):
        sign = np.sign(got[0, k + 1].whitened * white[0, k])
        for (i, *_), w, deviation in zip(used, white[:, k], ((n * x - sums) ** 2).sum(1), strict=True):
            r = got[i, k + 1]
            assert (r.n, r.deviation) == (n, deviation) and r.identity_error < 1e-9
            assert r.whitened == pytest.approx(sign * w, abs=1e-8) and r.explained == pytest.approx(values[7 - k] / values.sum(), rel=1e-9)


def test_long_vectors_have_components_too(spark):
    a = np.random.default_rng(2).standard_normal((300, 300))
    values, _ = whitening.eigenpairs(spark, a @ a.T, 4)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(a @ a.T)[::-1][:4], rtol=1e-10)


def test_whitening_without_variance_is_empty(spark, tmp_path):
    for name, rows in (("none", []), ("one", [(1, 1, [1, 2])]), ("odd", ODD[:2])):
        table(spark, rows).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        assert whitening.whitened_vectors(spark, str(tmp_path / name)).collect() == []


def test_deviations_stay_exact_for_large_numbers():
    fitted = whitening.Components(10**6, [10**17, -(10**16)], np.ones(1), np.ones((1, 2)), 1.0)
    expected = (10**6 * 2**40 - 10**17) ** 2 + (5 * 10**6 + 10**16) ** 2
    assert [int(d) for d in whitening.deviations(np.array([[2.0**40, 5.0]]), fitted).to_pylist()] == [expected]


def test_the_curve_goes_from_cell_to_neighbouring_cell():
    for dimensions, bits in ((2, 3), (3, 2), (5, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
        order = sorted(range(len(cells)), key=lambda k: zone_blocks.curve_places(cells, bits)[k].tobytes())
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def brute_negatives(rows: list[tuple], step: int) -> set[tuple]:
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, _, v in rows}
    out = set()
    for a, label, _ in rows:
        if a % step:
            continue
        order = sorted((-int(x[i] @ x[a]), i, other) for i, other, _ in rows if i != a)
        for score, p, _ in [o for o in order if o[2] == label][:5]:
            fit = [(i, -s) for s, i, other in order if other != label and -30 * score <= -100 * s <= -90 * score]
            out |= {(a, p, r + 1, i, -score, s) for r, (i, s) in enumerate(fit[:10])}
    return out


def test_hard_negatives_match_brute_force_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 16)
    monkeypatch.setattr(negatives, "CHUNK", 4)
    rows = clustered(150)
    odd = [r for r in ODD if r[0] != -3]
    given = table(spark, rows + rows[:20] + odd + [(-10, 0, [5e6] * 8), (-20, 0, [1, 1])])
    found = [tuple(r) for r in negatives.hard_negatives(given, F.col("vec_id") % 10 == 0).collect()]
    expected = brute_negatives(rows, 10)
    assert len(found) == len(expected) > 100 and set(found) == expected
    assert negatives.hard_negatives(given.limit(0), F.lit(True)).collect() == []
    # Blocks that point the other way can't hold a score in any window, and are not read.
    stock, chunks = zone_blocks.blocks(given, 16), zone_blocks.blocks(given.where("vec_id = 0"), 4)
    window = F.array(F.struct(F.lit(0).alias("place"), F.lit(10**5).alias("least"), F.lit(10**7).alias("most"))).alias("windows")
    read = negatives.blocks_to_read(chunks.select(F.col("block").alias("chunk"), F.lit("none").alias("label"), "length", F.col("entries").alias("asked"), window), stock)
    assert 0 < read.count() < stock.count()
