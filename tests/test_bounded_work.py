"""Tasks hold few images, canvases and logits at once, and pixel kernels keep channels apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from inkstone.functions import kernels
from inkstone.operators import strokes


def test_canvases_are_built_a_few_at_a_time():
    words = [None, [], [{"word": 0, "bits": -1}, {"word": 1, "bits": 1}]] * 100
    kind = pa.list_(pa.struct([("word", pa.int32()), ("bits", pa.int64())]))
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(words, kind)], ["drawing_id", "w"])
    parts = list(strokes.build_canvases([batch], 16))
    assert max(p.num_rows for p in parts) <= strokes.CANVASES
    white, drawn = bytes([255] * 256), bytes(64) + bytes([255] * 63 + [0]) + bytes([255] * 128)
    assert [tuple(r.values()) for p in parts for r in p.to_pylist()] == [(i, drawn if i % 3 == 2 else white, 65 if i % 3 == 2 else 0) for i in range(300)]


def test_channels_are_resized_apart_unless_equal():
    chance = np.random.default_rng(1)
    planes = [chance.integers(0, 256, (9, 13), dtype=np.uint8) for _ in range(2)]
    for pick in ((0, 0, 0), (0, 0, 1), (0, 1, 0), (0, 1, 1)):
        found = kernels.resize_bilinear(np.stack([planes[i] for i in pick], axis=2), 20, 30)
        for c, i in enumerate(pick):
            exact = kernels.resize_weights(9, 30) @ planes[i] @ kernels.resize_weights(13, 20).T
            assert np.abs(found[..., c] - exact).max() <= 0.5 + 1e-9
