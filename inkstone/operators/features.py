"""Image backbones and the fused batch-prediction stage.

A backbone maps an evaluation tensor (3 x H x W, channels first) to a feature
vector. Two are provided:

* ``pooled`` (the weight-free default): the mean of the three channels,
  average-pooled over a ``rows x cols`` grid of equal cells, read row by row;
  the default 4 x 8 grid gives 32 features.
* an ONNX model file: run with ONNX Runtime, loaded once per Python worker and
  cached, fed one Arrow batch of tensors at a time.

Decoding, preprocessing and the backbone share one Arrow-batched stage, so pixels
and tensors never leave the task that decoded them.
"""

from __future__ import annotations

from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from inkstone.operators import images
from inkstone.operators.images import STATUS_OK, decode_many, spread
from inkstone.session import ship_package

GRID = (4, 8)
SIZE = (224, 224)
# Images preprocessed and scored together inside one task.
CHUNK = 64


def pooled_features(tensors: np.ndarray, grid=GRID) -> np.ndarray:
    """(n, 3, H, W) tensors to (n, rows * cols) grid means of the channel mean."""
    n, _, h, w = tensors.shape
    rows, cols = grid
    grey = tensors.mean(axis=1)
    ys = np.linspace(0, h, rows + 1).astype(int)
    xs = np.linspace(0, w, cols + 1).astype(int)
    out = np.empty((n, rows * cols), dtype=np.float64)
    for i in range(rows):
        for j in range(cols):
            out[:, i * cols + j] = grey[:, ys[i]:ys[i + 1], xs[j]:xs[j + 1]].mean(axis=(1, 2))
    return out


@lru_cache(maxsize=4)
def _onnx_session(path: str):
    import onnxruntime as ort

    return ort.InferenceSession(path, providers=["CPUExecutionProvider"])


def backbone(tensors: np.ndarray, model_path: str | None = None) -> np.ndarray:
    """Features of a stack of tensors with the pooled default or an ONNX model."""
    if model_path is None:
        return pooled_features(tensors)
    session = _onnx_session(model_path)
    name = session.get_inputs()[0].name
    out = session.run(None, {name: tensors.astype(np.float32)})[0]
    return out.reshape(len(tensors), -1).astype(np.float64)


def _tensor(res: dict, size, preset: str):
    if res["status"] != STATUS_OK:
        return res["status"], None, None, None
    image = res["image"]
    h, w, _ = image.shape
    return STATUS_OK, w, h, images.eval_tensor(image, size, preset).reshape(3, size[1], size[0])


def extract_features(
    df: DataFrame, keep: list[str], model_path: str | None = None, size=SIZE, preset: str = "imagenet"
) -> DataFrame:
    """Decode ``content``, preprocess and apply the backbone; undecodable rows get NULL features."""
    ship_package(df.sparkSession)
    in_schema = df.select(*keep).schema
    out_schema = T.StructType(
        list(in_schema.fields)
        + [T.StructField("status", T.StringType()), T.StructField("features", T.ArrayType(T.FloatType()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column(batch.schema.get_field_index("content"))
            for start in range(0, batch.num_rows, CHUNK):
                part = contents.slice(start, CHUNK).to_pylist()
                decoded = [_tensor(res, size, preset) for res in decode_many(part)]
                ok = [i for i, d in enumerate(decoded) if d[3] is not None]
                feats = [None] * len(part)
                if ok:
                    f = backbone(np.stack([decoded[i][3] for i in ok]), model_path)
                    for k, i in enumerate(ok):
                        feats[i] = f[k].astype(np.float32)
                cols = [batch.column(batch.schema.get_field_index(k)).slice(start, len(part)) for k in keep]
                yield pa.RecordBatch.from_arrays(
                    cols + [pa.array([d[0] for d in decoded], pa.string()),
                            pa.array([None if v is None else v.tolist() for v in feats], pa.list_(pa.float32()))],
                    names=keep + ["status", "features"],
                )

    return spread(df.select(*list(dict.fromkeys(keep + ["content"])))).mapInArrow(run, out_schema)
