"""Image operators: decode, pixel transforms and tensors as Arrow-batched maps.

Each operator is one ``mapInArrow`` stage: rows stay in their partitions (no
shuffle), Arrow moves whole batches between the JVM and Python, and the NumPy
kernels in :mod:`inkstone.functions.kernels` work on one image at a time.
Output batches are cut to a bounded number of rows, because a 3 x 224 x 224
float tensor is 600 kB.

Random augmentation parameters are ordinary columns computed in the JVM from a
seeded hash of (seed, purpose, file_id, epoch), so a retried task redraws the
same image and the parameters can be reported next to the result.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstone.functions import kernels
from inkstone.functions.hashing import seeded_between, seeded_int, seeded_uniform
from inkstone.functions.png import PngError, decode_pngs
from inkstone.session import ship_package

# Rows per output Arrow batch for pixel and tensor columns.
OUTPUT_ROWS = 64

STATUS_OK, STATUS_EMPTY, STATUS_CORRUPT = "ok", "empty", "corrupt"


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    mapping = {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.FloatType: pa.float32(),
        T.StringType: pa.string(),
        T.BinaryType: pa.binary(),
        T.BooleanType: pa.bool_(),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
    }
    for k, v in mapping.items():
        if isinstance(dtype, k):
            return v
    if isinstance(dtype, T.ArrayType):
        return pa.list_(_arrow_type(dtype.elementType))
    raise TypeError(f"no Arrow type for {dtype}")


def _to_arrow(values: list, typ: pa.DataType) -> pa.Array:
    """Build an Arrow array; lists of NumPy vectors go through one flat buffer."""
    if pa.types.is_list(typ) and any(isinstance(v, np.ndarray) for v in values):
        value_type = typ.value_type
        np_type = value_type.to_pandas_dtype()
        lengths = np.array([0 if v is None else len(v) for v in values], dtype=np.int32)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        parts = [np.asarray(v, dtype=np_type) for v in values if v is not None]
        flat = np.concatenate(parts) if parts else np.zeros(0, dtype=np_type)
        mask = pa.array([v is None for v in values])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=value_type), mask=mask)
    return pa.array(values, type=typ)


def _passthrough(batch: pa.RecordBatch, names: list[str], rows: slice) -> list[pa.Array]:
    return [batch.column(batch.schema.get_field_index(n)).slice(rows.start, rows.stop - rows.start) for n in names]


def map_images(
    df: DataFrame,
    keep: list[str],
    fn: Callable[[dict], dict],
    inputs: list[str],
    outputs: T.StructType,
    out_rows: int = OUTPUT_ROWS,
    encoded: str | None = None,
) -> DataFrame:
    """Apply ``fn`` row by row inside Arrow batches.

    ``fn`` receives a dict of the ``inputs`` values and returns a dict with the
    ``outputs`` fields; ``keep`` columns pass through unchanged (zero-copy).
    ``encoded`` names an input of image files: ``fn`` gets what ``decode_many``
    returns for each instead of its bytes.
    """
    in_schema = df.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + list(outputs.fields))
    arrow_fields = [pa.field(f.name, _arrow_type(f.dataType)) for f in outputs.fields]
    out_names = [f.name for f in outputs.fields]
    cols = list(dict.fromkeys(keep + inputs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, out_rows):
                stop = min(start + out_rows, batch.num_rows)
                columns = _passthrough(batch, inputs, slice(start, stop))
                values = {name: column.to_pylist() for name, column in zip(inputs, columns)}
                if encoded:
                    values[encoded] = decode_many(values[encoded])
                results = {name: [] for name in out_names}
                for i in range(stop - start):
                    res = fn({k: v[i] for k, v in values.items()})
                    for name in out_names:
                        results[name].append(res.get(name))
                arrays = _passthrough(batch, keep, slice(start, stop))
                arrays += [_to_arrow(results[f.name], f.type) for f in arrow_fields]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + out_names)

    ship_package(df.sparkSession)
    return spread(df.select(*cols)).mapInArrow(run, out_schema)


def map_image_versions(
    df: DataFrame,
    keep: list[str],
    fn: Callable[[dict], Iterator[dict]],
    inputs: list[str],
    outputs: T.StructType,
    encoded: str,
    out_rows: int = OUTPUT_ROWS,
) -> DataFrame:
    """Any number of rows for each image: ``fn`` yields the ``outputs`` fields of one version after the other.

    An image is decoded once for all its versions. Otherwise as ``map_images``.
    """
    out_schema = T.StructType(list(df.select(*keep).schema.fields) + list(outputs.fields))
    types = [_arrow_type(f.dataType) for f in outputs.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, out_rows):
                part = batch.slice(start, out_rows)
                rows = part.select(inputs).to_pylist()
                for row, found in zip(rows, decode_many([r[encoded] for r in rows])):
                    row[encoded] = found
                source, made = [], []
                for i, row in enumerate(rows):
                    for version in fn(row):
                        source.append(i)
                        made.append(version)
                        if len(made) == out_rows:
                            yield together(part, source, made)
                            source, made = [], []
                if made:
                    yield together(part, source, made)

    def together(part: pa.RecordBatch, source: list[int], made: list[dict]) -> pa.RecordBatch:
        same = part.select(keep).take(pa.array(source))
        new = [_to_arrow([m.get(f.name) for m in made], t) for f, t in zip(outputs.fields, types)]
        return pa.RecordBatch.from_arrays([*same.columns, *new], names=out_schema.names)

    ship_package(df.sparkSession)
    return df.select(*dict.fromkeys(keep + inputs)).mapInArrow(run, out_schema)


#: Bytes that Spark reads in one scan task by default.
SCAN_PARTITION_BYTES = 128 << 20


def spread(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Deal out small inputs evenly over all task slots.

    Per-row pixel work is CPU-bound; a small input stored in one file would
    otherwise run in a single task. Inputs that fill a scan partition for each
    slot keep their partitioning. The size is the optimizer's estimate for
    ``source``, by default ``df``, so nothing runs to find it. After a join that estimate
    is far too high; name the table that the images come from then.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    size = int((df if source is None else source)._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return df.repartition(slots * 2) if size < slots * SCAN_PARTITION_BYTES else df


def decode_many(contents: list[bytes | None]) -> list[dict]:
    """Decode the bytes of members; each one's status is 'empty', 'corrupt' or 'ok'."""
    found = []
    for content, result in zip(contents, decode_pngs(contents)):
        if not content:
            found.append({"status": STATUS_EMPTY})
        elif isinstance(result, PngError):
            found.append({"status": STATUS_CORRUPT})
        else:
            image, channels = result
            height, width, _ = image.shape
            found.append({"status": STATUS_OK, "width": width, "height": height, "channels": channels, "image": image})
    return found


DECODE_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
]


def decode_images(
    df: DataFrame,
    keep: list[str],
    content: str = "content",
    pixels: bool = True,
    blank: bool = False,
) -> DataFrame:
    """Decode a binary column to RGB rasters.

    Adds status, width, height, channels, and optionally ``pixels`` (row-major
    interleaved RGB bytes) and ``blank`` (every R, G and B value is 255; alpha
    ignored). Without ``pixels`` the stage only validates and measures, so
    later shuffles carry no pixel data.
    """
    fields = list(DECODE_FIELDS)
    if pixels:
        fields.append(T.StructField("pixels", T.BinaryType()))
    if blank:
        fields.append(T.StructField("blank", T.BooleanType()))

    def fn(row: dict) -> dict:
        res = row[content]
        image = res.pop("image", None)
        if image is not None:
            if pixels:
                res["pixels"] = image.tobytes()
            if blank:
                res["blank"] = bool((image == 255).all())
        return res

    return map_images(df, keep, fn, [content], T.StructType(fields), encoded=content)


def _image(row: dict) -> np.ndarray:
    return np.frombuffer(row["pixels"], dtype=np.uint8).reshape(row["height"], row["width"], 3)


PIXEL_FIELDS = T.StructType(
    [
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
    ]
)


def _image_out(image: np.ndarray) -> dict:
    h, w, _ = image.shape
    return {"width": w, "height": h, "pixels": image.tobytes()}


def resize_images(df: DataFrame, keep: list[str], width: int = 224, height: int = 224) -> DataFrame:
    """Antialiased bilinear resize of ``pixels`` to a fixed size."""
    return map_images(
        df, keep, lambda r: _image_out(kernels.resize_bilinear(_image(r), width, height)),
        ["pixels", "width", "height"], PIXEL_FIELDS,
    )


def grayscale_images(df: DataFrame, keep: list[str]) -> DataFrame:
    """Integer luma copied to three channels."""
    return map_images(
        df, keep, lambda r: _image_out(kernels.grayscale(_image(r))), ["pixels", "width", "height"], PIXEL_FIELDS
    )


TENSOR_FIELDS = T.StructType(
    [
        T.StructField("channels", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("tensor", T.ArrayType(T.FloatType())),
    ]
)


def eval_tensor(image: np.ndarray, size=(224, 224), preset: str = "imagenet") -> np.ndarray:
    """Evaluation preprocessing of one image: resize, [grey,] scale and normalise."""
    out = kernels.resize_bilinear(image, size[0], size[1])
    if preset == "grey":
        out = kernels.grayscale(out)
    mean, std = kernels.PRESETS[preset]
    return kernels.to_tensor(out, mean, std)


def eval_tensors(df: DataFrame, keep: list[str], size=(224, 224), preset: str = "imagenet") -> DataFrame:
    """Deterministic evaluation tensors from decoded ``pixels`` (one fused stage)."""

    def fn(r: dict) -> dict:
        t = eval_tensor(_image(r), size, preset)
        return {"channels": 3, "height": size[1], "width": size[0], "tensor": t}

    return map_images(df, keep, fn, ["pixels", "width", "height"], TENSOR_FIELDS)


def denormalize_tensors(df: DataFrame, keep: list[str], preset: str = "imagenet") -> DataFrame:
    """``clamp(x * std + mean, 0, 1)`` per channel, same layout."""
    mean, std = kernels.PRESETS[preset]

    def fn(r: dict) -> dict:
        t = kernels.denormalize(np.asarray(r["tensor"], dtype=np.float32), r["channels"], mean, std)
        return {"channels": r["channels"], "height": r["height"], "width": r["width"], "tensor": t}

    return map_images(df, keep, fn, ["tensor", "channels", "height", "width"], TENSOR_FIELDS)


def tensors_to_images(df: DataFrame, keep: list[str]) -> DataFrame:
    """Channels-first [0, 1] tensors to interleaved bytes ``floor(255 x)``."""

    def fn(r: dict) -> dict:
        img = kernels.tensor_to_image(np.asarray(r["tensor"], dtype=np.float32), r["height"], r["width"])
        return _image_out(img)

    return map_images(df, keep, fn, ["tensor", "height", "width"], PIXEL_FIELDS)


# ---- augmentation parameters (JVM-side, seeded per file and epoch) ----


def with_epochs(df: DataFrame, epochs) -> DataFrame:
    """One copy of each row per epoch: an int for 0..n-1, or a list of epochs."""
    seq = list(range(int(epochs))) if isinstance(epochs, int) else [int(e) for e in epochs]
    return df.withColumn("epoch", F.explode(F.array(*[F.lit(e) for e in seq]))).withColumn(
        "epoch", F.col("epoch").cast("int")
    )


def rotation_angle(seed: int, max_degrees: float = 10.0):
    return seeded_between(seed, "rotate", -max_degrees, max_degrees, F.col("file_id"), F.col("epoch"))


def translation(seed: int, fraction: float = 0.1):
    mx = F.round(F.col("width") * F.lit(fraction)).cast("int")
    my = F.round(F.col("height") * F.lit(fraction)).cast("int")
    dx = seeded_int(seed, "shift_x", -mx, mx, F.col("file_id"), F.col("epoch"))
    dy = seeded_int(seed, "shift_y", -my, my, F.col("file_id"), F.col("epoch"))
    return dx, dy


def jitter_params(seed: int, strength: float = 0.2):
    b = seeded_between(seed, "brightness", 1 - strength, 1 + strength, F.col("file_id"), F.col("epoch"))
    c = seeded_between(seed, "contrast", 1 - strength, 1 + strength, F.col("file_id"), F.col("epoch"))
    order = F.when(seeded_uniform(seed, "jitter_order", F.col("file_id"), F.col("epoch")) < 0.5, F.lit("bc")).otherwise(
        F.lit("cb")
    )
    return b, c, order


def rotate_images(df: DataFrame, keep: list[str], angle_col: str = "angle") -> DataFrame:
    return map_images(
        df, keep, lambda r: _image_out(kernels.rotate_nearest(_image(r), r[angle_col])),
        ["pixels", "width", "height", angle_col], PIXEL_FIELDS,
    )


def translate_images(df: DataFrame, keep: list[str]) -> DataFrame:
    return map_images(
        df, keep, lambda r: _image_out(kernels.translate(_image(r), r["dx"], r["dy"])),
        ["pixels", "width", "height", "dx", "dy"], PIXEL_FIELDS,
    )


def jitter_images(df: DataFrame, keep: list[str]) -> DataFrame:
    return map_images(
        df, keep,
        lambda r: _image_out(kernels.color_jitter(_image(r), r["brightness"], r["contrast"], r["order"])),
        ["pixels", "width", "height", "brightness", "contrast", "order"], PIXEL_FIELDS,
    )


def train_tensor(row: dict, size=(224, 224), preset: str = "imagenet") -> np.ndarray:
    """Training preprocessing of one image with its drawn parameters."""
    img = kernels.resize_bilinear(_image(row), size[0], size[1])
    img = kernels.rotate_nearest(img, row["angle"])
    img = kernels.translate(img, row["dx"], row["dy"])
    img = kernels.color_jitter(img, row["brightness"], row["contrast"], row["order"])
    mean, std = kernels.PRESETS[preset]
    return kernels.to_tensor(img, mean, std)


def with_train_params(df: DataFrame, seed: int, size=(224, 224)) -> DataFrame:
    """Draw rotation, shift (on the resized size) and jitter for each (file, epoch)."""
    sized = df.withColumn("_w", F.lit(size[0])).withColumn("_h", F.lit(size[1]))
    mx = F.round(F.col("_w") * F.lit(0.1)).cast("int")
    my = F.round(F.col("_h") * F.lit(0.1)).cast("int")
    b, c, order = jitter_params(seed)
    return sized.select(
        "*",
        rotation_angle(seed).alias("angle"),
        seeded_int(seed, "shift_x", -mx, mx, F.col("file_id"), F.col("epoch")).alias("dx"),
        seeded_int(seed, "shift_y", -my, my, F.col("file_id"), F.col("epoch")).alias("dy"),
        b.alias("brightness"),
        c.alias("contrast"),
        order.alias("order"),
    ).drop("_w", "_h")


def train_tensors(df: DataFrame, keep: list[str], size=(224, 224), preset: str = "imagenet") -> DataFrame:
    """Fused training preprocessing: resize, rotate, shift, jitter, normalise."""
    out = T.StructType([T.StructField("tensor", T.ArrayType(T.FloatType()))])
    return map_images(
        df, keep, lambda r: {"tensor": train_tensor(r, size, preset)},
        ["pixels", "width", "height", "angle", "dx", "dy", "brightness", "contrast", "order"], out,
    )
