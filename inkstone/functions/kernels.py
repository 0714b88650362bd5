"""NumPy pixel kernels applied per image inside Arrow-batched Spark tasks.

Images are (height, width, 3) uint8 arrays in row-major RGB order. Tensors are
channels-first float32 arrays flattened to ``c*H*W + y*W + x``.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# Per-channel statistics of the ImageNet training set, the usual normalisation
# for pretrained backbones, and the grey preset (0.5 for every channel).
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)
GREY_MEAN = (0.5, 0.5, 0.5)
GREY_STD = (0.5, 0.5, 0.5)
PRESETS = {"imagenet": (IMAGENET_MEAN, IMAGENET_STD), "grey": (GREY_MEAN, GREY_STD)}

# Integer luma weights (ITU-R BT.601 in 16-bit fixed point).
LUMA_R, LUMA_G, LUMA_B = 19595, 38470, 7471


@lru_cache(maxsize=256)
def resize_weights(in_size: int, out_size: int) -> np.ndarray:
    """(out_size, in_size) triangle-filter weights with half-pixel centres.

    When shrinking, the filter support widens by the scale factor, which
    antialiases; each row sums to 1.
    """
    scale = in_size / out_size
    inputs, outputs = np.arange(in_size) + 0.5, (np.arange(out_size) + 0.5) * scale
    weights = np.clip(1 - np.abs(inputs - outputs[:, None]) / max(scale, 1.0), 0, None)
    return weights / weights.sum(axis=1, keepdims=True)


def resize_bilinear(image: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """Antialiased bilinear resize to (out_h, out_w, 3), rounded to the nearest byte.

    Two separable passes for each channel, each a matrix product with the weight matrix.
    Equal channels are resized once.
    """
    h, w, c = image.shape
    if (h, w) == (out_h, out_w):
        return image.copy()
    wy = resize_weights(h, out_h)
    wx = resize_weights(w, out_w)
    out = np.empty((out_h, out_w, c), np.uint8)
    for k in range(c):
        if k and (image[..., k] == image[..., k - 1]).all():
            out[..., k] = plane
            continue
        plane = wy @ image[..., k].astype(np.float64) @ wx.T
        plane += 0.5  # weights sum to 1, so no value leaves the range of bytes
        plane = plane.astype(np.uint8)
        out[..., k] = plane
    return out


def luma(image: np.ndarray) -> np.ndarray:
    """Integer luma ``(19595 R + 38470 G + 7471 B + 32768) >> 16`` as (h, w) uint8."""
    rgb = image.astype(np.uint32)
    value = (LUMA_R * rgb[..., 0] + LUMA_G * rgb[..., 1] + LUMA_B * rgb[..., 2] + 32768) >> 16
    return value.astype(np.uint8)


def grayscale(image: np.ndarray) -> np.ndarray:
    """Luma copied to three channels."""
    return np.repeat(luma(image)[..., None], 3, axis=2)


def to_tensor(image: np.ndarray, mean=IMAGENET_MEAN, std=IMAGENET_STD) -> np.ndarray:
    """Channels-first float32 ``(v / 255 - mean_c) / std_c``, flattened."""
    x = np.ascontiguousarray(image.transpose(2, 0, 1)).astype(np.float32)
    x /= np.float32(255.0)
    x -= np.asarray(mean, dtype=np.float32)[:, None, None]
    x /= np.asarray(std, dtype=np.float32)[:, None, None]
    return x.reshape(-1)


def denormalize(tensor: np.ndarray, channels: int, mean=IMAGENET_MEAN, std=IMAGENET_STD) -> np.ndarray:
    """``clamp(x * std_c + mean_c, 0, 1)`` in the same channels-first layout."""
    t = np.asarray(tensor, dtype=np.float32).reshape(channels, -1)
    m = np.asarray(mean, dtype=np.float32)[:, None]
    s = np.asarray(std, dtype=np.float32)[:, None]
    return np.clip(t * s + m, 0.0, 1.0).reshape(-1)


def tensor_to_image(tensor: np.ndarray, height: int, width: int) -> np.ndarray:
    """Channels-first [0, 1] floats to interleaved bytes ``floor(255 x)``."""
    t = np.asarray(tensor, dtype=np.float32).reshape(3, height, width)
    return np.clip(np.floor(t * np.float32(255.0)), 0, 255).astype(np.uint8).transpose(1, 2, 0).copy()


def rotate_nearest(image: np.ndarray, angle_deg: float, fill=(0, 0, 0)) -> np.ndarray:
    """Rotate counter-clockwise about the centre; nearest neighbour, same size.

    Each output pixel centre is mapped back through the inverse rotation and
    takes the input pixel it falls in, or ``fill`` outside the image.
    """
    if angle_deg == 0:
        return image.copy()
    h, w, c = image.shape
    theta = math.radians(angle_deg)
    cos_t, sin_t = math.cos(theta), math.sin(theta)
    px, py = np.arange(w) + 0.5 - w / 2.0, (np.arange(h) + 0.5 - h / 2.0)[:, None]
    src_x = cos_t * px - sin_t * py + w / 2.0
    src_y = sin_t * px + cos_t * py + h / 2.0
    inside = (src_x >= 0) & (src_x < w) & (src_y >= 0) & (src_y < h)
    # The fill stands behind the last pixel.
    source = np.where(inside, src_y.astype(np.int32) * w + src_x.astype(np.int32), h * w)
    pixels = np.concatenate([image.reshape(-1, c), np.asarray([fill], dtype=np.uint8)]).view(f"V{c}")[:, 0]
    return pixels.take(source).view(np.uint8).reshape(h, w, c)


def translate(image: np.ndarray, dx: int, dy: int, fill=(0, 0, 0)) -> np.ndarray:
    """Output (x, y) takes input (x - dx, y - dy), or ``fill`` outside."""
    h, w, _ = image.shape
    out = np.empty_like(image)
    out[:] = fill[0] if len(set(fill)) == 1 else np.asarray(fill, dtype=np.uint8)
    x_lo, x_hi = max(dx, 0), min(w + dx, w)
    y_lo, y_hi = max(dy, 0), min(h + dy, h)
    if x_lo < x_hi and y_lo < y_hi:
        out[y_lo:y_hi, x_lo:x_hi] = image[y_lo - dy:y_hi - dy, x_lo - dx:x_hi - dx]
    return out


def round_half_even(x: float) -> int:
    """Nearest integer, halves to even (Python's ``round``)."""
    return int(round(x))


def uniform_int(u: float, low: int, high: int) -> int:
    """Map a uniform draw in [0, 1) to an integer in [low, high], both inclusive."""
    return int(low + math.floor(u * (high - low + 1)))


def _map_bytes(image: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The image with each byte replaced by its entry of ``values``, rounded and clamped."""
    table = np.clip(np.floor(values + 0.5), 0, 255).astype(np.uint8).tobytes()
    return np.frombuffer(bytearray(image.tobytes()).translate(table), np.uint8).reshape(image.shape)


def adjust_brightness(image: np.ndarray, factor: float) -> np.ndarray:
    return _map_bytes(image, np.arange(256) * np.float64(factor))


def adjust_contrast(image: np.ndarray, factor: float) -> np.ndarray:
    """Blend with the mean integer luma of the image, rounded to an integer."""
    mean = int(luma(image).mean() + 0.5)
    return _map_bytes(image, (np.arange(256.0) - mean) * factor + mean)


def color_jitter(image: np.ndarray, brightness: float, contrast: float, order: str) -> np.ndarray:
    """Brightness then contrast for order 'bc', the other way round for 'cb'."""
    out = image
    for step in order:
        out = adjust_brightness(out, brightness) if step == "b" else adjust_contrast(out, contrast)
    return out if out is not image else image.copy()


def paint_segments(canvas: np.ndarray, x0, y0, x1, y1, radius) -> None:
    """Set to 0 every canvas pixel whose centre lies within ``radius`` of a segment.

    Arguments are equal-length arrays; a segment with equal ends is a dot. Only
    the bounding box of each segment is examined.
    """
    height, width = canvas.shape
    for ax, ay, bx, by, r in zip(x0, y0, x1, y1, radius):
        lo_x = max(int(math.floor(min(ax, bx) - r)) - 1, 0)
        hi_x = min(int(math.ceil(max(ax, bx) + r)) + 1, width)
        lo_y = max(int(math.floor(min(ay, by) - r)) - 1, 0)
        hi_y = min(int(math.ceil(max(ay, by) + r)) + 1, height)
        if lo_x >= hi_x or lo_y >= hi_y:
            continue
        ys, xs = np.mgrid[lo_y:hi_y, lo_x:hi_x]
        px = xs + 0.5
        py = ys + 0.5
        vx, vy = bx - ax, by - ay
        length2 = vx * vx + vy * vy
        if length2 > 0:
            t = np.clip(((px - ax) * vx + (py - ay) * vy) / length2, 0.0, 1.0)
        else:
            t = 0.0
        dx = px - (ax + t * vx)
        dy = py - (ay + t * vy)
        hit = dx * dx + dy * dy <= r * r
        canvas[lo_y:hi_y, lo_x:hi_x][hit] = 0
