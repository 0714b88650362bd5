"""A small PNG codec on zlib and NumPy, run inside Arrow-batched tasks.

The decoder is strict: a file is decodable only when the signature, every
chunk CRC, the header, a complete zlib stream of exactly the expected size and
the closing IEND chunk are all present. Grey is copied to three channels and
alpha is dropped without blending, as an RGB conversion does.

Supported: colour types grey, grey+alpha, RGB, RGBA and palette; bit depths
1, 2, 4, 8 and 16 (16-bit keeps the high byte); all five scanline filters; Adam7
interlacing. Other formats raise :class:`PngError`.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel of each colour type.
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Source channel count reported for each colour type (palette counts as RGB).
_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}
_ALLOWED_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes as (x start, y start, x step, y step).
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))
# Scanline bytes that are unfiltered together.
TOGETHER_BYTES = 16 << 20


class PngError(ValueError):
    """The bytes are not a complete, decodable PNG image."""


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    end = len(data)
    while True:
        if pos + 8 > end:
            raise PngError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise PngError("truncated chunk")
        body = data[pos + 8:body_end]
        (crc,) = struct.unpack(">I", data[body_end:body_end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PngError("bad chunk CRC")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = body_end + 4


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the scanline filters of ``(images, height, 1 + stride)`` bytes of equally shaped images.

    Each pixel needs its left, upper and upper-left neighbours, so all pixels of
    one anti-diagonal can be restored together, for every image at once.
    """
    kinds, data = rows[..., 0], rows[..., 1:]
    if not kinds.any():
        return data
    count, height, stride = data.shape
    width = stride // bpp
    # Pixels of all images side by side, with a zero row above and a zero column at the left.
    grid = np.zeros((height + 1, width + 1, count, bpp), dtype=np.int16)
    grid[1:, 1:] = data.reshape(count, height, width, bpp).transpose(1, 2, 0, 3)
    flat = grid.reshape(-1, count, bpp)
    by_row = kinds.T[..., None]
    sub, up, average, paeth = ((by_row == kind).astype(np.int16) for kind in (1, 2, 3, 4))
    for diagonal in range(height + width - 1):
        first, last = max(0, diagonal - width + 1), min(height - 1, diagonal)
        # The next pixel of a diagonal is one row down and one column back.
        start = (first + 1) * (width + 1) + diagonal - first + 1
        stop = start + (last - first) * width + 1
        here = flat[start:stop:width]
        left = flat[start - 1:stop - 1:width]
        above = flat[start - width - 1:stop - width - 1:width]
        corner = flat[start - width - 2:stop - width - 2:width]
        to_left, to_above = np.abs(above - corner), np.abs(left - corner)
        to_corner = np.abs(left + above - 2 * corner)
        nearest = np.where(
            (to_left <= to_above) & (to_left <= to_corner), left, np.where(to_above <= to_corner, above, corner)
        )
        y = slice(first, last + 1)
        guess = sub[y] * left + up[y] * above + average[y] * ((left + above) >> 1) + paeth[y] * nearest
        here[...] = (here + guess) & 0xFF
    return grid[1:, 1:].transpose(2, 0, 1, 3).reshape(count, height, stride).astype(np.uint8)


def _samples(lines: np.ndarray, width: int, depth: int, nsamp: int) -> np.ndarray:
    height = lines.shape[0]
    if depth == 8:
        return lines[:, : width * nsamp].reshape(height, width, nsamp)
    if depth == 16:
        return lines[:, : width * nsamp * 2].reshape(height, width, nsamp, 2)[..., 0]
    bits = np.unpackbits(lines, axis=1)
    per = bits.shape[1] // depth
    groups = bits[:, : per * depth].reshape(height, per, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    values = (groups * weights).sum(axis=2).astype(np.uint8)
    return values[:, : width * nsamp].reshape(height, width, nsamp)


def _to_rgb(samples: np.ndarray, ctype: int, depth: int, palette: np.ndarray | None) -> np.ndarray:
    if ctype == 3:
        idx = samples[..., 0]
        if palette is None or int(idx.max(initial=0)) >= palette.shape[0]:
            raise PngError("palette index out of range")
        return palette[idx]
    if ctype in (0, 4):
        grey = samples[..., 0]
        if depth < 8:
            grey = (grey.astype(np.uint16) * (255 // ((1 << depth) - 1))).astype(np.uint8)
        return np.repeat(grey[..., None], 3, axis=2)
    return samples[..., :3]


class _Scan(NamedTuple):
    """An inflated image: its header values and, for each pass, its place and filtered scanlines."""

    width: int
    height: int
    depth: int
    ctype: int
    palette: np.ndarray | None
    passes: list[tuple[tuple[int, int, int, int], int, np.ndarray]]


def _inflate(data: bytes | None) -> _Scan:
    if data is None or not data.startswith(SIGNATURE):
        raise PngError("not a PNG")
    header = None
    palette = None
    idat = []
    for ctype, body in _chunks(data):
        if header is None:
            if ctype != b"IHDR" or len(body) != 13:
                raise PngError("missing header")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            if len(body) % 3:
                raise PngError("bad palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise PngError("incomplete image")
    width, height, depth, ctype, comp, filt, interlace = header
    if width == 0 or height == 0 or comp != 0 or filt != 0 or interlace not in (0, 1):
        raise PngError("bad header")
    if ctype not in _SAMPLES or depth not in _ALLOWED_DEPTHS[ctype]:
        raise PngError("unsupported format")
    shapes = []
    for place in _ADAM7 if interlace else ((0, 0, 1, 1),):
        x0, y0, dx, dy = place
        columns, lines = len(range(x0, width, dx)), len(range(y0, height, dy))
        if columns and lines:
            shapes.append((place, columns, lines, 1 + (columns * _SAMPLES[ctype] * depth + 7) // 8))
    expected = sum(lines * length for _, _, lines, length in shapes)
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat), expected + 1)
    except zlib.error as exc:
        raise PngError("bad image data") from exc
    if len(raw) != expected or not inflater.eof:
        raise PngError("image data has the wrong size")
    buf = np.frombuffer(raw, dtype=np.uint8)
    passes, pos = [], 0
    for place, columns, lines, length in shapes:
        rows = buf[pos:pos + lines * length].reshape(lines, length)
        if (rows[:, 0] > 4).any():
            raise PngError("bad filter type")
        passes.append((place, columns, rows))
        pos += lines * length
    return _Scan(width, height, depth, ctype, palette, passes)


def decode_pngs(files: list[bytes | None]) -> list[tuple[np.ndarray, int] | PngError]:
    """Decode many files; each gives its RGB array and source channel count, or the error that it raised.

    Scanlines of equal shape are unfiltered together, up to ``TOGETHER_BYTES`` at a time.
    """
    results: list = []
    alike: dict[tuple, list[tuple[int, int]]] = {}
    for i, data in enumerate(files):
        try:
            scan = _inflate(data)
        except PngError as error:
            results.append(error)
            continue
        results.append(scan)
        for j, (_, _, rows) in enumerate(scan.passes):
            bpp = max(1, _SAMPLES[scan.ctype] * scan.depth // 8)
            alike.setdefault((rows.shape, bpp, bool(rows[:, 0].any())), []).append((i, j))
    lines = {}
    for (shape, bpp, _), members in alike.items():
        step = max(1, TOGETHER_BYTES // (shape[0] * shape[1]))
        for start in range(0, len(members), step):
            part = members[start:start + step]
            restored = _unfilter(np.stack([results[i].passes[j][2] for i, j in part]), bpp)
            lines.update(zip(part, restored))
    for i, scan in enumerate(results):
        if isinstance(scan, PngError):
            continue
        image = np.empty((scan.height, scan.width, 3), dtype=np.uint8)
        try:
            for j, ((x0, y0, dx, dy), columns, _) in enumerate(scan.passes):
                samples = _samples(lines.pop((i, j)), columns, scan.depth, _SAMPLES[scan.ctype])
                image[y0::dy, x0::dx] = _to_rgb(samples, scan.ctype, scan.depth, scan.palette)
            results[i] = image, _CHANNELS[scan.ctype]
        except PngError as error:
            results[i] = error
    return results


def decode_png(data: bytes | None) -> tuple[np.ndarray, int]:
    """Decode PNG bytes to a (height, width, 3) uint8 RGB array and the source channel count."""
    (result,) = decode_pngs([data])
    if isinstance(result, PngError):
        raise result
    return result


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a (height, width[, channels]) uint8 array with 1, 3 or 4 channels."""
    arr = np.asarray(pixels, dtype=np.uint8)
    if arr.ndim == 2:
        arr = arr[..., None]
    height, width, channels = arr.shape
    ctype = {1: 0, 3: 2, 4: 6}[channels]
    rows = np.concatenate([np.zeros((height, 1), dtype=np.uint8), arr.reshape(height, width * channels)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", width, height, 8, ctype, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + chunk(b"IEND", b"")
