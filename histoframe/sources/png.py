"""PNG bytes to RGB arrays with NumPy and zlib, for use inside Spark tasks.

Spark's image source reads files, while the patch table stores the bytes in a column, so tasks decode
them here, many at a time: row filters are undone for all images of one shape together. Every chunk's
CRC is checked, the stream must end with IEND and the inflated data must have exactly the expected
length; anything else is a :class:`PNGError`.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type (grey, RGB, palette, grey+alpha, RGBA).
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bits per sample that each colour type allows.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# First column, first row, column step and row step of the seven passes of an interlaced image.
PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


class PNGError(ValueError):
    """The bytes are not a complete, valid PNG image."""


@dataclass
class Stored:
    """An image with its row filters still applied; ``passes`` pairs each grid with its filtered rows."""

    width: int
    height: int
    depth: int
    colour: int
    palette: np.ndarray | None
    passes: list[tuple[tuple[int, int, int, int], np.ndarray]]


def _chunks(data: bytes):
    if data[:8] != SIGNATURE:
        raise PNGError("bad signature")
    pos = 8
    while True:
        if pos + 8 > len(data):
            raise PNGError("truncated before IEND")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > len(data):
            raise PNGError("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[end - 4:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PNGError(f"bad CRC in {ctype!r}")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


def _inflated(data: bytes, length: int) -> np.ndarray:
    """The ``length`` bytes that ``data`` must inflate to; never holds more than one byte beyond them."""
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(data, length + 1)
    except zlib.error as exc:
        raise PNGError(f"bad image data: {exc}") from exc
    if len(raw) != length:
        raise PNGError("image data has the wrong length")
    if not inflater.eof:
        raise PNGError("image data stream is incomplete")
    return np.frombuffer(raw, np.uint8)


def read_png(data: bytes) -> Stored:
    """Check the chunks of one PNG and inflate its rows."""
    chunks = list(_chunks(data))
    if chunks[0][0] != b"IHDR" or len(chunks[0][1]) != 13:
        raise PNGError("no valid header")
    width, height, depth, colour, packing, filtering, interlace = struct.unpack(">IIBBBBB", chunks[0][1])
    if depth not in DEPTHS.get(colour, ()) or not width or not height or packing or filtering or interlace > 1:
        raise PNGError("unsupported header")
    palette = next((body for kind, body in chunks if kind == b"PLTE"), None)
    if palette is not None and (len(palette) % 3 or not 3 <= len(palette) <= 768):
        raise PNGError("malformed palette")
    if colour == 3 and palette is None:
        raise PNGError("palette image without PLTE")

    grids = []
    for x, y, right, down in PASSES if interlace else [(0, 0, 1, 1)]:
        columns, rows = -(-(width - x) // right), -(-(height - y) // down)
        if columns > 0 and rows > 0:
            grids.append(((x, y, right, down), rows, 1 + (columns * depth * CHANNELS[colour] + 7) // 8))
    raw = _inflated(b"".join(body for kind, body in chunks if kind == b"IDAT"), sum(r * b for _, r, b in grids))
    passes, at = [], 0
    for grid, rows, row_bytes in grids:
        lines = raw[at:at + rows * row_bytes].reshape(rows, row_bytes)
        if lines[:, 0].max() > 4:
            raise PNGError("unknown filter")
        passes.append((grid, lines))
        at += rows * row_bytes
    colours = None if palette is None else np.frombuffer(palette, np.uint8).reshape(-1, 3)
    return Stored(width, height, depth, colour, colours, passes)


def unfiltered(lines: np.ndarray, step: int) -> np.ndarray:
    """Undo the row filters of equally shaped images: (image, row, filter and bytes) to (image, row, bytes).

    ``step`` is the number of bytes from a byte to the one it is predicted from on its left.
    """
    images, height, width = lines.shape[0], lines.shape[1], lines.shape[2] - 1
    pixels = lines[:, :, 1:].reshape(images, height, width // step, step)
    # A blank row above and a blank pixel on the left stand for what lies outside an image.
    out = np.zeros((images, height + 1, width // step + 1, step), np.uint8)
    for y in range(height):
        kind, above, row = lines[:, y, 0], out[:, y], out[:, y + 1]
        row[:, 1:] = pixels[:, y]
        left = np.flatnonzero(kind == 1)
        row[left] = np.cumsum(row[left], axis=1, dtype=np.uint8)
        up = np.flatnonzero(kind == 2)
        row[up] += above[up]
        if len(mixed := np.flatnonzero(kind > 2)):
            row[mixed] = _predicted(row[mixed], above[mixed], kind[mixed, None] == 3)
    return out[:, 1:, 1:].reshape(images, height, width)


def _predicted(row: np.ndarray, above: np.ndarray, averaged: np.ndarray) -> np.ndarray:
    """One row of several images whose bytes are predicted from both the left and the row above."""
    row, above = row.astype(np.int16), above.astype(np.int16)
    for x in range(1, row.shape[1]):
        left, up, corner = row[:, x - 1], above[:, x], above[:, x - 1]
        from_left, from_up, from_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((from_left <= from_up) & (from_left <= from_corner), left,
                           np.where(from_up <= from_corner, up, corner))
        row[:, x] = (row[:, x] + np.where(averaged, (left + up) >> 1, nearest)) & 255
    return row.astype(np.uint8)


def _samples(rows: np.ndarray, depth: int, channels: int, columns: int) -> np.ndarray:
    """Rows of bytes as (image, row, column, channel); of 16-bit samples the high byte is kept."""
    if depth < 8:
        bits = np.unpackbits(rows, axis=2)[:, :, :columns * depth]
        rows = bits.reshape(*rows.shape[:2], columns, depth) @ (1 << np.arange(depth)[::-1]).astype(np.uint8)
    elif depth == 16:
        rows = rows[:, :, ::2]
    return rows.reshape(*rows.shape[:2], columns, channels)


def _rgb(image: Stored, samples: np.ndarray) -> np.ndarray:
    """Palette entries looked up, grey copied to all three channels, alpha dropped."""
    if image.colour == 3:
        if samples.max() >= len(image.palette):
            raise PNGError("palette index out of range")
        return image.palette[samples[:, :, 0]]
    if image.colour in (0, 4):
        scale = 255 // ((1 << image.depth) - 1) if image.depth < 8 else 1
        return np.repeat(samples[:, :, :1] * np.uint8(scale), 3, axis=2)
    return samples[:, :, :3]


def decode_pngs(blobs: list[bytes | None]) -> list[np.ndarray | PNGError]:
    """For each PNG its ``(height, width, 3)`` uint8 RGB array, or the error that makes it invalid."""
    found: list = []
    alike: dict[tuple, list] = {}
    for blob in blobs:
        try:
            found.append(read_png(blob or b""))
        except PNGError as exc:
            found.append(exc)
            continue
        image = found[-1]
        canvas = np.empty((image.height, image.width, CHANNELS[image.colour]), np.uint8)
        for grid, lines in image.passes:
            part = canvas[grid[1]::grid[3], grid[0]::grid[2]]
            alike.setdefault((lines.shape, image.depth, part.shape), []).append((lines, part))
        image.passes = canvas
    for (_, depth, (_, columns, channels)), parts in alike.items():
        rows = unfiltered(np.stack([lines for lines, _ in parts]), max(1, depth * channels // 8))
        for (_, part), samples in zip(parts, _samples(rows, depth, channels, columns)):
            part[:] = samples
    for i, image in enumerate(found):
        if isinstance(image, Stored):
            try:
                found[i] = _rgb(image, image.passes)
            except PNGError as exc:
                found[i] = exc
    return found


def decode_png(data: bytes) -> np.ndarray:
    """Decode one PNG to an ``(height, width, 3)`` uint8 RGB array, or raise :class:`PNGError`."""
    (image,) = decode_pngs([data])
    if isinstance(image, PNGError):
        raise image
    return image


def _cubic(x: np.ndarray) -> np.ndarray:
    """Cubic convolution kernel of slope -1/2: 1 at 0, and 0 at every other whole number."""
    x = np.abs(x)
    near, far = 1.5 * x**3 - 2.5 * x**2 + 1, -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2
    return np.select([x < 1, x < 2], [near, far], 0.0)


def _bicubic_weights(n_in: int, n_out: int) -> np.ndarray:
    """What each input pixel adds to each output pixel; the kernel is stretched when the image shrinks."""
    step = n_in / n_out
    centres = (np.arange(n_out) + 0.5) * step
    weights = _cubic((np.arange(n_in) + 0.5 - centres[:, None]) / max(step, 1.0))
    return weights / weights.sum(axis=1, keepdims=True)


def resize_bicubic(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an ``(h, w, 3)`` uint8 image by bicubic interpolation along both axes."""
    down, across = _bicubic_weights(img.shape[0], height), _bicubic_weights(img.shape[1], width)
    resized = np.einsum("yh,hwc,xw->yxc", down, img.astype(np.float64), across, optimize=True)
    return np.clip(np.rint(resized), 0, 255).astype(np.uint8)
