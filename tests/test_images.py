"""Image decoding, resampling, statistics and augmentation checks."""

from __future__ import annotations

import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from histoframe.operators import images as I
from histoframe.plans import images as P
from histoframe.sources.png import PNGError, decode_png, decode_pngs


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_png(samples: np.ndarray, color_type: int, palette=None, filters=(0, 1, 2, 3, 4)) -> bytes:
    """Minimal 8-bit PNG writer; row y uses filter filters[y % len(filters)]."""
    h, w = samples.shape[:2]
    ch = samples.shape[2] if samples.ndim == 3 else 1
    rows = samples.reshape(h, w * ch).astype(np.int32)
    raw = bytearray()
    prev = np.zeros(w * ch, np.int32)
    for y in range(h):
        f = filters[y % len(filters)]
        line = rows[y]
        out = []
        for i in range(w * ch):
            a = line[i - ch] if i >= ch else 0
            b = prev[i]
            c = prev[i - ch] if i >= ch else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][f]
            out.append((line[i] - pred) % 256)
        raw.append(f)
        raw.extend(bytes(out))
        prev = line
    body = b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))
    if palette is not None:
        body += _chunk(b"PLTE", bytes(np.asarray(palette, np.uint8).reshape(-1)))
    return body + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b"")


def test_colour_types_decode_to_rgb():
    # Made-up patches of colour (10, 20, 30) in each colour type, and a grey one.
    rgb = np.tile(np.array([10, 20, 30], np.uint8), (5, 4, 1))
    rgba = np.concatenate([rgb, np.full((5, 4, 1), 200, np.uint8)], axis=2)
    pal = np.zeros((5, 4, 1), np.uint8)
    grey = np.full((5, 4, 1), 128, np.uint8)
    assert (decode_png(encode_png(rgb, 2)) == rgb).all()
    assert (decode_png(encode_png(rgba, 6)) == rgb).all()
    assert (decode_png(encode_png(pal, 3, palette=[[10, 20, 30]])) == rgb).all()
    assert (decode_png(encode_png(grey, 0)) == 128).all()


def test_every_filter_round_trips():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, (9, 7, 3), dtype=np.uint8)
    for f in range(5):
        assert (decode_png(encode_png(img, 2, filters=(f,))) == img).all()


@pytest.mark.parametrize("mutate", [
    lambda b: b[:-12],                     # IEND cut off
    lambda b: b[:40],                      # truncated inside the data
    lambda b: b"GIF89a" + b[6:],           # bad signature
    lambda b: b[:33] + bytes([b[33] ^ 1]) + b[34:],  # checksum no longer matches
])
def test_broken_files_are_rejected(mutate):
    data = encode_png(np.zeros((4, 4, 3), np.uint8), 2)
    with pytest.raises(PNGError):
        decode_png(mutate(data))


def test_matches_spark_image_source(spark, tmp_path):
    rng = np.random.default_rng(5)
    imgs = {f"p{i}.png": rng.integers(0, 256, (6, 5, 3), dtype=np.uint8) for i in range(3)}
    for name, img in imgs.items():
        (tmp_path / name).write_bytes(encode_png(img, 2))
    rows = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    for r in rows:
        bgr = np.frombuffer(r.data, np.uint8).reshape(r.height, r.width, r.nChannels)
        ours = decode_png((tmp_path / os.path.basename(r.origin)).read_bytes())
        assert (bgr[:, :, ::-1] == ours).all()


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    return P.image_decode(spark, sf001).cache()


def test_decode_and_quarantine_partition_files(spark, sf001, decoded):
    bad = P.undecodable_images(spark, sf001)
    files = spark.read.parquet(f"{sf001}/image_files.parquet").select("path")
    good = decoded.select("path")
    assert good.join(bad, "path").count() == 0
    assert good.count() + bad.count() == files.count()
    stats = decoded.select(F.min(F.array_min("pixels")).alias("lo"),
                           F.max(F.array_max("pixels")).alias("hi"),
                           F.min(F.size("pixels")).alias("n0"),
                           F.max(F.size("pixels")).alias("n1")).collect()[0]
    assert 0.0 <= stats.lo and stats.hi <= 1.0 and stats.n0 == stats.n1 == 2187


def test_unresized_pixels_are_exact(spark, sf001, decoded):
    row = decoded.where(~F.col("resized")).orderBy("path").limit(1).collect()[0]
    blob = spark.read.parquet(f"{sf001}/image_files.parquet").where(
        F.col("path") == row.path).collect()[0].content
    ref = decode_png(bytes(blob)).reshape(-1) / np.float32(255)
    assert np.array_equal(np.array(row.pixels, np.float32), ref.astype(np.float32))


def test_upscale_formula_and_range(decoded):
    rows = I.upscale_bilinear(decoded.limit(3)).collect()
    src = {r.path: np.array(r.pixels).reshape(27, 27, 3) for r in decoded.limit(3).collect()}
    for r in rows:
        up = np.array(r.pixels64).reshape(64, 64, 3)
        img = src[r.path]
        assert (up.min(axis=(0, 1)) >= img.min(axis=(0, 1)) - 1e-6).all()
        assert (up.max(axis=(0, 1)) <= img.max(axis=(0, 1)) + 1e-6).all()
        for (Y, X) in [(0, 0), (10, 33), (63, 63), (31, 5)]:
            sy = min(max((Y + 0.5) * 27 / 64 - 0.5, 0), 26)
            sx = min(max((X + 0.5) * 27 / 64 - 0.5, 0), 26)
            y0, x0 = int(np.floor(sy)), int(np.floor(sx))
            y1, x1 = min(y0 + 1, 26), min(x0 + 1, 26)
            fy, fx = sy - y0, sx - x0
            want = ((1 - fy) * ((1 - fx) * img[y0, x0] + fx * img[y0, x1])
                    + fy * ((1 - fx) * img[y1, x0] + fx * img[y1, x1]))
            assert np.allclose(up[Y, X], want, atol=1e-5)


@pytest.fixture(scope="module")
def feats(spark, sf001):
    return P.features(spark, sf001).cache()


def test_norm_stats_match_numpy(feats):
    stats = {r.channel: r for r in I.norm_stats(feats).collect()}
    x = np.array([r.features for r in feats.where("split = 'train'").collect()]).reshape(-1, 3)
    for c in range(3):
        assert stats[c].pixel_count == x.shape[0]
        assert stats[c].mean == pytest.approx(x[:, c].mean(), rel=1e-9)
        assert stats[c].std == pytest.approx(x[:, c].std(), rel=1e-6)


def test_standardise_law(feats):
    z = I.standardise(feats)
    tr = np.array([r.z for r in z.where("split = 'train'").collect()])
    assert np.allclose(tr.mean(axis=0), 0, atol=1e-9)
    sd = tr.std(axis=0)
    assert np.allclose(sd[sd > 1e-12], 1, atol=1e-9)


def test_interlaced_image_equals_the_plain_one():
    # A made-up patch stored in seven passes, each with its own row filters.
    rgb = np.random.default_rng(3).integers(0, 256, (27, 27, 3), np.uint8)
    raw = b""
    for x, y, right, down in [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]:
        part = encode_png(rgb[y::down, x::right], 2)
        raw += zlib.decompress(part[part.index(b"IDAT") + 4:-16])
    header = struct.pack(">IIBBBBB", 27, 27, 8, 2, 0, 0, 1)
    blob = (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b""))
    assert (decode_png(blob) == rgb).all()


def test_malformed_files_are_errors_of_their_own():
    # Made-up damage: a header cut short, a palette of four bytes, a palette index out of range, no bytes at all.
    good = encode_png(np.full((3, 3, 3), 7, np.uint8), 2)
    start, end = b"\x89PNG\r\n\x1a\n", _chunk(b"IEND", b"")
    short = start + _chunk(b"IHDR", b"abc") + end
    palette = encode_png(np.zeros((3, 3, 1), np.uint8), 3, palette=[1, 2, 3, 4])
    outside = encode_png(np.full((3, 3, 1), 2, np.uint8), 3, palette=[1, 2, 3])
    found = decode_pngs([short, good, palette, outside, None, b""])
    assert [isinstance(f, PNGError) for f in found] == [True, False, True, True, True, True]
    assert (found[1] == 7).all()


def test_features_decode_only_what_cells_need(spark):
    # Made-up cells and files: one name in two folders whose first file is broken, one file that no cell names.
    png = lambda v: bytearray(encode_png(np.full((27, 27, 3), v, np.uint8), 2))
    files = spark.createDataFrame([("/a/1.png", bytearray(b"broken")), ("/b/1.png", png(51)), ("/a/2.png", png(102)),
                                   ("/a/3.png", bytearray(b"broken"))], "path string, content binary")
    cells = spark.createDataFrame([(1, 1, "main", "train", 0, 0, "1.png"), (3, 1, "main", "train", 0, 0, "3.png")],
                                  I.CELL + ", image_name string")
    (row,) = I.cell_features(cells, files).collect()
    assert row.instance_id == 1 and not row.resized and set(row.features) == {np.float32(0.2)}
