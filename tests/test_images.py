"""PNG decoding, resampling, hashing and image features against direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from astrolake.operators.images import image_features, top_class, undecodable
from astrolake.operators.png import UndecodableImage, decode_png
from astrolake.operators.resample import perceptual_hash, resize, weights
from png_writer import encode_png

RNG = np.random.default_rng(7)


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (0, 1, 2, 3, 4)])
def test_rgb_round_trip_every_filter(filters):
    img = RNG.integers(0, 256, (9, 13, 3), dtype=np.uint8)
    assert np.array_equal(decode_png(encode_png(img, 2, filters)), img)


def test_grey_alpha_and_palette():
    grey = RNG.integers(0, 256, (5, 7, 1), dtype=np.uint8)
    assert np.array_equal(decode_png(encode_png(grey, 0, (4,))), np.repeat(grey, 3, axis=2))
    rgba = RNG.integers(0, 256, (6, 4, 4), dtype=np.uint8)
    assert np.array_equal(decode_png(encode_png(rgba, 6, (3,))), rgba[..., :3])
    ga = RNG.integers(0, 256, (3, 3, 2), dtype=np.uint8)
    assert np.array_equal(decode_png(encode_png(ga, 4)), np.repeat(ga[..., :1], 3, axis=2))
    pal = RNG.integers(0, 256, (4, 3), dtype=np.uint8)
    idx = RNG.integers(0, 4, (5, 5, 1), dtype=np.uint8)
    assert np.array_equal(decode_png(encode_png(idx, 3, palette=pal)), pal[idx[..., 0]])


def test_truncated_and_garbage_are_rejected():
    data = encode_png(RNG.integers(0, 256, (8, 8, 3), dtype=np.uint8), 2)
    for bad in (b"", data[:-6], data[: len(data) // 2], b"not an image at all",
                data[:40] + bytes([data[40] ^ 0xFF]) + data[41:]):
        with pytest.raises(UndecodableImage):
            decode_png(bad)


def test_resize_weights_are_normalised():
    for a, b in ((12, 32), (43, 32), (96, 7), (1, 5)):
        for kind in ("bicubic", "lanczos", "bilinear"):
            assert np.allclose(weights(a, b, kind).sum(axis=1), 1.0)


def test_resize_identity_and_constant():
    img = RNG.integers(0, 256, (10, 12, 3), dtype=np.uint8)
    assert np.array_equal(resize(img, 12, 10), img)
    flat = np.full((9, 17, 3), 77, np.uint8)
    assert np.all(resize(flat, 5, 4) == 77)


def test_hash_format_and_stability():
    img = RNG.integers(0, 256, (20, 30, 3), dtype=np.uint8)
    h = perceptual_hash(img)
    assert len(h) == 16 and int(h, 16) >= 0
    assert perceptual_hash(img) == h


def test_top_class_softmax():
    labels, conf = top_class(np.array([[0.0, 0.0], [1000.0, 0.0]]), ["a", "b"])
    assert labels == ["a", "a"] and abs(conf[0] - 0.5) < 1e-12 and conf[1] == 1.0


def test_features_match_direct_computation(spark):
    imgs = [RNG.integers(0, 256, (h, w, 3), dtype=np.uint8) for h, w in ((4, 5), (10, 3), (1, 1))]
    grey = RNG.integers(0, 256, (6, 6, 1), dtype=np.uint8)
    rows = [(f"s3://b/k{i}.png", bytearray(encode_png(im, 2, (i % 5,)))) for i, im in enumerate(imgs)]
    rows.append(("s3://b/grey.JPG", bytearray(encode_png(grey, 0))))
    rows.append(("s3://b/empty.png", bytearray()))
    rows.append(("s3://b/cut.png", bytearray(encode_png(imgs[0], 2)[:30])))
    files = spark.createDataFrame(rows, "path string, content binary").withColumn(
        "length", F.length("content").cast("long"))
    got = {r.path: r for r in image_features(files).collect()}
    for i, im in enumerate(imgs):
        r = got[f"s3://b/k{i}.png"]
        h, w = im.shape[:2]
        assert (r.image_width, r.image_height) == (w, h)
        means = [int(im[..., c].astype(np.int64).sum()) // (h * w) for c in range(3)]
        assert [r.average_color_r, r.average_color_g, r.average_color_b] == means
        assert r.image_hash == perceptual_hash(im)
        assert r.classification is None and r.reason is None
    g = got["s3://b/grey.JPG"]
    assert g.average_color_r == g.average_color_g == g.average_color_b
    assert got["s3://b/empty.png"].reason == "empty"
    assert got["s3://b/cut.png"].reason == "undecodable"
    assert got["s3://b/cut.png"].image_width is None
    bad = {r.path: r.reason for r in undecodable(files).collect()}
    assert bad == {"s3://b/empty.png": "empty", "s3://b/cut.png": "undecodable"}


def test_average_colour_floors():
    img = np.array([[[0, 0, 0], [255, 255, 1]]], np.uint8)
    sums = img.reshape(-1, 3).sum(axis=0) // 2
    assert list(sums) == [127, 127, 0]


def test_interlaced_round_trip():
    from png_writer import encode_png_interlaced

    for h, w in ((1, 1), (5, 3), (9, 13), (16, 16)):
        img = RNG.integers(0, 256, (h, w, 3), dtype=np.uint8)
        assert np.array_equal(decode_png(encode_png_interlaced(img)), img), (h, w)
