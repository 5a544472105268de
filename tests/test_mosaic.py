"""The nearest-colour join against brute force, and mosaic request handling."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from astrolake.operators.mosaic import (decode_targets, layout, mosaic_tiles, nearest_colours,
                                        ordered_tiles, target_pixels, tile_pool, validate_requests)
from png_writer import encode_png

RNG = np.random.default_rng(11)


def _tiles(spark, rows):
    df = spark.createDataFrame(rows, "source string, id int, r int, g int, b int")
    pool = df.select("source", "id", F.lit(None).cast("date").alias("date"),
                     F.lit(None).cast("string").alias("s3_path"),
                     F.lit(None).cast("string").alias("image_url"),
                     F.col("r").alias("average_color_r"), F.col("g").alias("average_color_g"),
                     F.col("b").alias("average_color_b"),
                     F.lit(None).cast("string").alias("classification"))
    return tile_pool(pool)


def _brute(colours, tiles):
    best = {}
    for c in colours:
        r, g, b = (c >> 16) & 255, (c >> 8) & 255, c & 255
        cands = [((r - tr) ** 2 + (g - tg) ** 2 + (b - tb) ** 2, src, tid)
                 for src, tid, tr, tg, tb in tiles if tr is not None and tg is not None and tb is not None]
        best[c] = min(cands)
    return best


def test_matches_brute_force_sparse_and_dense(spark):
    for n_tiles in (1, 3, 40, 400):
        tiles = [("apod" if i % 3 == 0 else "mars", i + 1, *RNG.integers(0, 256, 3).tolist())
                 for i in range(n_tiles)]
        tiles.append(("mars", 999, None, 5, 5))  # a tile without colour is never chosen
        colours = RNG.integers(0, 1 << 24, 300).tolist() + [0, (1 << 24) - 1]
        got = nearest_colours(spark.createDataFrame([(c,) for c in colours], "rgb int"),
                              _tiles(spark, tiles)).collect()
        want = _brute(colours, tiles)
        assert len(got) == len(set(colours))
        for row in got:
            d2, src, tid = want[row.rgb]
            assert (row.d2, row.source, row.id) == (d2, src, str(tid)), row


def test_saturated_targets_and_a_grey_pool(spark):
    tiles = [("mars", i + 1, i // 2, i // 2, i // 2) for i in range(512)]
    colours = [r << 16 | g << 8 | b for r in (0, 90, 255) for g in (0, 130, 255) for b in (0, 200, 255)]
    got = nearest_colours(spark.createDataFrame([(c,) for c in colours], "rgb int"), _tiles(spark, tiles)).collect()
    assert {r.rgb: (r.d2, r.source, int(r.id)) for r in got} == _brute(colours, tiles)


def test_empty_pool_is_an_error(spark):
    with pytest.raises(ValueError, match="pool is empty"):
        mosaic_tiles(_requests(spark), _tiles(spark, [("mars", 1, None, 0, 0)]))


def test_pixels_of_valid_targets(spark):
    image = RNG.integers(0, 256, (300, 250, 3), dtype=np.uint8)
    rows = [(1, 3, bytearray(encode_png(image, 2))), (2, 0, bytearray(encode_png(image, 2))), (3, 2, None)]
    got = target_pixels(spark.createDataFrame(rows, "request_id long, grid_size int, image binary")).orderBy("idx").collect()
    want = image.reshape(-1, 3).astype(int) @ [1 << 16, 1 << 8, 1]
    assert [(r.request_id, r.idx, r.rgb) for r in got] == [(1, i, c) for i, c in enumerate(want.tolist())]


def test_ties_go_to_smallest_source_then_id(spark):
    tiles = [("mars", 1, 0, 0, 0), ("apod", 2, 20, 0, 0), ("mars", 3, 20, 0, 0), ("apod", 7, 20, 0, 0)]
    got = nearest_colours(spark.createDataFrame([(10 << 16,)], "rgb int"), _tiles(spark, tiles)).first()
    assert (got.source, got.id, got.d2) == ("apod", "2", 100)


def test_no_wraparound(spark):
    tiles = [("mars", 1, 255, 0, 0), ("mars", 2, 9, 0, 0)]
    got = nearest_colours(spark.createDataFrame([(0,)], "rgb int"), _tiles(spark, tiles)).first()
    assert got.id == "2" and got.d2 == 81


def _requests(spark):
    img = RNG.integers(0, 256, (30, 24, 3), dtype=np.uint8)
    grey = RNG.integers(0, 256, (25, 25, 1), dtype=np.uint8)
    good = bytearray(encode_png(img, 2, (4,)))
    rows = [(1, 3, good), (2, 0, good), (3, 129, good), (4, None, good), (5, 2, None),
            (6, 2, bytearray()), (7, 2, good[:50]), (8, 1, bytearray(encode_png(grey, 0)))]
    return spark.createDataFrame(rows, "request_id long, grid_size int, image binary")


def test_validation_reasons(spark):
    got = {r.request_id: (r.valid, r.reason) for r in validate_requests(_requests(spark)).collect()}
    assert got == {1: (True, None), 2: (False, "bad_size"), 3: (False, "bad_size"),
                   4: (False, "bad_size"), 5: (False, "no_image"), 6: (False, "no_image"),
                   7: (False, "undecodable"), 8: (True, None)}


def test_mosaic_cells_and_order(spark):
    reqs = _requests(spark)
    tiles = _tiles(spark, [("mars", i + 1, *RNG.integers(0, 256, 3).tolist()) for i in range(25)])
    m = mosaic_tiles(reqs, tiles)
    counts = {r.request_id: r["count"] for r in m.groupBy("request_id").count().collect()}
    assert counts == {1: 9, 8: 1}
    ordered = {r.request_id: r for r in ordered_tiles(m).collect()}
    assert ordered[1].grid_size == 3 and len(ordered[1].tiles) == 9
    cells = {(r.request_id, r.idx): f"{r.source}:{r.id}" for r in m.collect()}
    assert ordered[1].tiles == [cells[(1, i)] for i in range(9)]
    lay = layout(reqs).where("request_id = 1").orderBy("idx").collect()
    assert [(r.row, r.col, r.x, r.y, r.size) for r in lay][5] == (1, 2, 340, 170, 170)


def test_grid_cells_are_bicubic(spark):
    t = decode_targets(_requests(spark), grid=True).where("request_id = 8").first()
    assert len(t.cells) == 1


def test_probe_points_cover_the_canvas_grid(spark):
    from astrolake.operators.mosaic import probe_points

    pts = probe_points(_requests(spark)).where("request_id = 1").collect()
    xs = sorted({p.x for p in pts})
    assert xs == list(range(0, 512, 37)) and len(pts) == len(xs) ** 2
    got = {(p.x, p.y): p.idx for p in pts}
    # Grid 3 on 512 px: cells of 170 px; 510 and beyond is margin.
    assert got[(0, 0)] == 0 and got[(185, 370)] == 2 * 3 + 1 and got[(481, 0)] == 2
