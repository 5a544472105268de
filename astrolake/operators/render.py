"""Rendering mosaics to rasters, as a client would draw them.

Each cell is filled with its tile's image scaled to the cell square, or with the tile's
average colour when the image is missing or cannot be decoded. Thumbnails are made once
per distinct (image, cell size) next to the image scan, so image bytes never shuffle;
each request's canvas (at most 512 x 512 pixels, whatever the grid) is then assembled in
one grouped pandas function.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.functions.layout import CANVAS_PX
from astrolake.operators.png import UndecodableImage, decode_png, encode_png
from astrolake.operators.resample import resize
from astrolake.session import ship_with_tasks

ship_with_tasks()

RENDER_SCHEMA = ("request_id long, grid_size int, width int, height int, painted int, "
                 "filled int, png binary")


def _thumbs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column(0).to_pylist()
        sizes = batch.column(1).to_pylist()
        contents = batch.column(2).to_pylist()
        out = []
        for size, data in zip(sizes, contents):
            try:
                rgb = decode_png(data) if data else None
            except (UndecodableImage, ValueError, IndexError):
                rgb = None
            out.append(None if rgb is None or not size else
                       resize(rgb, size, size, "bilinear").tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(sizes, pa.int32()),
             pa.array(out, pa.binary())], names=["path", "size", "thumb"])


def thumbnails(wanted: DataFrame, files: DataFrame) -> DataFrame:
    """Scaled copies of the wanted ``(path, size)`` images found in ``files``."""
    pairs = wanted.join(files.select("path", "content"), "path")
    return pairs.select("path", "size", "content").mapInArrow(
        _thumbs, "path string, size int, thumb binary")


def _assemble(canvas: int):
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        n = int(cells["grid_size"].iloc[0])
        size = canvas // n
        img = np.zeros((canvas, canvas, 3), np.uint8)
        painted = filled = 0
        for idx, thumb, r, g, b in zip(cells["idx"], cells["thumb"], cells["r"], cells["g"],
                                       cells["b"]):
            y, x = (int(idx) // n) * size, (int(idx) % n) * size
            if thumb is not None and len(thumb) == size * size * 3:
                img[y:y + size, x:x + size] = np.frombuffer(thumb, np.uint8).reshape(size, size, 3)
                painted += 1
            else:
                img[y:y + size, x:x + size] = (int(r), int(g), int(b))
                filled += 1
        return pd.DataFrame({"request_id": [int(cells["request_id"].iloc[0])], "grid_size": [n],
                             "width": [canvas], "height": [canvas], "painted": [painted],
                             "filled": [filled], "png": [encode_png(img)]})
    return run


def render(mosaic: DataFrame, files: DataFrame, canvas: int = CANVAS_PX) -> DataFrame:
    """One PNG raster per mosaic request (columns of :data:`RENDER_SCHEMA`)."""
    cells = mosaic.select("request_id", "grid_size", "idx", "s3_path",
                          F.col("average_color.r").alias("r"), F.col("average_color.g").alias("g"),
                          F.col("average_color.b").alias("b"),
                          F.floor(F.lit(canvas) / F.col("grid_size")).cast("int").alias("size"))
    wanted = (cells.select(F.col("s3_path").alias("path"), "size")
              .where(F.col("path").isNotNull()).distinct())
    thumbs = thumbnails(wanted, files)
    joined = cells.join(thumbs, (cells["s3_path"] == thumbs["path"]) & (cells["size"] == thumbs["size"]),
                        "left").select("request_id", "grid_size", "idx", "thumb", "r", "g", "b")
    return joined.groupBy("request_id").applyInPandas(_assemble(canvas), RENDER_SCHEMA)
