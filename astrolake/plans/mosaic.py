"""Mosaic jobs: request validation, tiles, nearest-colour cells and canvas layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from astrolake.operators import mosaic
from astrolake.plans.serving import image_pool
from astrolake.sources import tables


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return tables.mosaic_requests(spark, root).select("request_id", "grid_size", "image")


def mosaic_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each mosaic request, with the reason."""
    return mosaic.validate_requests(_requests(spark, root))


def mosaic_tile_pool(spark: SparkSession, root: str) -> DataFrame:
    """Usable pool images shaped as mosaic tiles."""
    return mosaic.tile_pool(image_pool(spark, root))


def pixel_grids(spark: SparkSession, root: str) -> DataFrame:
    """Each valid target resized to its grid, one row per cell colour."""
    cells = mosaic.unpack(mosaic.grid_cells(_requests(spark, root)))
    return cells.select("request_id", "idx", F.col("r").cast("int").alias("r"),
                        F.col("g").cast("int").alias("g"), F.col("b").cast("int").alias("b"))


def nearest_tile_per_pixel(spark: SparkSession, root: str) -> DataFrame:
    """The nearest tile of every pixel of every valid target at native size."""
    return mosaic.nearest_tile_per_pixel(_requests(spark, root), mosaic_tile_pool(spark, root))


def mosaic_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The photo mosaic of every valid request: one tile per cell."""
    return mosaic.mosaic_tiles(_requests(spark, root), mosaic_tile_pool(spark, root)).drop(
        "grid_size")


def ordered_mosaic_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Each mosaic as one ordered tile list."""
    return mosaic.ordered_tiles(mosaic.mosaic_tiles(_requests(spark, root),
                                                    mosaic_tile_pool(spark, root)))


def mosaic_layout(spark: SparkSession, root: str) -> DataFrame:
    """Canvas row, column, offset and size of every cell."""
    return mosaic.layout(_requests(spark, root))


def tile_at_point(spark: SparkSession, root: str) -> DataFrame:
    """The cell under canvas probe points, for hover and click lookups."""
    return mosaic.probe_points(_requests(spark, root))


def render_mosaic(spark: SparkSession, root: str) -> DataFrame:
    """Each mosaic as a PNG raster: cells painted with their scaled tile image, or with
    the tile's average colour when the image is missing or undecodable."""
    from astrolake.operators import render

    tiles = mosaic.mosaic_tiles(_requests(spark, root), mosaic_tile_pool(spark, root))
    return render.render(tiles, tables.image_files(spark, root))
