"""Photo mosaics: each cell of a target image gets the pool tile nearest in colour.

Targets are decoded once in Arrow batches; cells and pixels become rows
``(request_id, idx, colour)``. The nearest-colour join works on distinct colours on both
sides (at most 2^24 each, whatever the data volume): every pool colour keeps its winning
tile (smallest source, then smallest numeric id), and every target colour probes the
pool colours in the 27 cubes around its own cube. A match is exact when its distance is
within the cube side. Colours without one compare whole cubes first, from large to small:
only pool cubes that may hold a nearer colour than the nearest one known are opened. Cells
then take their colour's tile by an equi-join. No Python runs in the join.

Spark cannot foresee how many pixels a stored image holds or how many cubes a colour probes,
so its size estimates are far too low here. The joins therefore ask for a merge join: else
Spark might broadcast a side with every pixel or probe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from astrolake.functions.layout import CANVAS_PX, tile_at, tile_layout
from astrolake.operators.png import UndecodableImage, decode_png
from astrolake.operators.resample import resize
from astrolake.session import materialize, ship_with_tasks

ship_with_tasks()

# Grid sizes a request may ask for.
MIN_GRID = 1
MAX_GRID = 128

# Cube sides of the searches among neighbouring cubes.
NEAR_SIDES = (4, 16)

# Cube sides of the search for colours that have no pool colour near them: from the whole
# colour space down to single colours.
FAR_SIDES = (256, 64, 16, 1)

# Pixels in one batch of rows of a decoded target.
PIXEL_ROWS = 1 << 16

# Tile sources in the order ties are broken (text order).
SOURCE_ORDER = ("apod", "mars")

# Step between probe points of the canvas hit test.
PROBE_STEP = 37

TARGET_SCHEMA = ("request_id long, grid_size int, reason string, width int, height int, "
                 "cells array<int>")


def pack_rgb(r: Column, g: Column, b: Column) -> Column:
    """One int per colour: r << 16 | g << 8 | b."""
    return (r.cast("int") * 65536 + g.cast("int") * 256 + b.cast("int")).cast("int")


def _channel(packed: Column, shift: int) -> Column:
    return F.shiftright(packed, shift).bitwiseAND(F.lit(255))


def _checked(grid_size: int | None, data: bytes | None) -> tuple[str | None, np.ndarray | None]:
    """Why a request is rejected, or its decoded image."""
    if grid_size is None or grid_size < MIN_GRID or grid_size > MAX_GRID:
        return "bad_size", None
    if not data:
        return "no_image", None
    try:
        return None, decode_png(data)
    except (UndecodableImage, ValueError, IndexError):
        return "undecodable", None


def _decode_targets(batches: Iterable[pa.RecordBatch], grid: bool) -> Iterator[pa.RecordBatch]:
    out_schema = pa.schema([("request_id", pa.int64()), ("grid_size", pa.int32()),
                            ("reason", pa.string()), ("width", pa.int32()),
                            ("height", pa.int32()), ("cells", pa.list_(pa.int32()))])
    for batch in batches:
        rows = []
        for request, n, data in zip(*(batch.column(c) for c in range(3))):
            n = n.as_py()
            reason, rgb = _checked(n, data.as_py())
            height, width = (None, None) if rgb is None else rgb.shape[:2]
            cells = _packed(resize(rgb, n, n, "bicubic")) if grid and rgb is not None else None
            rows.append((request.as_py(), n, reason, width, height, cells))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(zip(*rows), out_schema)] if rows
            else [pa.array([], f.type) for f in out_schema], schema=out_schema)


def _pixel_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request, n, data in zip(*(batch.column(c) for c in range(3))):
            _, rgb = _checked(n.as_py(), data.as_py())
            packed = _packed(rgb) if rgb is not None else ()
            for at in range(0, len(packed), PIXEL_ROWS):
                part = packed[at:at + PIXEL_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(request, len(part)), pa.array(np.arange(at, at + len(part), dtype=np.int32)),
                     pa.array(part)], names=["request_id", "idx", "rgb"])


def _packed(rgb: np.ndarray) -> np.ndarray:
    flat = rgb.reshape(-1, 3).astype(np.int32)
    return (flat[:, 0] << 16) | (flat[:, 1] << 8) | flat[:, 2]


def _uploads(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("request_id").cast("long").alias("request_id"),
                           F.col("grid_size").cast("int").alias("grid_size"), "image")


def decode_targets(requests: DataFrame, grid: bool = False) -> DataFrame:
    """One row per request: its validation ``reason`` (NULL when valid), size and, on
    request, the ``grid_size`` x ``grid_size`` bicubic cells as packed colours in row-major
    order."""
    return _uploads(requests).mapInArrow(lambda batches: _decode_targets(batches, grid), TARGET_SCHEMA)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Accept or reject each request: ``bad_size``, ``no_image`` or ``undecodable``."""
    return decode_targets(requests).select("request_id", F.col("reason").isNull().alias("valid"),
                                           "reason")


def target_pixels(requests: DataFrame) -> DataFrame:
    """Every pixel of every valid target at native size: ``(request_id, idx, rgb)``."""
    return _uploads(requests).mapInArrow(_pixel_rows, "request_id long, idx int, rgb int")


def grid_cells(requests: DataFrame) -> DataFrame:
    """Every cell of every valid target resized to its grid: ``(request_id, grid_size,
    idx, rgb)``."""
    t = decode_targets(requests, grid=True).where(F.col("reason").isNull())
    return t.select("request_id", "grid_size", F.posexplode("cells").alias("idx", "rgb")).select(
        "request_id", "grid_size", F.col("idx").cast("int").alias("idx"), "rgb")


def unpack(cells: DataFrame, packed: str = "rgb") -> DataFrame:
    """Adds ``r``, ``g`` and ``b`` from a packed colour column."""
    c = F.col(packed)
    return cells.withColumns({"r": _channel(c, 16), "g": _channel(c, 8), "b": _channel(c, 0)})


def tile_pool(pool: DataFrame) -> DataFrame:
    """Pool rows with all three channels, shaped as tiles: text id and date, colour struct."""
    channels = ["average_color_r", "average_color_g", "average_color_b"]
    return (pool.dropna(subset=channels)
            .select("source", F.col("id").cast("string").alias("id"),
                    F.date_format("date", "yyyy-MM-dd").alias("date"), "s3_path", "image_url",
                    F.struct(F.col("average_color_r").cast("int").alias("r"),
                             F.col("average_color_g").cast("int").alias("g"),
                             F.col("average_color_b").cast("int").alias("b")).alias("average_color"),
                    "classification"))


def _source_rank(source: Column) -> Column:
    rank = F.lit(len(SOURCE_ORDER))
    for i, s in reversed(list(enumerate(SOURCE_ORDER))):
        rank = F.when(source == s, F.lit(i)).otherwise(rank)
    return rank


def _tie_key(source: Column, numeric_id: Column) -> Column:
    # Smaller wins: source rank in the top bits, then the id (below 2^32).
    return F.shiftleft(_source_rank(source).cast("long"), 32) + numeric_id.cast("long")


def _cube(packed: Column, side: int, shift: int) -> Column:
    return F.floor(_channel(packed, shift) / F.lit(side)).cast("int")


def nearest_colours(colours: DataFrame, tiles: DataFrame) -> DataFrame:
    """For each distinct target colour ``rgb``, the winning tile: ``(rgb, d2, source, id)``.

    ``tiles`` holds ``source``, ``id`` (text of digits) and ``average_color``. ``d2`` is
    the integer squared RGB distance; ties go to the smallest source, then the smallest
    numeric id.
    """
    pool = (tiles.select(pack_rgb(F.col("average_color.r"), F.col("average_color.g"),
                                  F.col("average_color.b")).alias("prgb"),
                         _tie_key(F.col("source"), F.col("id").cast("long")).alias("tie"))
            .groupBy("prgb").agg(F.min("tie").alias("tie")))
    # Both colour sets are small (at most 2^24 rows) and read once per search, so they
    # are stored once instead of being recomputed from the images each time.
    pool = materialize(pool)
    pending = materialize(colours.select("rgb").distinct())
    found = None
    for side in NEAR_SIDES:
        best = materialize(_probe(pending, pool, side))
        exact = best.where(F.col("d2") <= F.lit(side ** 2))
        found = exact if found is None else found.unionByName(exact)
        pending = pending.join(exact.select("rgb").hint("merge"), "rgb", "left_anti")
    final = found.unionByName(_search_far(materialize(pending), pool))
    return final.select(
        "rgb", "d2",
        F.element_at(F.array(*[F.lit(s) for s in SOURCE_ORDER]),
                     F.shiftright("tie", 32).cast("int") + 1).alias("source"),
        F.col("tie").bitwiseAND(F.lit(0xFFFFFFFF)).cast("string").alias("id"))


def _closest(pairs: DataFrame, d2: Column) -> DataFrame:
    """The smallest ``(d2, tie)`` of each ``rgb``. Squared distances stay below 2^18 and tie
    keys below 2^40, so one packed long orders by both and its minimum is a plain hash
    aggregate."""
    best = pairs.groupBy("rgb").agg(F.min(F.shiftleft(d2.cast("long"), 40) + F.col("tie")).alias("_best"))
    return best.select("rgb", F.shiftright("_best", 40).alias("d2"),
                       F.col("_best").bitwiseAND(F.lit((1 << 40) - 1)).alias("tie"))


def _squares(per_channel: Callable[[int], Column]) -> Column:
    return sum((per_channel(shift) * per_channel(shift) for shift in (8, 0)),
               per_channel(16) * per_channel(16))


def _search_far(pending: DataFrame, pool: DataFrame) -> DataFrame:
    """The nearest pool colour of colours that have none close by.

    Cubes of target colours are paired with cubes of pool colours, named by their smallest
    corner. No colour of a target cube is further from its nearest pool colour than its
    furthest corner is from any known pool colour, so pool cubes that begin beyond the least
    such distance are dropped before the rest is split into smaller cubes.
    """
    def corner(colour: str, side: int) -> Column:
        return F.col(colour).bitwiseAND(F.lit((256 - side) * 0x010101))

    pairs = None
    for parent, side in zip(FAR_SIDES, FAR_SIDES[1:]):
        targets = pending.select(corner("rgb", parent).alias("t_parent"), corner("rgb", side).alias("t")).distinct()
        pools = (pool.groupBy(corner("prgb", parent).alias("p_parent"), corner("prgb", side).alias("p"))
                 .agg(F.min("prgb").alias("known"), F.min("tie").alias("tie")))
        if pairs is None:
            pairs = targets.join(pools.hint("merge"), F.col("t_parent") == F.col("p_parent"))
        else:
            pairs = (pairs.select(F.col("t").alias("t_parent"), F.col("p").alias("p_parent"))
                     .join(targets.hint("merge"), "t_parent").join(pools.hint("merge"), "p_parent"))

        def gap(shift: int) -> Column:
            apart = F.abs(_channel(F.col("t"), shift) - _channel(F.col("p"), shift))
            return F.greatest(apart - (side - 1), F.lit(0))

        def furthest(shift: int) -> Column:
            off = _channel(F.col("t"), shift) - _channel(F.col("known"), shift)
            return F.greatest(F.abs(off), F.abs(off + (side - 1)))

        if side == 1:
            return _closest(pairs.withColumnRenamed("t", "rgb").withColumn("d2", _squares(
                lambda shift: _channel(F.col("rgb"), shift) - _channel(F.col("p"), shift))), F.col("d2"))
        least = F.min(_squares(furthest)).over(Window.partitionBy("t"))
        pairs = pairs.withColumn("_least", least).where(_squares(gap) <= F.col("_least"))


def _probe(pending: DataFrame, pool: DataFrame, side: int) -> DataFrame:
    """The nearest pool colour in the 27 cubes around each colour's own."""
    cubes_per_axis = 256 // side
    offsets = F.sequence(F.lit(-1), F.lit(1))

    def around(shift: int) -> Column:
        own = _cube(F.col("rgb"), side, shift)
        return F.filter(F.transform(offsets, lambda o: own + o),
                        lambda c: (c >= 0) & (c < cubes_per_axis))

    # Colours take little room, so they may lie in one partition, but each becomes 27 probes.
    parts = int(pending.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = (pending.repartition(parts, "rgb")
              .select("rgb", F.explode(around(16)).alias("cr"))
              .select("*", F.explode(around(8)).alias("cg"))
              .select("*", F.explode(around(0)).alias("cb")))
    keyed = pool.select("prgb", "tie", _cube(F.col("prgb"), side, 16).alias("pr"),
                        _cube(F.col("prgb"), side, 8).alias("pg"),
                        _cube(F.col("prgb"), side, 0).alias("pb"))
    pairs = probes.join(keyed.hint("merge"), (F.col("cr") == F.col("pr")) & (F.col("cg") == F.col("pg"))
                        & (F.col("cb") == F.col("pb")))
    return _closest(pairs, _squares(lambda shift: _channel(F.col("rgb"), shift) - _channel(F.col("prgb"), shift)))


def nearest_tile_per_pixel(requests: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every pixel of every valid target at native size with its nearest tile."""
    pixels = materialize(target_pixels(requests))
    best = nearest_colours(pixels, tiles)
    return pixels.join(best.hint("merge"), "rgb").select("request_id", "idx", "source", "id", "d2")


def mosaic_tiles(requests: DataFrame, tiles: DataFrame) -> DataFrame:
    """Every cell of every valid request's grid with the nearest tile's columns."""
    if tiles.isEmpty():
        raise ValueError("the image pool is empty: there are no tiles to build a mosaic from")
    cells = materialize(grid_cells(requests))
    # Colours take their tile's columns first, so a tile that wins most cells is joined once
    # for each colour and not for each cell.
    best = nearest_colours(cells, tiles).join(tiles.hint("merge"), ["source", "id"])
    return cells.join(best.hint("merge"), "rgb").select(
        "request_id", "idx", "source", "id", "date", "s3_path", "image_url", "average_color",
        "classification", "grid_size")


def ordered_tiles(mosaic: DataFrame) -> DataFrame:
    """Each mosaic as one list of ``source:id`` in cell order (at most 128 x 128 cells)."""
    return (mosaic.groupBy("request_id")
            .agg(F.max("grid_size").alias("grid_size"),
                 F.array_sort(F.collect_list(F.struct(
                     "idx", F.concat("source", F.lit(":"), "id").alias("t")))).alias("_cells"))
            .select("request_id", F.col("grid_size").cast("int").alias("grid_size"),
                    F.transform("_cells", lambda c: c["t"]).alias("tiles")))


def layout(requests: DataFrame, canvas: int = CANVAS_PX) -> DataFrame:
    """Canvas placement of every cell of every valid request."""
    valid = decode_targets(requests).where(F.col("reason").isNull())
    cells = valid.select("request_id", "grid_size",
                         F.explode(F.sequence(F.lit(0), F.col("grid_size") * F.col("grid_size") - 1)
                                   ).alias("idx"))
    lay = tile_layout(F.col("idx"), F.col("grid_size"), canvas)
    return cells.select("request_id", F.col("idx").cast("int").alias("idx"),
                        lay["row"].alias("row"), lay["col"].alias("col"), lay["x"].alias("x"),
                        lay["y"].alias("y"), lay["size"].alias("size"))


def probe_points(requests: DataFrame, step: int = PROBE_STEP, canvas: int = CANVAS_PX
                 ) -> DataFrame:
    """The cell under each probe point (every ``step`` pixels) of each valid request's
    canvas; NULL in the unpainted margin."""
    valid = decode_targets(requests).where(F.col("reason").isNull())
    axis = F.sequence(F.lit(0), F.lit(canvas - 1), F.lit(step))
    pts = (valid.select("request_id", "grid_size", F.explode(axis).alias("x"))
           .select("*", F.explode(axis).alias("y")))
    return pts.select("request_id", F.col("x").cast("int").alias("x"),
                      F.col("y").cast("int").alias("y"),
                      tile_at("x", "y", "grid_size", canvas).alias("idx"))
