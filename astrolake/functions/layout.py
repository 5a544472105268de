"""Placement of mosaic cells on the square canvas a client draws on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Side of the drawing canvas in pixels.
CANVAS_PX = 512


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tile_layout(idx: Column | str, n: Column | str, canvas: int = CANVAS_PX) -> Column:
    """Struct ``(row, col, x, y, size)`` of cell ``idx`` in an ``n`` by ``n`` grid.

    ``size`` is ``floor(canvas / n)``, so when ``n`` does not divide the canvas a margin is
    left unpainted on the right and at the bottom.
    """
    i, g = _c(idx), _c(n)
    size = F.floor(F.lit(canvas) / g).cast("int")
    row = F.floor(i / g).cast("int")
    col = (i % g).cast("int")
    return F.struct(row.alias("row"), col.alias("col"), (col * size).alias("x"),
                    (row * size).alias("y"), size.alias("size"))


def tile_at(x: Column | str, y: Column | str, n: Column | str, canvas: int = CANVAS_PX) -> Column:
    """The cell index covering canvas point ``(x, y)``, NULL in the margin outside the grid."""
    px, py, g = _c(x), _c(y), _c(n)
    size = F.floor(F.lit(canvas) / g)
    col = F.floor(px / size)
    row = F.floor(py / size)
    inside = (col < g) & (row < g) & (col >= 0) & (row >= 0)
    return F.when(inside, (row * g + col).cast("int"))
