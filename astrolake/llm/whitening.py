"""Whitened embeddings: principal components of all distinct vectors, each scaled to variance 1.

Entries become whole numbers first (``floor(256 * c)``), so copies are told exactly and counts and
deviations are exact. The centred scatter of the distinct vectors is factored by a Cholesky
decomposition that takes the largest remaining variance first. One-sided Jacobi rotations then
make the columns of that triangular factor orthogonal: their squared lengths are the eigenvalues,
their directions the components. Squaring the scatter, or the vectors, is never needed, so small
eigenvalues keep their digits.

Spark reads the vectors; the driver gets sums and the scatter only, whose size follows the width of
a vector and not their number.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from astrolake.llm.texts import stored

#: Steps of a whole-number entry in one unit of the vector.
STEPS = 256


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and whole-number entries ``x`` of the usable vectors: not null or empty, and without
    null or non-finite entries. Of vectors of several widths, the commonest width stays (the
    largest of equally common ones)."""
    entry = F.col("v").cast("array<double>")
    usable = vectors.select("id", entry.alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    width = usable.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return (usable.where(F.size("v") == (width["width"] if width else 0))
            .select("id", F.transform("v", lambda c: F.floor(c * STEPS).cast("long")).alias("x")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(False).reshape(len(column), -1)


def _summed(df: DataFrame, work, keys: str, values: str) -> list:
    """Rows of ``work(matrices of a task)``, which gives key and value columns, added up by key."""
    def run(batches):
        columns = work(_matrix(b.column(0)) for b in batches if b.num_rows)
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*keys.split(), *values.split()])

    kind = "double" if values == "product" else "long"
    schema = ", ".join([*(f"{k} int" for k in keys.split()), *(f"{v} {kind}" for v in values.split())])
    total = [F.sum(F.col(v).cast("decimal(38,0)") if kind == "long" else v).alias(v) for v in values.split()]
    return df.select("x").mapInArrow(run, schema).groupBy(*keys.split()).agg(*total).collect()


def entry_sums(distinct: DataFrame) -> list[int]:
    """The exact sum of each entry. Halves of 32 bits are added apart, so nothing overflows."""
    def work(matrices):
        total = 0
        for x in matrices:
            total = total + np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])
        return None if isinstance(total, int) else [np.arange(total.shape[1], dtype=np.int32), *total]

    rows = _summed(distinct, work, "i", "high low")
    return [(int(r["high"]) << 32) + int(r["low"]) for r in sorted(rows, key=lambda r: r["i"])]


def products(distinct: DataFrame, mean: np.ndarray, turn: np.ndarray | None = None) -> np.ndarray:
    """Sums of products of the centred entries, or of their projections on the columns of ``turn``."""
    def work(matrices):
        total = 0
        for x in matrices:
            y = x - mean
            y = y if turn is None else y @ turn
            total = total + y.T @ y
        if isinstance(total, int):
            return None
        i, j = np.triu_indices(len(total))
        return [i.astype(np.int32), j.astype(np.int32), total[i, j]]

    size = len(mean) if turn is None else turn.shape[1]
    out = np.zeros((size, size))
    for r in _summed(distinct, work, "i j", "product"):
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["product"]
    return out


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``F`` with ``F @ F.T == scatter``: a triangular factor, rows put back into their old order.

    Each column takes the largest remaining variance. What rounding alone would leave is no column,
    so a scatter of lower rank gives fewer columns.
    """
    rest, columns = np.array(scatter, float), []
    least = len(rest) * np.finfo(float).eps * max(rest.diagonal().max(initial=0), 0)
    for _ in range(len(rest)):
        k = int(np.argmax(rest.diagonal()))
        if rest[k, k] <= least:
            break
        column = rest[:, k] / np.sqrt(rest[k, k])
        rest -= np.outer(column, column)
        rest[k], rest[:, k] = 0, 0
        columns.append(column)
    return np.array(columns).T.reshape(len(rest), len(columns))


def jacobi_components(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T`` in falling order, and the unit eigenvectors as columns.

    Pairs of columns are rotated until all are orthogonal; a turn rotates disjoint pairs at once.
    Of each eigenvector's two signs, the largest entry is positive.
    """
    w = np.array(factor, float)
    n = w.shape[1]
    ring = list(range(n + n % 2))
    for _ in range(60):
        turned = False
        for _ in range(len(ring) - 1):
            half = len(ring) // 2
            pairs = [(a, b) for a, b in zip(ring[:half], ring[:half - 1:-1]) if max(a, b) < n]
            ring = [ring[0], ring[-1], *ring[1:-1]]
            if not pairs:
                continue
            a, b = np.array(pairs).T
            x, y = w[:, a], w[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            skew = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            if skew.any():
                turned = True
                ratio = (yy - xx) / np.where(skew, 2 * xy, 1)
                tangent = np.where(skew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                w[:, a], w[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
        if not turned:
            break
    values = (w * w).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    w = w[:, order] / np.sqrt(values[order])
    sign = np.sign(w[np.abs(w).argmax(axis=0), np.arange(n)]) if n else 1
    return values[order], w * sign


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None] | np.ndarray:
    """Per row the exact sum of ``(n * x - sums) ** 2``, or None where a long can't hold it."""
    reach = n * float(np.abs(x.astype(float)).max()) + max(abs(s) for s in sums)
    if x.shape[1] * reach * reach < 2**62:
        y = n * x - np.array(sums, np.int64)
        return (y * y).sum(axis=1)
    exact = (sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x.tolist())
    return [e if e < 2**63 else None for e in exact]


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each usable vector on the first ``components`` principal components, scaled to variance 1.

    ``vectors`` has ``id`` (a long) and ``v`` (an array of numbers); other columns are ignored. See
    :func:`whole_vectors` for what is usable. The components are those of the distinct vectors, so
    copies carry no weight. Returns ``id``, ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times ``n`` squared; null beyond a long),
    ``whitened``, ``explained`` (share of the whole variance) and ``identity_error`` (how far the
    covariance of the whitened distinct vectors is from the identity, at most). A component without
    variance can't be scaled and gives no rows, so equal vectors alone, or none, give an empty table.
    """
    whole = whole_vectors(vectors)
    distinct = stored(whole.select("x").distinct(), "distinct-vectors")
    n, sums = distinct.count(), entry_sums(distinct)
    mean = np.array([float(Fraction(s, n)) for s in sums])
    covariance = products(distinct, mean) / max(n, 1)
    values, directions = jacobi_components(pivoted_cholesky(covariance))
    k = min(components, len(values))
    turn = directions[:, :k] / np.sqrt(values[:k])
    explained = values[:k] / covariance.trace() if k else values
    error = float(np.abs(products(distinct, mean, turn) / n - np.eye(k)).max()) if k else 0.0

    def run(batches):
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch.column(1))
            rows = np.repeat(np.arange(len(x)), k)
            size = len(rows)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(size, n)), pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(rows)),
                pa.array(((x - mean) @ turn).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(size, error)),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(run, "id long, component int, n long, deviation long, whitened double, "
                                 "explained double, identity_error double")
