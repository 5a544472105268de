"""Exact top-k search by inner product with MaxScore, over shards of vectors.

A query's terms are the dimensions. In each shard a term has a score bound: the largest
product of the query's component with any component there. Terms are ordered by bound; the
trailing ones whose bounds together cannot reach the query's current k-th score are
non-essential. Essential terms are scored for all vectors of the shard, non-essential ones
only for vectors that are still competitive. Shards keep their k best; a ranking merges them.

Every query block is sent to every shard, and a task holds one block and one shard at a time,
so memory does not grow with the number of queries or vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components in one shard and in one query block (4 MB and 0.5 MB as doubles).
SHARD_COMPONENTS = 1 << 19
QUERY_COMPONENTS = 1 << 16
PROBED_TERMS = 8


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``v`` (doubles) of the vectors whose components are all finite numbers."""
    v = F.col("v").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("id", v.alias("v")).where(F.col("id").isNotNull() & v.isNotNull() & finite)


def _blocks(vectors: DataFrame, count: int, name: str) -> DataFrame:
    """``count`` blocks of about equal size; rows of one id fall into the same block."""
    key = F.pmod(F.xxhash64("id"), F.lit(max(1, count))).cast("int").alias(name)
    return vectors.groupBy(key).agg(F.collect_list(F.struct("id", "v")).alias(name + "_rows"))


def matrix(rows: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and integer components ``floor(scale * x)`` of one block. Shorter vectors end in
    zeros; of several vectors with one id the smallest is kept."""
    ids, lists = rows.field("id").to_numpy(), rows.field("v")
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ids), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy())
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*out.T[::-1], ids))
        first = np.concatenate(([True], np.diff(ids[order]) != 0))
        ids, out = ids[order[first]], out[order[first]]
    return ids, out


def best_in_shard(query_ids, queries, ids, vectors, k: int):
    """The ``k`` best (query id, vector id, score) of every query among a shard's vectors,
    ties to the smaller id, without the query's own id."""
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, width)
    # The narrowest type that adds these products without rounding; else Python's integers.
    kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else object
    if kind is object:
        queries, vectors = (np.vectorize(int, otypes=[object])(m) for m in (queries, vectors))
    order_by_id = np.argsort(ids)
    ids, postings = ids[order_by_id], np.ascontiguousarray(vectors[order_by_id].T.astype(kind))
    queries = queries.astype(kind)
    bounds = np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1))
    terms = np.argsort(-bounds, axis=1)
    found = []
    for q, own, bound, term in zip(queries, query_ids, bounds, terms):
        # rest[j]: the most that terms j, j + 1, ... can still add.
        rest = np.append(np.cumsum(bound[term][::-1])[::-1], 0)
        first = (q @ postings[:, :64 * k])[ids[:64 * k] != own]
        least = np.partition(first, -k)[-k] if len(first) >= k else None
        essential = width if least is None else max(1, int(np.argmax(rest < least)) or width)
        use = term[:essential]
        score = q[use] @ postings[use]
        alive = np.flatnonzero(ids != own)
        if least is not None:
            alive = alive[score[alive] + rest[essential] >= least]
        score = score[alive]
        for j in range(essential, width, PROBED_TERMS):
            use = term[j:j + PROBED_TERMS]
            score = score + q[use] @ postings[np.ix_(use, alive)]
            keep = score + rest[min(width, j + PROBED_TERMS)] >= least
            alive, score = alive[keep], score[keep]
        best = np.argsort(-score, kind="stable")[:k]
        found += [(own, ids[alive[b]], min(max(int(score[b]), -2**63), 2**63 - 1)) for b in best]
    return found


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and integer ``score`` of each query's ``k``
    best vectors; all, if there are fewer.

    Both frames hold ``id`` and ``v``. A vector that is null or holds a null or non-finite
    component takes no part, as query or candidate; a vector never finds its own id. Of
    repeated ids one vector counts. Scores beyond a long are given as the nearest long.
    """
    queries, vectors = usable(queries), usable(vectors)
    sizes = F.struct(F.count("*").alias("n"), F.coalesce(F.max(F.size("v")), F.lit(1)).alias("width"))
    nq, nv = (df.agg(sizes.alias("s")).first().s for df in (queries, vectors))
    shards = -(-nv.n * max(1, nv.width) // SHARD_COMPONENTS)
    blocks = _blocks(queries, -(-nq.n * max(1, nq.width) // QUERY_COMPONENTS), "block")
    # Spark's size estimate leaves out that each block is repeated for every shard, so without the
    # hint it may broadcast all the copies.
    met = (blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(1, shards) - 1))))
           .join(_blocks(vectors, shards, "shard").hint("merge"), "shard").select("block_rows", "shard_rows"))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                q, v = (matrix(batch.column(c)[i].values, scale) for c in (0, 1))
                found = best_in_shard(*q, *v, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(r[c]) for r in found], pa.int64()) for c in range(3)],
                    names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
