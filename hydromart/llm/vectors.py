"""Exact search for the highest inner products with a pivot-distance index.

A further component makes all vectors equally long, so the highest inner product is the
smallest distance.  Each vector is filed under its nearest pivot, by its distance from
it; neighbouring distances form an annulus.  A vector whose distance from the pivot
differs from the query's by more than the query's k-th best cannot be better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydromart.llm.common import saved

#: Pivots, vectors in one annulus, and queries searched in one pass over the index.
PIVOTS, RING, QUERIES = 64, 512, 4096


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v``: components as ``floor(scale * x)``.

    Vectors that are null or hold a null, infinite or NaN component are left out, and so
    are rows without an id.
    """
    x = F.col("embedding")
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where("vec_id is not null and embedding is not null").where(good)
            .select(F.col("vec_id").cast("long"), F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v")))


def matrix(rows: list, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors but itself.

    Both tables have ``vec_id, v`` with integer components; queries are rows of the
    searched table.  Ties go to the smaller id.  Rows of equal vectors are one entry of
    the index, with their ``k + 1`` smallest ids; no other can be among the ``k`` best.
    Scores are exact up to 2^53.
    """
    by_vector = Window.partitionBy("v").orderBy("vec_id")
    ids = saved(vectors.distinct().withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
                .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vector-ids")
    asked = saved(queries.distinct().withColumn("entry", F.xxhash64("v")), "queries")
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    width, longest = ids.agg(F.max(F.size("v")), F.max(norm)).first()
    pivots = matrix([r[0] for r in ids.select("v").orderBy(F.xxhash64("v"), "v").limit(PIVOTS).collect()], width or 0)
    if not len(pivots):
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                            F.lit(0).cast("long").alias("score")).where("false")

    def lift(v: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest - (v * v).sum(1), 0))

    def distances(v: np.ndarray, last: np.ndarray) -> np.ndarray:
        """From each pivot, in the space with the further component."""
        top = lift(pivots)
        square = ((v * v).sum(1) + last**2)[:, None] + longest - 2 * (v @ pivots.T + np.outer(last, top))
        return np.sqrt(np.maximum(square, 0))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = matrix(b.column(0).to_pylist(), width)
            d = distances(v, lift(v))
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(d.argmin(1).astype(np.int32)), pa.array(d.min(1))],
                names=["v", "ids", "pivot", "distance"])

    filed = (ids.mapInArrow(file, "v array<long>, ids array<long>, pivot int, distance double")
             .repartitionByRange("pivot", "distance", F.xxhash64("v")).sortWithinPartitions("pivot", "distance"))
    index = saved(filed, "vector-index")

    found = None
    entries = asked.select("entry", "v").distinct()
    blocks = max(1, -(-entries.count() // QUERIES))
    for block in range(blocks):
        part = entries.where(F.pmod(F.xxhash64("entry"), F.lit(blocks)) == block).toPandas()
        if not len(part):
            continue
        best = scan(index, part["entry"].to_numpy(), matrix(part["v"].tolist(), width), distances, k, longest)
        found = best if found is None else found.unionByName(best)
    # an entry's result holds one row more than asked for, since the query itself is in it
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.select(F.col("vec_id").alias("query_id"), "entry").join(saved(found, "found"), "entry")
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scan(index: DataFrame, entries: np.ndarray, q: np.ndarray, distances, k: int, longest: float) -> DataFrame:
    """The ``k + 1`` best rows for each query vector, over the whole index.

    Every task expands the annuli it holds, nearest first, and leaves out the queries
    whose bound excludes an annulus.
    """
    from_pivot = distances(q, np.zeros(len(q)))
    length = (q * q).sum(1)
    keep = k + 1

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = np.full((len(q), keep), -np.inf)
        ids = np.full((len(q), keep), np.iinfo(np.int64).max)
        for b in batches:
            pivot, distance = b.column(2).to_numpy(), b.column(3).to_numpy()
            # a batch can run across files of the index; the distance falls where a pivot's next file begins
            new = (np.diff(pivot) != 0) | (np.diff(distance) < 0)
            edges = np.unique(np.r_[np.arange(0, len(pivot), RING), np.flatnonzero(new) + 1, len(pivot)])
            rings = list(zip(edges[:-1], edges[1:]))
            gaps = np.array([np.maximum(np.maximum(distance[a] - from_pivot[:, pivot[a]],
                                                   from_pivot[:, pivot[a]] - distance[e - 1]), 0) for a, e in rings])
            for r in np.argsort(gaps.min(1)) if len(rings) else []:
                a, e = rings[r]
                # distance of the k-th best so far; one is added for rounding
                reach = np.sqrt(np.maximum(length + longest - 2 * score[:, -1], 0)) + 1
                near = np.flatnonzero(gaps[r] <= reach)
                if not len(near):
                    continue
                rows = b.slice(a, e - a)
                got = np.rint(q[near] @ matrix(rows.column(0).to_pylist(), q.shape[1]).T)
                lists = rows.column(1).to_pylist()
                own = np.array([x + [np.iinfo(np.int64).max] * (keep - len(x)) for x in lists])
                for i, row in zip(near, got):
                    floor = max(score[i, -1], np.partition(row, -keep)[-keep] if len(row) > keep else -np.inf)
                    at = np.flatnonzero(row >= floor)
                    new_id = np.r_[ids[i], own[at].ravel()]
                    new = np.r_[score[i], np.repeat(row[at], keep)]
                    new[new_id == np.iinfo(np.int64).max] = -np.inf
                    order = np.lexsort((new_id, -new))[:keep]
                    score[i], ids[i] = new[order], new_id[order]
        i, j = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays(
            [pa.array(entries[i]), pa.array(ids[i, j]), pa.array(score[i, j].astype(np.int64))],
            names=["entry", "vec_id", "score"])

    w = Window.partitionBy("entry").orderBy(F.desc("score"), "vec_id")
    return (index.mapInArrow(expand, "entry long, vec_id long, score long")
            .withColumn("n", F.row_number().over(w)).where(F.col("n") <= keep).drop("n"))
