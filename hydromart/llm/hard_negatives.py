"""Hard negatives: rows of another label that score just below an anchor's positives.

Each positive asks for negatives within a window of scores, and the windows of one anchor
overlap.  The windows' upper limits cut the scores into disjoint slots.  The best rows of
each slot are enough to answer every window: those of its own slot and all lower ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydromart.llm.common import saved
from hydromart.session import fresh_folder

#: Anchors searched in one pass over the rows, and rows or anchors compared at once.
ANCHORS, TILE = 8192, 512


def labelled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, v``: components as ``floor(scale * x)``.

    Rows without an id, label or vector, or with a null, infinite or NaN component, are
    left out; rows equal in all three columns count once.
    """
    x = F.col("embedding")
    good = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.where("vec_id is not null and label is not null and embedding is not null").where(good)
    return whole.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v")).distinct()


def dense(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def best_in_slots(rows: DataFrame, anchors: pa.Table, width: int, low: np.ndarray, high: np.ndarray,
                  same_label: bool, k: int) -> DataFrame:
    """``anchor_no, slot, vec_id, score``: the ``k`` best rows in each slot of each anchor.

    Slot ``j`` of anchor ``i`` holds the scores from ``low[i, j]`` to ``high[i, j]``.  Tasks
    keep ``k`` rows a slot, so only these are shuffled.  Ties go to the smaller id.
    """
    number, own, label = (anchors[c].to_numpy() for c in ("anchor_no", "vec_id", "label"))
    q = dense(anchors["v"].combine_chunks(), width)

    def keep_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = np.full((*low.shape, k), -np.inf)
        ids = np.zeros(score.shape, np.int64)
        for b in (b.slice(at, TILE) for b in batches for at in range(0, b.num_rows, TILE)):
            vec_id, other, v = b.column(0).to_numpy(), b.column(1).to_numpy(), dense(b.column(2), width)
            for at in range(0, len(q), TILE):
                part = slice(at, at + TILE)
                got = q[part] @ v.T
                fits = ((label[part, None] == other) == same_label) & (own[part, None] != vec_id)
                for j in range(low.shape[1]):
                    least = np.maximum(low[part, j], score[part, j, -1])
                    i, c = np.nonzero(fits & (got >= least[:, None]) & (got <= high[part, j, None]))
                    if not len(i):
                        continue
                    met = np.unique(i)
                    all_i = np.r_[i, np.repeat(met, k)]
                    all_score = np.r_[got[i, c], score[at + met, j].ravel()]
                    all_id = np.r_[vec_id[c], ids[at + met, j].ravel()]
                    order = np.lexsort((all_id, -all_score, all_i))
                    first = np.searchsorted(all_i[order], met)
                    top = order[first[:, None] + np.arange(k)]
                    score[at + met, j], ids[at + met, j] = all_score[top], all_id[top]
        i, j, n = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number[i]), pa.array(j.astype(np.int32)), pa.array(ids[i, j, n]),
             pa.array(score[i, j, n].astype(np.int64))], names=["anchor_no", "slot", "vec_id", "score"])

    w = Window.partitionBy("anchor_no", "slot").orderBy(F.desc("score"), "vec_id")
    return (rows.select("vec_id", "label", "v")
            .mapInArrow(keep_best, "anchor_no long, slot int, vec_id long, score long")
            .withColumn("place", F.row_number().over(w)).where(F.col("place") <= k))


def slots(positive_scores: np.ndarray, lowest: int, highest: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each slot, for positives in falling order of score."""
    high = highest * positive_scores // 100
    low = -(-lowest * positive_scores // 100)
    low[:, :-1] = np.maximum(low[:, :-1], high[:, 1:] + 1)
    return low.astype(float), high.astype(float)


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
         lowest: int = 50, highest: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have the columns of :func:`labelled_vectors`; anchors are rows of
    ``vectors``.  An anchor's positives are its best rows of the same label, and each gets
    the best rows of other labels that score ``lowest`` to ``highest`` per cent of it.
    Scores are inner products, exact up to 2^53 / 100; ties go to the smaller id.  A row is
    never matched with its own id.  Positives without such negatives have no row.

    Anchors are taken in blocks of bounded size, each compared with all rows.
    """
    spark = vectors.sparkSession
    rows = saved(vectors, "labelled-vectors")
    asked = saved(anchors.withColumn("anchor_no", F.monotonically_increasing_id()), "anchors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    blocks = max(1, -(-asked.count() // ANCHORS))
    near, far = fresh_folder(spark, "positives"), fresh_folder(spark, "negatives")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("anchor_no"), F.lit(blocks)) == block).orderBy("anchor_no").toArrow()
        everything = np.full((len(part), 1), np.inf)
        best = f"{near}/block={block}"
        best_in_slots(rows, part, width, -everything, everything, True, positives).write.parquet(best)
        found = spark.read.parquet(best).select("anchor_no", "place", "score").toArrow()
        # a missing positive scores -1, whose window is empty
        scores = np.full((len(part), positives), -1)
        at = np.searchsorted(part["anchor_no"].to_numpy(), found["anchor_no"].to_numpy())
        scores[at, found["place"].to_numpy() - 1] = found["score"].to_numpy()
        limits = slots(scores, lowest, highest)
        best_in_slots(rows, part, width, *limits, False, negatives).write.parquet(f"{far}/block={block}")

    falling = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "slot")))
    merged = spark.read.parquet(far).groupBy("anchor_no").agg(falling.alias("found"))
    wanted = spark.read.parquet(near).select("anchor_no", F.col("place").alias("positive_no"),
                                             F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    in_window = F.filter("found", lambda f: (f["slot"] >= F.col("positive_no") - 1)
                         & (-100 * f["minus"] >= lowest * F.col("positive_score")))
    return (wanted.join(merged, "anchor_no").join(asked.select("anchor_no", F.col("vec_id").alias("anchor_id")), "anchor_no")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(in_window, 1, negatives)))
            .select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("negative_id"),
                    "positive_score", (-F.col("col.minus")).alias("negative_score")))
