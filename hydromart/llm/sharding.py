"""Shards of near-equal bytes by histogram sort.

Every row gets a sort key; exact byte counts below candidate keys ("probes") are taken
over all partitions and refined until each splitter meets its tolerance.  Then the rows
move once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydromart.llm.common import free_name, numbered, saved

#: Low bits of a key that tell apart rows of equal text; the bits above come from the text.
ROW_BITS = 20
KEY_END = 1 << 62
#: Probes counted in one round, over all splitters.
PROBES = 1 << 16


def sort_key(df: DataFrame, text: str) -> F.Column:
    """A 62-bit key that puts equal texts side by side and is spread evenly otherwise."""
    by_text = F.shiftrightunsigned(F.xxhash64(F.coalesce(df[text], F.lit(""))), 22)
    by_row = F.shiftrightunsigned(F.xxhash64(*[df[c] for c in df.columns if c != text]), 64 - ROW_BITS)
    return F.shiftleft(by_text, ROW_BITS).bitwiseOR(by_row)


def count_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe (``probes`` sorted)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), np.int64)
        for b in batches:
            size = b.column(1).to_numpy()
            cell = np.searchsorted(probes, b.column(0).to_numpy(), side="right")
            order = np.argsort(cell, kind="stable")
            cells, first = np.unique(cell[order], return_index=True)
            if len(cells):
                total[0, cells] += np.add.reduceat(size[order], first)
                total[1, cells] += np.diff(np.r_[first, len(order)])
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0, used], total[1, used])],
                                         names=["cell", "bytes", "rows"])

    found = (keys.mapInArrow(count, "cell long, bytes long, rows long")
             .groupBy("cell").agg(F.sum("bytes"), F.sum("rows")).toPandas().to_numpy(np.int64))
    out = np.zeros((2, len(probes) + 1), np.int64)
    out[:, found[:, 0]] = found[:, 1:].T
    return tuple(np.cumsum(out, axis=1)[:, :-1])


def find_splitters(keys: DataFrame, targets: np.ndarray, tolerance: np.ndarray,
                   together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys below which the target bytes lie, and the exact rows below each.

    Each round narrows every open splitter to the two probes around its target.  It
    closes once a probe is within ``tolerance``, or no row or one row is left between.
    A splitter that would cut a run of equal texts moves to the run's nearer end when
    that stays within ``together`` bytes of the target.
    """
    n = len(targets)
    best, off = np.zeros(n, np.int64), np.full(n, np.inf)
    low, high = np.zeros(n, np.int64), np.full(n, KEY_END, np.int64)
    is_open = np.ones(n, bool)
    while is_open.any():
        # splitters in the same interval share its probes
        spans = np.unique(np.stack([low[is_open], high[is_open]], 1), axis=0)
        per = max(16, PROBES // len(spans))
        probes = np.unique(np.concatenate(
            [np.unique(a + np.arange(per + 1) * max(1, (b - a) // per)).clip(a, b) for a, b in spans]
            + [spans[:, 1]]))
        size, rows = count_below(keys, probes)
        for i in np.flatnonzero(is_open):
            a = max(np.searchsorted(size, targets[i], side="right") - 1, np.searchsorted(probes, low[i]))
            b = min(a + 1, len(probes) - 1)
            for j in (a, b):
                if abs(size[j] - targets[i]) < off[i]:
                    best[i], off[i] = probes[j], abs(size[j] - targets[i])
            low[i], high[i] = probes[a], probes[b]
            is_open[i] = off[i] > tolerance[i] and rows[b] - rows[a] > 1 and high[i] - low[i] > 1
    start = best >> ROW_BITS << ROW_BITS
    ends = np.stack([start, np.minimum(start + (1 << ROW_BITS), KEY_END), best])
    probes = np.unique(ends)
    size, rows = count_below(keys, probes)
    away = np.abs(size[np.searchsorted(probes, ends)] - targets)
    side = np.argmin(away[:2], axis=0)
    moved = np.where(away[side, np.arange(n)] <= np.maximum(together, away[2]), ends[side, np.arange(n)], best)
    moved = np.maximum.accumulate(moved) if n else moved
    return moved, rows[np.searchsorted(probes, moved)]


def shard_documents(docs: DataFrame, shards: int = 16, text: str = "text") -> DataFrame:
    """Deal ``docs`` into shards of near-equal bytes, sorted by key inside each shard.

    Adds ``size`` (UTF-8 bytes of the text plus 1; a null text counts as none), ``shard``
    (from 0) and ``slot`` (gapless from 0 in its shard).  Splitters are exact to 0.1% of a
    shard or to one row, whichever is more; equal texts stay in one shard where that
    moves a splitter by no more than 1% of a shard.  Rows are numbered first, so rows that
    agree in every column spread as well.  An empty table gives an empty result.  Extra
    columns are kept; one that is called like an added one is an error.
    """
    taken = {"size", "shard", "slot"} & {c.lower() for c in docs.columns}
    if taken:
        raise ValueError(f"columns called like those to add: {', '.join(sorted(taken))}")
    spark, columns = docs.sparkSession, docs.columns
    row, by_key, at_part = (free_name(docs, n) for n in ("row_number", "sort_key", "part_of_shard"))
    docs = numbered(docs, row)
    sized = docs.withColumns({"size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
                              by_key: sort_key(docs, text)})
    keys = saved(sized.select(by_key, "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    # more splitters than shards: parts of a shard are sorted by different tasks
    parts = shards * max(1, -(-2 * int(spark.conf.get("spark.sql.shuffle.partitions")) // shards))
    at = np.arange(1, parts)
    edge = at % (parts // shards) == 0
    splitters, below = find_splitters(
        keys, at * total / parts, np.where(edge, total / shards / 1000, total / parts / 4),
        np.where(edge, total / shards / 100, 0))
    first = np.r_[0, below]
    per = parts // shards

    @F.pandas_udf("part int, shard int, before long")
    def place(key: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(splitters, key.to_numpy(), side="right")
        return pd.DataFrame({"part": part.astype("int32"), "shard": (part // per).astype("int32"),
                             "before": first[part] - first[part // per * per]})

    w = Window.partitionBy(f"{at_part}.part").orderBy(by_key, row)
    return (sized.withColumn(at_part, place(by_key))
            .withColumns({"shard": F.col(f"{at_part}.shard"),
                          "slot": F.col(f"{at_part}.before") + F.row_number().over(w) - 1})
            .select(*columns, "size", "shard", "slot"))
