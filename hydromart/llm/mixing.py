"""Mix sources to target weights by drawing fixed-length blocks of words.

The texts of a source, one after the other, are cut into blocks of equal length.  Output
shards draw how many blocks they take from each source; the draws number a source's
slots, and a pseudorandom permutation of its block numbers turns slots into blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydromart.llm.common import free_name, number_of, numbered, row_ids, running_offsets, saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass(frozen=True)
class Mix:
    """Targets of all sources, the documents' places in them, and the drawn spans.

    ``sources``: a list of ``(source, size, target)`` by source number.
    ``places``: ``doc_id, size, source_no, offset`` (words before it in its source).
    ``spans``: ``shard, slot, source_no, offset, size, doc_id, start, words``.
    """

    sources: list[tuple[str | None, int, float]]
    places: DataFrame
    spans: DataFrame


def word_count(text: str) -> Column:
    """Number of words; a null text has none."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD.pattern)).cast("long")


def targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; none gets over ``most`` times its size, others get the excess."""
    out, free, rest = [0.0] * len(sizes), set(range(len(sizes))), total
    while free:
        each = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * each >= most * sizes[i]}
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else weights[i] * each
        rest -= sum(out[i] for i in full)
        free = free - full if full else set()
    return out


def permuted(i: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 at ``i``: a Feistel network, walked until below n."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    mask, out = np.uint64((1 << half) - 1), i.astype(np.uint64)
    todo = np.arange(len(i))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            h = (right + np.uint64(seed * 8 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((h >> np.uint64(32)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def draw_counts(slots: np.ndarray, per_shard: int, seed: int) -> np.ndarray:
    """Slots of each source in each shard: multinomial draws from what the sources have left.

    A draw over a source's rest is drawn again from the others, so that every source ends
    at its number of slots exactly.
    """
    rng, left, out = np.random.default_rng(seed), slots.copy(), []
    while left.sum():
        row, want = np.zeros(len(slots), np.int64), min(per_shard, int(left.sum()))
        while want:
            got = np.minimum(rng.multinomial(want, left / left.sum()), left)
            row, left, want = row + got, left - got, want - int(got.sum())
        out.append(row)
    return np.array(out, np.int64).reshape(len(out), len(slots))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2, block: int = 128, per_shard: int = 8192, seed: int = 17) -> Mix:
    """Draw ``share`` times all words of ``docs``, by source weights.

    Sources are numbered by code point, null last, and take the ``weights`` in turn.  A
    source gives at most ``most`` times its words, so no document is repeated more often
    than that.  Each source gives its target to the word: its last block is cut.  Sources
    are few; one row for each reaches the driver.  Reruns draw the same.
    """
    spark = docs.sparkSession
    sized = saved(docs.select("doc_id", "source", word_count("text").alias("size")), "word-counts")
    found = sorted(((r[0], r[1]) for r in sized.groupBy("source").agg(F.sum("size")).collect()),
                   key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in found]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    sources = [(s, n, t) for (s, n), t in zip(found, goal)]
    numbers = spark.createDataFrame([(s, i) for i, (s, _) in enumerate(found)], "name string, source_no int")
    places = running_offsets(
        sized.join(numbers, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "size", "source_no"),
        "source_no", ["doc_id", "size"], "size")

    size, take = np.array(sizes, np.int64), np.round(goal).astype(np.int64)
    blocks, whole = -(-size // block), size // block
    over = take % np.maximum(size, 1)
    slots = take // np.maximum(size, 1) * blocks + np.where(over > whole * block, blocks, -(-over // block))
    counts = draw_counts(slots, per_shard, seed)
    first = np.cumsum(counts, axis=0) - counts

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for shard in b["id"]:
                parts = []
                for s in np.flatnonzero(counts[shard]):
                    k = first[shard, s] + np.arange(counts[shard, s])
                    epoch, i = k // blocks[s], k % blocks[s]
                    # the short last block of a source closes each of its epochs
                    at = np.where(i < whole[s], permuted(np.minimum(i, max(whole[s] - 1, 0)),
                                                         max(int(whole[s]), 1), seed + int(s)), i)
                    words = np.minimum(block, take[s] - epoch * size[s] - i * block)
                    parts.append(pd.DataFrame({"source_no": np.int32(s), "block": at, "limit": words}))
                out = pd.concat(parts).sample(frac=1, random_state=(seed + int(shard)) % (1 << 32))
                yield out.assign(shard=shard, slot=np.arange(len(out)))[["shard", "slot", "source_no", "block", "limit"]]

    drawn = spark.range(len(counts)).repartition(max(1, min(len(counts), 1 << 12))).mapInPandas(
        fill, "shard long, slot long, source_no int, block long, limit long")
    pieces = places.where("size > 0").select("*", F.explode(F.sequence(
        F.floor(F.col("offset") / block), F.floor((F.col("offset") + F.col("size") - 1) / block))).alias("block"))
    begin = F.greatest(F.col("block") * block, F.col("offset"))
    end = F.least(F.col("block") * block + F.col("limit"), F.col("offset") + F.col("size"))
    # slots grow with the texts, which Spark can't tell from their generator: no broadcast
    spans = (drawn.hint("merge").join(pieces, ["source_no", "block"])
             .select("shard", "slot", "source_no", "offset", "size", "doc_id",
                     (begin - F.col("offset")).alias("start"), (end - begin).alias("words"))
             .where("words > 0"))
    return Mix(sources, places, spans)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The words ``[start, end)`` of each span, with the white space inside them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    return "\n".join(text[starts[a]:starts[b]].rstrip(" \t\n\r\x0b\x0c") for a, b in spans)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: one row each, its text all words drawn from it.

    A text drawn whole stays as it is; one drawn twice is repeated.  Documents of which
    nothing is drawn, and those without words, leave.  Rows that repeat an id, or have
    none, are documents of their own.
    """

    @F.pandas_udf("string")
    def taken(text: pd.Series, size: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, n, drawn in zip(text, size, spans):
            depth = np.zeros(n + 1, np.int64)
            for s in drawn:
                depth[s["start"]] += 1
                depth[s["start"] + s["words"]] -= 1
            depth, copies = np.cumsum(depth), []
            for copy in range(1, int(depth.max()) + 1):
                edges = np.flatnonzero(np.diff(np.r_[0, depth >= copy, 0]))
                runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
                copies.append(t if runs == [(0, n)] else cut_words(t, runs))
            out.append("\n".join(copies))
        return pd.Series(out, dtype=object)

    number, drawn_name = free_name(docs, "row_number"), free_name(docs, "drawn")
    rows = numbered(docs, number)
    drawn = (mix_sources(row_ids(rows, number), **options).spans.groupBy("doc_id", "size")
             .agg(F.collect_list(F.struct("start", "words")).alias("spans"))
             .select(number_of("doc_id").alias(number), F.struct("size", "spans").alias(drawn_name)))
    out = rows.join(drawn, number).withColumn("text", taken("text", f"{drawn_name}.size", f"{drawn_name}.spans"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(docs.columns)
