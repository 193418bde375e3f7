"""Toxicity scores from two Kneser-Ney character models, one per class.

Both models back off to the same continuation counts, taken from all documents, so that
an expression that is rare in the labelled texts hardly tells the classes apart.  A
document's score is that of its most toxic passage: the highest difference of the two
log-likelihoods per character over all passages of a fixed length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydromart.llm.common import free_name, saved

#: Characters in a gram and in a passage.
ORDER, PASSAGE = 4, 12
#: Absolute discount of the class counts.
DISCOUNT = 0.75
#: Characters that are scored together, with the log ratios of the grams in them.
CHUNK = 1 << 24
#: Labelled rows that the labels may give at most; those of the smallest hash are taken.
LABELLED = 200_000
#: Characters handled at once; longer texts are read in parts that overlap.
PART = 1 << 20


def grams(texts: list[str | None], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text number, gram)`` for all positions of ``texts``, some million at a time.

    A gram packs the lower 16 bits of four lower-case characters.  ``overlap`` grams are
    seen twice where a long text is cut.
    """
    def parts() -> Iterator[tuple[int, str]]:
        for i, t in enumerate(texts):
            t = f"   {t or ''} "
            for at in range(0, max(1, len(t) - ORDER + 1 - overlap), PART):
                yield i, t[at:at + PART + overlap + ORDER - 1]

    def joined(group: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
        lowered = [(i, np.frombuffer(t.lower().encode("utf-32-le"), np.uint32)) for i, t in group]
        chars = np.concatenate([c for _, c in lowered])
        chars = np.where(chars <= 32, 32, chars & 0xFFFF).astype(np.int64)
        gram = chars[:-3] << 48 | chars[1:-2] << 32 | chars[2:-1] << 16 | chars[3:]
        inside = np.ones(len(chars), bool)
        ends = np.cumsum([len(c) for _, c in lowered])
        for k in range(1, ORDER):
            inside[ends - k] = False
        owner = np.repeat([i for i, _ in lowered], [len(c) for _, c in lowered])
        return owner[:-3][inside[:-3]], gram[inside[:-3]]

    group, size = [], 0
    for i, t in parts():
        group.append((i, t))
        size += len(t)
        if size >= PART:
            yield joined(group)
            group, size = [], 0
    if group:
        yield joined(group)


def gram_counts(docs: DataFrame) -> DataFrame:
    """``gram, toxic, ordinary`` counts over ``text, label``; unlabelled texts give zeros."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
        for b in batches:
            label = b.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
            for owner, gram in grams(b.column(0).to_pylist(), 0):
                new, at = np.unique(gram, return_inverse=True)
                kind = label[owner]
                seen = np.stack([np.bincount(at[kind == k], minlength=len(new)) for k in (1, 0)], 1)
                both, at = np.unique(np.r_[keys, new], return_inverse=True)
                total = np.zeros((len(both), 2), np.int64)
                total[at[:len(keys)]] += sums
                total[at[len(keys):]] += seen
                keys, sums = both, total
                if len(keys) > 4 * PART:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, *sums.T)], names=names)
                    keys, sums = keys[:0], sums[:0]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (keys, *sums.T)], names=names)

    names = ["gram", "toxic", "ordinary"]
    return (docs.select("text", F.col("label").cast("int")).mapInArrow(count, "gram long, toxic long, ordinary long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def log_ratios(counts: DataFrame) -> DataFrame:
    """``gram, ratio``: the log-likelihood ratio of every gram that a text has, labelled or not."""
    counts = saved(counts, "gram-counts").withColumns({
        "history": F.shiftrightunsigned("gram", 16),
        "ending": F.col("gram").bitwiseAND((1 << 48) - 1),
        "middle": F.shiftrightunsigned("gram", 16).bitwiseAND((1 << 32) - 1)})
    histories = counts.groupBy("history").agg(
        *[F.sum(c).alias(f"{c}_all") for c in ("toxic", "ordinary")],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")])
    endings = counts.groupBy("ending").agg(F.count("*").alias("before"))
    middles = counts.groupBy("middle").agg(F.count("*").alias("before_all"))
    shared = F.col("before") / F.col("before_all")

    def likelihood(c: str) -> Column:
        kept = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(f"{c}_kinds") * shared
        return F.when(F.col(f"{c}_all") > 0, kept / F.col(f"{c}_all")).otherwise(shared)

    return saved(counts.join(histories, "history").join(endings, "ending").join(middles, "middle")
                 .select("gram", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio")), "gram-ratios")


def raise_to_peaks(out: np.ndarray, owner: np.ndarray, ratio: np.ndarray) -> None:
    """Raise ``out`` of each text to the highest mean of ``ratio`` over a passage.

    A text shorter than a passage is a passage of its own length.  Sums are made gram by
    gram, so that a text's neighbours do not even change the rounding.
    """
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    sizes = np.diff(np.r_[starts, len(owner)])
    padded, total = np.r_[ratio, np.zeros(PASSAGE - 1)], np.zeros(len(ratio))
    for k in range(PASSAGE):
        total += padded[k:k + len(ratio)]
    total[np.arange(len(ratio)) + PASSAGE > np.repeat(starts + sizes, sizes)] = -np.inf
    mean = np.where(sizes < PASSAGE, np.add.reduceat(ratio, starts) / sizes, np.maximum.reduceat(total, starts) / PASSAGE)
    np.maximum.at(out, owner[starts], mean)


def add_peak(docs: DataFrame, ratios: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: the highest mean log ratio over the text's passages.

    ``ratios`` can be larger than a task's memory: texts are dealt into chunks, and each
    chunk gets the ratios of its own grams.  Chunks follow from the rows' content, so a
    repeated task finds the same texts in them.
    """
    chunk = free_name(docs, "chunk")
    chars = docs.select(F.sum(F.length("text"))).first()[0] or 0
    dealt = docs.withColumn(chunk, F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + chars // CHUNK)))

    def distinct(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = np.zeros(0, np.int64)
        for _, gram in grams(rows["text"].to_pylist(), 0):
            found = pd.unique(np.r_[found, pd.unique(gram)])
        return pa.table({"part": pa.array(np.full(len(found), key[0].as_py())), "gram": pa.array(found)})

    def peaks(rows: pa.Table, known: pa.Table) -> pa.Table:
        places, ratio = pd.Index(known["gram"].to_numpy()), known["ratio"].to_numpy()
        out = np.full(rows.num_rows, -np.inf)
        for owner, gram in grams(rows["text"].to_pylist(), PASSAGE - 1):
            raise_to_peaks(out, owner, ratio[places.get_indexer(gram)])
        return rows.drop_columns([chunk]).append_column(name, pa.array(out))

    used = (dealt.groupBy(chunk).applyInArrow(distinct, "part long, gram long").join(ratios, "gram", "left")
            .select("part", "gram", F.coalesce("ratio", F.lit(0.0)).alias("ratio")))
    schema = docs.withColumn(name, F.lit(0.0)).schema
    return dealt.groupBy(chunk).cogroup(used.groupBy("part")).applyInArrow(peaks, schema)


def fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one number, with both classes weighed alike."""
    if len(np.unique(y)) < 2:
        return 0.0, -1.0
    middle, spread = x.mean(), x.std() or 1.0
    z = np.stack([(x - middle) / spread, np.ones(len(x))], 1)
    weight, w = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        slope = z.T @ (weight * (p - y)) + 0.01 * w
        w = w - np.linalg.solve(z.T @ (z * (weight * p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
    return w[0] / spread, w[1] - w[0] * middle / spread


def held_out(doc_id: str | Column) -> Column:
    """Whether a row's label is kept from training: one row in five, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def add_score(docs: DataFrame, labels: DataFrame, name: str, labelled: int = LABELLED) -> DataFrame:
    """``docs`` with the toxicity score of each text in the new column ``name``.

    ``labels`` has ``doc_id, toxic``; rows that :func:`held_out` names are never learned
    from.  Of the others, at most ``labelled`` are used: three quarters for the class
    counts, one quarter to turn the difference into a probability.  Continuation counts
    come from all documents.  Without labels of both classes all scores are below 0.5.
    Null and empty texts are scored like a text of white space.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("toxic").alias("label"))
             .orderBy(F.xxhash64("doc_id")).limit(labelled)
             .withColumn("fit", F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0))
    known = saved(known, "labelled")
    texts = docs.select("doc_id", "text")
    fit = texts.join(F.broadcast(known.where("fit")), "doc_id", "left")
    ratios = log_ratios(gram_counts(fit))
    rest = add_peak(texts.join(F.broadcast(known.where("not fit")), "doc_id"), ratios, "peak")
    rest = rest.select("peak", "label").toPandas().sort_values(["peak", "label"])
    slope, start = fit_line(rest["peak"].to_numpy(), rest["label"].to_numpy())
    return add_peak(docs, ratios, name).withColumn(
        name, 1 / (1 + F.exp(-(F.col(name) * float(slope) + float(start)))))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    return (add_score(docs.select("doc_id", "text"), labels, "score")
            .select("doc_id", held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose text is predicted to be toxic."""
    score = free_name(docs, "score")
    return add_score(docs, labels, score).where(F.col(score) < 0.5).select(docs.columns)
