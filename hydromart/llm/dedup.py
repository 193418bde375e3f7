"""Exact de-duplication: 128-bit content hashes, with the bytes compared inside groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydromart.llm.common import SPACE, first_rows, saved


def normalised(text: str | Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def exact_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when their normalised forms are identical.  Rows are grouped by hash
    and by the text itself, so texts of equal hash but other bytes fall into groups of
    their own.  Equal texts are combined before the shuffle: a group of any size sends
    one row per task.  The smallest ``doc_id`` stays (null ids only when all are null);
    of rows that repeat that id, all stay, since nothing tells them apart.
    """
    rows = docs.select("doc_id", normalised(docs["text"]).alias("_text"))
    hashed = rows.withColumn("_hash", content_hash(F.col("_text")))
    groups = saved(hashed.groupBy("_hash", "_text")
                   .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                   .select("_hash", "keep_id", "group_size", F.sha2("_text", 256).alias("text_sha256")),
                   "exact-groups")
    shared = groups.groupBy("_hash").count().where("count > 1").select("_hash")
    if shared.isEmpty():
        members = hashed.select("doc_id", "_hash").join(groups, "_hash")
    else:  # some hashes stand for several texts: their members also match on the full digest
        members = (hashed.select("doc_id", "_hash", F.sha2("_text", 256).alias("text_sha256"))
                   .join(groups, ["_hash", "text_sha256"]))
    return members.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that of the smallest id.

    Rows are told apart even where they repeat an id or have none.
    """
    return first_rows(docs, lambda rows: exact_groups(rows).select("doc_id", F.col("keep_id").alias("first_id")))
