"""Current versions of versioned rows.

Activities and results are landed with their history: a correction arrives as a new
row with the same key and a later last-change time, and exact repeats occur.  The
current version of a key is the row with the greatest last-change time; rows equal in
key and time are identical, so no tie is left.

The reduction is one aggregation on the key with one ``max_by(column, changed_at)`` per
column.  Spark combines partial results before the shuffle; the output stays
hash-partitioned on the key, so a following join on the same key reuses that
partitioning; and a column no caller uses is pruned from the aggregation and from the
Parquet scan (one struct of all columns would force every column to be read).  When the
greatest change time is unique, every ``max_by`` takes the same row; when it is not,
the tied rows are identical copies, so the columns still come from one row.

``whole_versions`` is for callers that need every column.  It takes each row as one
struct, since a ``max_by`` per column shuffles the change time once per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, changed_at: str,
                    count_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``changed_at``.

    With ``count_versions``, also the number of distinct ``changed_at`` values of the key.
    """
    rest = [c for c in df.columns if c != key]
    aggs = [(F.max(changed_at) if c == changed_at else F.max_by(c, changed_at)).alias(c)
            for c in rest]
    if count_versions:
        aggs.append(F.size(F.collect_set(changed_at)).alias(count_versions))
    return df.groupBy(key).agg(*aggs)


def current_activities(activity: DataFrame) -> DataFrame:
    return latest_versions(activity, "act_uid", "act_last_change")


def current_results(sample_result: DataFrame) -> DataFrame:
    return latest_versions(sample_result, "res_uid", "res_last_change")


def whole_versions(df: DataFrame, key: str, changed_at: str) -> DataFrame:
    """``latest_versions`` for callers that use every column."""
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*rest), changed_at).alias("_row")).select(key, "_row.*")


def distinct_versions(df: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Each version once: exact repeats (equal key and change time) collapse."""
    return df.dropDuplicates([key, changed_at])
