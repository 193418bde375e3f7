"""Whole log files as ordered lines.

Logs are stored whole, one row per file, because the line order matters (the job id is
the last clock string by position) and a line-oriented text source carries no line
numbers.  Splitting happens in the JVM with ``posexplode``; each log is one task input,
so a log must fit in a task, which holds for export and run logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_IDENTITY = ("log_id", "feed", "log_kind", "log_name")


def log_lines(log_file: DataFrame, keep: tuple[str, ...] = LOG_IDENTITY) -> DataFrame:
    """``keep`` columns plus ``line_no`` (from 1) and ``line`` for every line of every log.

    Lines are split at '\\n'; one trailing '\\r' is removed; the empty piece after a final
    newline is no line, so an empty body gives no row.
    """
    parts = log_file.select(*keep, F.split(F.col("body"), "\n", -1).alias("_parts"))
    lines = parts.select(*keep, F.size("_parts").alias("_n"),
                         F.posexplode("_parts").alias("_pos", "_piece"))
    lines = lines.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("_piece") == "")))
    return lines.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("_piece", r"\r\z", "").alias("line"),
    )


def read_log_files(spark, paths, feed: str, log_kind: str) -> DataFrame:
    """Log files from storage, each read whole, shaped like the ``log_file`` table.

    ``log_id`` is a stable hash of the path; the modification time comes from the file.
    """
    raw = spark.read.text(paths, wholetext=True)
    return raw.select(
        F.xxhash64("_metadata.file_path").alias("log_id"), F.lit(feed).alias("feed"),
        F.lit(log_kind).alias("log_kind"), F.col("_metadata.file_name").alias("log_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("value").alias("body"))
