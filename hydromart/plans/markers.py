"""Processed-marker state, written as a new version per run.

A marker records, per feed, the modification time of the export log that was last
loaded.  The state is a small table; each run writes a whole new version in a fresh
folder and reads it back, so a failed run never leaves a half-written state behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydromart.session import fresh_folder


def write_marker_state(spark: SparkSession, state: DataFrame, folder: str | None = None) -> DataFrame:
    path = folder or fresh_folder(spark, "markers")
    state.select("feed", "marked_at").write.parquet(path)
    return spark.read.parquet(path)
