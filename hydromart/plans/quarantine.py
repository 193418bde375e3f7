"""Routing failing results to a quarantine table and passing ones to a clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydromart.operators.reports import quarantine_reasons
from hydromart.session import fresh_folder


def split_results(spark: SparkSession, results: DataFrame, activity: DataFrame,
                  characteristic: DataFrame, ref_code: DataFrame,
                  folder: str | None = None) -> DataFrame:
    """Write ``quarantine`` (failing rows with reasons) and ``clean`` (passing rows).

    The checked rows are written once and both outputs are read from that copy, so the
    checks run a single time.  Returns the quarantine table.
    """
    base = folder or fresh_folder(spark, "quarantine")
    checked = quarantine_reasons(results, activity, characteristic, ref_code)
    checked.write.parquet(f"{base}/checked")
    stored = spark.read.parquet(f"{base}/checked")
    failing = stored.where(F.size("reasons") > 0)
    failing.select("res_uid", "res_measure", "reasons").write.parquet(
        f"{base}/quarantine")
    stored.where(F.size("reasons") == 0).drop("reasons").write.parquet(
        f"{base}/clean")
    return spark.read.parquet(f"{base}/quarantine")
