"""Lookup tables: code values, time zones and the small dimensions.

Lookups are fixed-size tables (tens to hundreds of rows).  Joins to them are left
joins that keep every fact row; Spark broadcasts them on its own because the planner
bounds their size by the Parquet files behind them, and adaptive execution re-checks
the measured size at run time.  Each lookup is reduced to one row per key first, so a
repeated key in a lookup can never multiply fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_codes(ref_code: DataFrame, code_table: str, uid_col: str = "code_uid",
                   value_col: str = "code_value") -> DataFrame:
    """``(uid_col, value_col)`` for one code table of snapshot origin, one row per uid."""
    return (
        ref_code.where((F.col("origin") == "snapshot") & (F.col("code_table") == code_table)
                       & F.col("code_uid").isNotNull())
        .groupBy("code_uid")
        .agg(F.min("code_value").alias(value_col))
        .withColumnRenamed("code_uid", uid_col)
    )


def snapshot_uids_named(ref_code: DataFrame, code_table: str, values: list[str]) -> DataFrame:
    """The snapshot uids of ``code_table`` whose value is one of ``values``."""
    codes = snapshot_codes(ref_code, code_table)
    return codes.where(F.col("code_value").isin(values)).select("code_uid")


def zones(time_zone: DataFrame, uid_col: str, code_col: str | None = None,
          offset_col: str | None = None) -> DataFrame:
    """Time-zone lookup renamed for one role (start or end), one row per uid."""
    aggs = []
    if code_col:
        aggs.append(F.min("tmzone_cd").alias(code_col))
    if offset_col:
        aggs.append(F.min("utc_offset_minutes").alias(offset_col))
    return (time_zone.where(F.col("tmzone_uid").isNotNull())
            .groupBy(F.col("tmzone_uid").alias(uid_col)).agg(*aggs))


def characteristics(characteristic: DataFrame, *cols: str) -> DataFrame:
    """``chr_uid`` plus the requested columns, one row per uid."""
    return (characteristic.where(F.col("chr_uid").isNotNull()).groupBy("chr_uid")
            .agg(*[F.min(c).alias(c) for c in cols]))


def organizations(organization: DataFrame, *cols: str) -> DataFrame:
    return (organization.where(F.col("org_uid").isNotNull()).groupBy("org_uid")
            .agg(*[F.min(c).alias(c) for c in cols]))


def stations(monitoring_location: DataFrame, *cols: str) -> DataFrame:
    """One row per station uid; repeated station rows are identical copies."""
    base = monitoring_location.where(F.col("mloc_uid").isNotNull())
    if not cols:
        return base.select("mloc_uid").distinct()
    return base.groupBy("mloc_uid").agg(*[F.first(c, ignorenulls=False).alias(c) for c in cols])
