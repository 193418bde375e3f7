"""Checks after staging: referential integrity, statistics, row-count tolerances, keys.

Constraints are not enforced while loading (Parquet tables have none), so orphans are
found once, after staging, with anti joins of each child against its parent keys.
Statistics are gathered for all tables and columns in one pass: columns are unpivoted
into ``(column, value)`` rows, reduced to distinct values with partial aggregation, then
summarised per column, which also gives each table's row count.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydromart.model import FOREIGN_KEYS, ForeignKey
from hydromart.operators.versions import current_activities, current_results

_CURRENT = {"activity": current_activities, "sample_result": current_results}


def key_blocks(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a bigint key, up to 64 in a row: ``_block`` and a bit for each value in it.

    Keys that are numbered in sequence need far fewer rows than they have values, so a join
    that only asks which keys exist sorts and shuffles little besides its other side.
    """
    key = F.col(column).cast("bigint")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), key.bitwiseAND(63).cast("int"))
    return df.where(key.isNotNull()).groupBy(F.shiftright(key, 6).alias("_block")).agg(F.bit_or(bit).alias("_bits"))


def in_blocks(column: str) -> Column:
    """The join condition under which ``key_blocks`` holds the value of ``column``."""
    key = F.col(column).cast("bigint")
    return (F.shiftright(key, 6) == F.col("_block")) & (F.getbit("_bits", key.bitwiseAND(63).cast("int")) == 1)


def orphans(tables: Mapping[str, DataFrame], keys: tuple[ForeignKey, ...] = FOREIGN_KEYS,
            current: bool = False) -> DataFrame:
    """One row per (constraint, child key) whose non-NULL foreign key matches no parent.

    Versioned children are taken at their current version; repeats give one row.
    ``current`` says that they hold one version per key already.
    """
    parts = []
    for fk in keys:
        child = tables[fk.child]
        if fk.child in _CURRENT and not current:
            child = _CURRENT[fk.child](child)
        parents = key_blocks(tables[fk.parent], fk.parent_column)
        refs = (child.where(F.col(fk.column).isNotNull())
                .select(F.lit(fk.name).alias("constraint_name"),
                        F.col(fk.child_key).alias("child_uid"),
                        F.col(fk.column).alias("missing_key")))
        parts.append(refs.join(parents, in_blocks("missing_key"), "left_anti").distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_table(spark: SparkSession, keys: tuple[ForeignKey, ...] = FOREIGN_KEYS) -> DataFrame:
    schema = "constraint_name string, child_table string, parent_table string"
    return spark.createDataFrame([(k.name, k.child, k.parent) for k in keys], schema)


def referential_integrity(spark: SparkSession, tables: Mapping[str, DataFrame],
                          keys: tuple[ForeignKey, ...] = FOREIGN_KEYS, current: bool = False) -> DataFrame:
    """Per constraint: distinct child keys in violation, and whether it passed."""
    counts = orphans(tables, keys, current).groupBy("constraint_name").agg(
        F.count("*").alias("violations"))
    return (constraint_table(spark, keys).join(counts, "constraint_name", "left")
            .select("constraint_name", "child_table", "parent_table",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
                    (F.coalesce("violations", F.lit(0)) == 0).alias("passed")))


STATS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()), T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()),
])


def table_statistics(tables: Mapping[str, DataFrame],
                     columns: Mapping[str, list[str]]) -> DataFrame:
    """Row counts per table and null, distinct, min and max per listed bigint column.

    Table rows carry ``column_name`` NULL; column rows also carry the table's row count.
    """
    # each listed column is a cell with a number; a table without any has one cell of nulls
    cells = list(enumerate((t, c) for t in tables for c in columns.get(t) or [None]))
    values = []
    for name, df in tables.items():
        own = [F.struct(F.lit(i).alias("cell"), (F.lit(None) if c is None else F.col(c)).cast("bigint").alias("value"))
               for i, (t, c) in cells if t == name]
        values.append(df.select(F.inline(F.array(*own))))
    per_value = reduce(DataFrame.unionByName, values).groupBy("cell", "value").agg(F.count("*").alias("n"))
    per_cell = per_value.groupBy("cell").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"))
    # a table's own row takes the row count of any of its cells; cells of empty tables have no values, but a row each
    rows = [(i, t, None) for t, i in {t: i for i, (t, _) in cells}.items()] + [(i, t, c) for i, (t, c) in cells if c]
    listed = next(iter(tables.values())).sparkSession.createDataFrame(
        rows, "cell int, table_name string, column_name string")
    of_column = F.col("column_name").isNotNull()
    return listed.join(per_cell, "cell", "left").select(
        "table_name", "column_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        *[F.when(of_column, F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("null_count", "distinct_count")],
        *[F.when(of_column, F.col(c)).alias(c) for c in ("min_value", "max_value")])


def uid_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.endswith("_uid")]


def validate_counts(new_counts: DataFrame, old_counts: DataFrame | None,
                    rules: DataFrame) -> DataFrame:
    """Check row counts and their change against tolerated values.

    ``new_counts``/``old_counts``: ``(table_name, rows)``; ``rules``: ``(table_name,
    min_rows, max_rows, max_abs_change, max_pct_change)`` with NULL meaning unbounded.
    Without an old count the change passes; an old count of 0 fails any growth under a
    percentage limit; a ruled table without a new count fails.
    """
    new = new_counts.select("table_name", F.col("rows").cast("bigint").alias("new_rows"))
    out = rules.join(new, "table_name", "left")
    if old_counts is not None:
        old = old_counts.select("table_name", F.col("rows").cast("bigint").alias("old_rows"))
        out = out.join(old, "table_name", "left")
    else:
        out = out.withColumn("old_rows", F.lit(None).cast("bigint"))
    n, o = F.col("new_rows"), F.col("old_rows")
    count_ok = (n.isNotNull()
                & (F.col("min_rows").isNull() | (n >= F.col("min_rows")))
                & (F.col("max_rows").isNull() | (n <= F.col("max_rows"))))
    diff = F.abs(n - o)
    change_ok = F.when(o.isNull(), F.lit(True)).otherwise(
        n.isNotNull()
        & (F.col("max_abs_change").isNull() | (diff <= F.col("max_abs_change")))
        & (F.col("max_pct_change").isNull()
           | (diff.cast("decimal(38,4)") * 100 <= F.col("max_pct_change").cast("decimal(38,4)")
              * o.cast("decimal(38,4)"))))
    return out.select("table_name", "new_rows", "old_rows",
                      F.coalesce(count_ok, F.lit(False)).alias("count_ok"),
                      F.coalesce(change_ok, F.lit(False)).alias("change_ok")).withColumn(
        "passed", F.col("count_ok") & F.col("change_ok"))


def default_rules(spark: SparkSession, tables: list[str], min_rows: int = 1,
                  max_pct_change: float | None = 10.0) -> DataFrame:
    """Tolerances used when none are configured: non-empty, at most the given % change."""
    schema = ("table_name string, min_rows bigint, max_rows bigint, max_abs_change bigint, "
              "max_pct_change decimal(9,4)")
    from decimal import Decimal
    pct = None if max_pct_change is None else Decimal(str(max_pct_change))
    return spark.createDataFrame([(t, min_rows, None, None, pct) for t in tables], schema)


def time_zone_keys(activity: DataFrame, result_lab_sample_prep: DataFrame,
                   time_zone: DataFrame) -> DataFrame:
    """NULL and unknown zone keys per table and column."""
    acts = current_activities(activity)
    cells = []
    for table, df in (("activity", acts), ("result_lab_sample_prep", result_lab_sample_prep)):
        for col in ("tmzone_uid_start_time", "tmzone_uid_end_time"):
            cells.append(df.select(F.lit(table).alias("table_name"),
                                   F.lit(col).alias("column_name"), F.col(col).alias("key")))
    long = cells[0]
    for c in cells[1:]:
        long = long.unionByName(c)
    known = time_zone.select(F.col("tmzone_uid").alias("key")).distinct().withColumn(
        "_known", F.lit(True))
    flagged = long.join(known, "key", "left")
    unknown = F.col("key").isNotNull() & F.col("_known").isNull()
    return flagged.groupBy("table_name", "column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(unknown).alias("unknown_keys"),
        F.sort_array(F.collect_set(F.when(unknown, F.col("key")))).alias("unknown_values"),
    )


# Code tables and the columns that use them, as (code_table, table, column).
CODE_USES: tuple[tuple[str, str, str], ...] = (
    ("monitoring_location_type", "monitoring_location", "mltyp_uid"),
    ("activity_type", "activity", "actyp_uid"),
    ("activity_media", "activity", "acmed_uid"),
    ("measurement_unit", "sample_result", "msunt_uid"),
    ("measurement_unit", "result_detect_quant_limit", "msunt_uid"),
    ("measurement_unit", "activity_metric", "msunt_uid"),
    ("result_status", "sample_result", "ressta_uid"),
    ("detection_quant_limit_type", "result_detect_quant_limit", "dqltyp_uid"),
    ("metric_type", "activity_metric", "mettyp_uid"),
)


def code_usage(tables: Mapping[str, DataFrame], ref_code: DataFrame,
               uses: tuple[tuple[str, str, str], ...] = CODE_USES) -> DataFrame:
    """How often each code key is used, as stored, with its snapshot value if known."""
    parts = [tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("code_uid"))
             .agg(F.count("*").alias("uses")).select(F.lit(ct).alias("code_table"), "code_uid",
                                                      "uses")
             for ct, t, c in uses]
    used = parts[0]
    for p in parts[1:]:
        used = used.unionByName(p)
    used = used.groupBy("code_table", "code_uid").agg(F.sum("uses").alias("uses"))
    codes = (ref_code.where((F.col("origin") == "snapshot") & F.col("code_uid").isNotNull())
             .groupBy("code_table", "code_uid").agg(F.min("code_value").alias("code_value")))
    return (used.join(codes, ["code_table", "code_uid"], "left")
            .select("code_table", "code_uid", "code_value",
                    F.col("code_value").isNotNull().alias("known"),
                    F.col("uses").cast("bigint")))
