"""Loads of delimited text, and how staged tables are laid out in files."""

from __future__ import annotations

import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import types as T

from hydromart.plans.text_export import REJECTS, load_text_export
from hydromart.plans.warehouse import Warehouse

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                       T.StructField("seen", T.TimestampNTZType()), T.StructField("depth", T.DoubleType())])


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="text-export-"))


def arrived(**files: str) -> str:
    folder = Path(tempfile.mkdtemp(prefix="arrived-"))
    for name, text in files.items():
        (folder / f"{name}.csv").write_text("id,note,seen,depth\n" + text)
    return str(folder)


def test_broken_records_are_set_aside(spark, warehouse):
    # made-up records; the broken ones lack a field, have one too many, or hold a wrong type
    folder = arrived(a='1,"a, ""b""\nc",2020-01-02 03:04:05,1.5\n2,"short",2020-01-02 03:04:05\n3,"",,\n',
                     b='4,,,2\n5,"long",,1,9\nsix,"type",,1\n7,"date",soon,1\n', c="")
    counts = load_text_export(warehouse, {"note": folder, "none": arrived(a="")}, {"note": SCHEMA, "none": SCHEMA})
    assert {tuple(r) for r in counts.collect()} == {("note", 3, 4), ("none", 0, 0)}
    rows = sorted(tuple(r)[:2] + tuple(r)[3:] for r in spark.table(warehouse.landed("note")).collect())
    assert rows == [(1, 'a, "b"\nc', 1.5), (3, "", None), (4, None, 2.0)]
    rejects = spark.table(warehouse.landed(REJECTS)).collect()
    assert {(r.table_name, r.file_name[-5:], r.record.strip()) for r in rejects} == {
        ("note", "a.csv", '2,"short",2020-01-02 03:04:05'), ("note", "b.csv", '5,"long",,1,9'),
        ("note", "b.csv", 'six,"type",,1'), ("note", "b.csv", '7,"date",soon,1')}
    # the next load replaces rows and rejects
    load_text_export(warehouse, {"note": arrived(a="8,,,\n")}, {"note": SCHEMA})
    assert [r.id for r in spark.table(warehouse.landed("note")).collect()] == [8]
    assert spark.table(warehouse.landed(REJECTS)).count() == 0


def test_staged_files_hold_ranges_of_the_key_and_a_filter(spark, warehouse):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.range(0, 400_000, numPartitions=7).selectExpr("id * 7919 % 400000 as res_uid", "id as value")
        path = warehouse.stage(ids, "result", "layout")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups = duckdb.sql(f"""
        SELECT min(stats_min_value::BIGINT), max(stats_max_value::BIGINT), count(bloom_filter_offset) = count(*)
        FROM parquet_metadata('{path}/*.parquet') WHERE path_in_schema = 'res_uid' GROUP BY file_name ORDER BY 1""").fetchall()
    assert len(groups) > 1 and all(filtered for *_, filtered in groups)
    assert all(a[1] < b[0] for a, b in zip(groups, groups[1:]))


def test_integrity_check_of_current_rows_takes_them_as_they_are(spark):
    from hydromart.model import FOREIGN_KEYS
    from hydromart.operators.quality import orphans
    child = spark.createDataFrame([(1, 5)], "act_uid long, mloc_uid long")  # no time of change to reduce by
    parent = spark.createDataFrame([(4,)], "mloc_uid long")
    found = orphans({"activity": child, "monitoring_location": parent}, FOREIGN_KEYS[:1], current=True)
    assert [(r.child_uid, r.missing_key) for r in found.collect()] == [(1, 5)]


def test_staged_files_are_compressed_with_zstd(spark, warehouse):
    path = warehouse.stage(spark.range(9).withColumnRenamed("id", "res_uid"), "result", "codec")
    codecs = duckdb.sql(f"SELECT DISTINCT compression FROM parquet_metadata('{path}/*.parquet')").fetchall()
    assert codecs == [("ZSTD",)]
