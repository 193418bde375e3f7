"""Referential checks and statistics on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from hydromart.model import ForeignKey
from hydromart.operators import quality

T = datetime(2020, 1, 1)


def test_null_valid_and_dangling_keys_give_one_violation(spark):
    parent = spark.createDataFrame([(1,), (2,)], "mloc_uid long")
    child = spark.createDataFrame([(10, None), (11, 1), (12, 7), (12, 7)],
                                  "actmet_uid long, mloc_uid long")
    fk = (ForeignKey("metric_station", "child", "actmet_uid", "mloc_uid", "parent", "mloc_uid"),)
    tables = {"child": child, "parent": parent}
    rows = quality.referential_integrity(spark, tables, fk).collect()
    assert [(r.constraint_name, r.violations, r.passed) for r in rows] == [
        ("metric_station", 1, False)]
    assert [(r.child_uid, r.missing_key) for r in quality.orphans(tables, fk).collect()] == [(12, 7)]


def test_table_statistics_count_nulls_distinct_and_range(spark):
    df = spark.createDataFrame([(1, None), (1, 5), (3, 5), (None, 9)], "a_uid long, b_uid long")
    rows = {(r.table_name, r.column_name): r
            for r in quality.table_statistics({"t": df}, {"t": ["a_uid", "b_uid"]}).collect()}
    assert rows[("t", None)].row_count == 4 and rows[("t", None)].null_count is None
    a, b = rows[("t", "a_uid")], rows[("t", "b_uid")]
    assert (a.row_count, a.null_count, a.distinct_count, a.min_value, a.max_value) == (
        4, 1, 2, "1", "3")
    assert (b.null_count, b.distinct_count, b.min_value, b.max_value) == (1, 2, "5", "9")


def test_code_descriptions_prefer_partner_then_snapshot_then_fallback(spark):
    from hydromart.operators.summaries import describe_codes
    # made-up code rows
    ref = spark.createDataFrame(
        [("state", None, "06", " Selyar ", "partner"), ("state", None, "06", "Barzen", "partner"),
         ("activity_media", 1, "Water", "Water: surface", "snapshot"),
         ("state", None, "07", None, "partner")],
        "code_table string, code_uid long, code_value string, description string, origin string")
    codes = spark.createDataFrame(
        [("state", "06", None), ("activity_media", "Water", None), ("state", "07", None),
         ("organization", "ORG1", "Lake Group"), ("country", "US", None)],
        "code_type string, code_value string, _name string")
    got = {(r.code_type, r.code_value): (r.description, r.partner_described)
           for r in describe_codes(codes, ref).collect()}
    assert got == {("state", "06"): ("Barzen", True), ("activity_media", "Water"): ("Water: surface", False),
                   ("state", "07"): ("07", True), ("organization", "ORG1"): ("Lake Group", False),
                   ("country", "US"): ("US", False)}


def test_empty_tables_have_a_row_per_column(spark):
    df = spark.createDataFrame([], "a_uid long")
    rows = {tuple(r) for r in quality.table_statistics({"t": df}, {"t": ["a_uid"]}).collect()}
    assert rows == {("t", None, 0, None, None, None, None), ("t", "a_uid", 0, 0, 0, None, None)}


def test_parents_take_one_row_per_block_of_keys(spark):
    keys = [*range(-70, 70), 2**63 - 1, -2**63, None]
    parent = spark.createDataFrame([(k,) for k in keys * 2], "p_uid long")
    assert quality.key_blocks(parent, "p_uid").count() == 6
    child = spark.createDataFrame(enumerate([*keys, -71, 70, 2**63 - 2]), "c_uid long, p_uid long")
    fk = (ForeignKey("child_parent", "child", "c_uid", "p_uid", "parent", "p_uid"),)
    found = quality.orphans({"child": child, "parent": parent}, fk).collect()
    assert sorted(r.missing_key for r in found) == [-71, 70, 2**63 - 2]


def test_integrity_check_keeps_no_parent_key_by_itself(spark):
    parent = spark.range(100).withColumnRenamed("id", "p_uid")
    child = spark.range(90, 110).selectExpr("id as c_uid", "id as p_uid")
    fk = (ForeignKey("child_parent", "child", "c_uid", "p_uid", "parent", "p_uid"),)
    report = quality.referential_integrity(spark, {"child": child, "parent": parent}, fk)
    assert [(r.violations, r.passed) for r in report.collect()] == [(10, False)]
    assert "bit_or" in report._jdf.queryExecution().executedPlan().toString()


def test_statistics_read_each_table_once(spark, small_root):
    from hydromart.sources.snapshot import read_table
    tables = {t: read_table(spark, small_root, t) for t in ("organization", "time_zone")}
    stats = quality.table_statistics(tables, {"organization": ["org_uid"]})
    assert stats._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    rows = {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in stats.collect()}
    orgs = tables["organization"].count()
    assert rows == {("organization", None): (orgs, None), ("organization", "org_uid"): (orgs, 0),
                    ("time_zone", None): (tables["time_zone"].count(), None)}
