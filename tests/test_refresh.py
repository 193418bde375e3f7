"""The refresh plan: publish, isolation between sources, restore, reruns and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from hydromart.model import FOREIGN_KEYS, SNAPSHOT_TABLES, WAREHOUSE_TABLES
from hydromart.plans.refresh import RefreshConfig, RefreshStopped, load_snapshot, run_refresh
from hydromart.plans.warehouse import Warehouse
from hydromart.sources.snapshot import read_table


@pytest.fixture(scope="module")
def clean_snapshot(spark):
    """A copy of the small snapshot with every orphan row removed, so checks can pass."""
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="clean-snapshot-")
    t = {n: read_table(spark, src, n) for n in SNAPSHOT_TABLES}
    locs = t["monitoring_location"].select("mloc_uid").distinct()
    acts = t["activity"].where(F.col("mloc_uid").isNull()).unionByName(
        t["activity"].join(locs, "mloc_uid", "left_semi").select(*t["activity"].columns))
    act_ids = acts.select("act_uid").distinct()
    res = t["sample_result"].join(act_ids, "act_uid", "left_semi")
    res_ids = res.select("res_uid").distinct()
    t["activity"] = acts
    t["sample_result"] = res
    t["activity_metric"] = t["activity_metric"].join(act_ids, "act_uid", "left_semi")
    t["result_detect_quant_limit"] = t["result_detect_quant_limit"].join(res_ids, "res_uid",
                                                                         "left_semi")
    t["result_lab_sample_prep"] = t["result_lab_sample_prep"].join(res_ids, "res_uid",
                                                                   "left_semi")
    for n, df in t.items():
        df.write.parquet(os.path.join(out, f"{n}.parquet"))
    for n in ("log_file", "file_listing"):
        read_table(spark, src, n).write.parquet(os.path.join(out, f"{n}.parquet"))
    yield out
    shutil.rmtree(out)


@pytest.fixture
def warehouse(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    yield Warehouse(spark, root)
    shutil.rmtree(root)


def _live(wh, source_id=3):
    return {r.table_name: r.live_rows for r in wh.live_counts(WAREHOUSE_TABLES, source_id).collect()}


def test_refresh_publishes_then_second_run_does_nothing(spark, clean_snapshot, warehouse):
    first = {r.table_name: (r.row_count, r.published)
             for r in run_refresh(spark, clean_snapshot, warehouse).collect()}
    assert all(p for _, p in first.values()) and set(first) == set(WAREHOUSE_TABLES)
    live = _live(warehouse)
    assert live == {t: n for t, (n, _) in first.items()}
    marks = warehouse.read_state("processed_marker").count()
    assert marks >= 1
    last = warehouse.read_state("last_load").collect()
    assert len(last) == 1 and last[0].data_source_id == 3 and last[0].job_id
    second = run_refresh(spark, clean_snapshot, warehouse).collect()
    assert not any(r.published for r in second)
    assert _live(warehouse) == live


def test_orphans_go_to_quarantine_and_the_rest_is_published(spark, warehouse):
    root = data_dir("sf0.001")
    report = {r.table_name: r for r in run_refresh(spark, root, warehouse).collect()}
    assert all(r.published for r in report.values())

    def rows(table, key, parent, changed=None):
        """Plain version: per key the parent of its newest row."""
        found = {}
        for r in read_table(spark, root, table).collect():
            if r[key] not in found or changed and r[changed] > found[r[key]][1]:
                found[r[key]] = (r[parent], r[changed] if changed else None)
        return {k: v[0] for k, v in found.items()}

    places = {r.mloc_uid for r in read_table(spark, root, "monitoring_location").collect()}
    acts = rows("activity", "act_uid", "mloc_uid", "act_last_change")
    good_acts = {k for k, p in acts.items() if p is None or p in places}
    res = rows("sample_result", "res_uid", "act_uid", "res_last_change")
    good_res = {k for k, p in res.items() if p is None or p in good_acts}
    limits = rows("result_detect_quant_limit", "rdqlmt_uid", "res_uid")
    assert report["activity"].row_count == len(good_acts) < len(acts)
    assert report["result"].row_count == len(good_res) < len(res)
    assert report["detection_limit"].row_count == len({k for k, p in limits.items() if p is None or p in good_res})
    held = {r.res_uid for r in warehouse.read_state("quarantine_result_activity").collect()}
    assert held == set(res) - good_res


def test_other_sources_untouched_and_empty_publish(spark, warehouse):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k long, v string")
    p2 = warehouse.stage(a, "station", "s2")
    warehouse.publish({"station": p2}, source_id=2)
    p3 = warehouse.stage(a.limit(1), "station", "s3")
    warehouse.publish({"station": p3}, source_id=3)
    empty = warehouse.stage(a.limit(0), "station", "s3-empty")
    warehouse.publish({"station": empty}, source_id=3)
    rows = spark.table(warehouse.live("station")).groupBy("data_source_id").count().collect()
    assert {r.data_source_id: r["count"] for r in rows} == {2: 2}


def test_failed_publish_restores_old_locations(spark, warehouse):
    a = spark.createDataFrame([(1, "x")], "k long, v string")
    old = {t: warehouse.stage(a, t, "old") for t in ("station", "activity")}
    warehouse.publish(old)
    b = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k long, v string")
    new = {t: warehouse.stage(b, t, "new") for t in ("station", "activity")}
    with pytest.raises(RuntimeError):
        warehouse.publish(new, fail_on="activity")
    assert {t: n for t, n in _live(warehouse).items() if t in old} == {"station": 1, "activity": 1}


def test_restart_after_any_step_reaches_same_state(spark, clean_snapshot, warehouse):
    reference = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-ref-"))
    run_refresh(spark, clean_snapshot, reference).collect()
    expected = _live(reference)
    for step in ("load", "transform", "publish"):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix=f"warehouse-{step}-"))
        with pytest.raises(RefreshStopped):
            run_refresh(spark, clean_snapshot, wh, RefreshConfig(stop_after=step)).collect()
        run_refresh(spark, clean_snapshot, wh).collect()
        assert _live(wh) == expected
        assert wh.read_state("processed_marker") is not None


def test_load_snapshot_replaces_and_fails_on_missing(spark):
    staging = tempfile.mkdtemp(prefix="staging-")
    spark.sql("CREATE DATABASE IF NOT EXISTS staging_test")
    spark.createDataFrame([("old", 1.5)], "x string, y double").write.parquet(f"{staging}/old")
    spark.sql(f"CREATE TABLE staging_test.stg_time_zone USING parquet LOCATION '{staging}/old'")
    counts = {r.table_name: r.row_count
              for r in load_snapshot(spark, data_dir("sf0.001"), staging, "staging_test",
                                     ("time_zone", "ref_code")).collect()}
    assert counts == {"time_zone": 16, "ref_code": 500}
    assert spark.table("staging_test.stg_time_zone").columns == [
        "tmzone_uid", "tmzone_cd", "tmzone_name", "utc_offset_minutes"]
    assert spark.table("staging_test.stg_time_zone").count() == 16
    assert not spark.catalog.tableExists("staging_test.stg_characteristic")
    empty = tempfile.mkdtemp(prefix="snapshot-")
    with pytest.raises(Exception):
        load_snapshot(spark, empty, staging, "staging_test", ("time_zone", "activity"))
    assert spark.table("staging_test.stg_time_zone").count() == 16
    shutil.rmtree(staging)
    shutil.rmtree(empty)


def test_validation_examples(spark):
    from hydromart.operators.quality import validate_counts
    rules = spark.createDataFrame(
        [("a", None, None, None, 10), ("b", None, None, None, 10), ("c", 1, None, None, None),
         ("d", None, None, None, 10), ("e", None, None, 5, None)],
        "table_name string, min_rows long, max_rows long, max_abs_change long, "
        "max_pct_change int").withColumn("max_pct_change", F.col("max_pct_change").cast(
            "decimal(9,4)"))
    new = spark.createDataFrame([("a", 110), ("b", 111), ("d", 1), ("e", 106)],
                                "table_name string, rows long")
    old = spark.createDataFrame([("a", 100), ("b", 100), ("d", 0), ("e", 100)],
                                "table_name string, rows long")
    got = {r.table_name: r.passed for r in validate_counts(new, old, rules).collect()}
    assert got == {"a": True, "b": False, "c": False, "d": False, "e": False}
    first = {r.table_name: r.change_ok for r in validate_counts(new, None, rules).collect()}
    assert first["b"] is True


def test_foreign_keys_cover_declared_constraints():
    assert [k.name for k in FOREIGN_KEYS] == ["activity_station", "metric_activity",
                                              "result_activity", "limit_result", "prep_result"]


def test_later_session_finds_tables_marks_and_loads(spark, clean_snapshot, warehouse):
    run_refresh(spark, clean_snapshot, warehouse)
    warehouse.record_last_load(2, "other")
    later = Warehouse(spark, warehouse.root)  # another database name: nothing of the catalog is shared
    assert _live(later) == _live(warehouse) and sum(_live(later).values()) > 0
    assert later.read_state("processed_marker").count() == warehouse.read_state("processed_marker").count()
    assert {r.data_source_id for r in later.record_last_load(3, "again").collect()} == {2, 3}
    assert not any(r.published for r in run_refresh(spark, clean_snapshot, later).collect())


def test_first_load_publishes_beside_another_source(spark, clean_snapshot, warehouse):
    run_refresh(spark, clean_snapshot, warehouse, RefreshConfig(source_id=2))
    fresh = Warehouse(spark, warehouse.root + "/next")
    staged = {t: fresh.stage(spark.table(warehouse.live(t)), t, "s2") for t in WAREHOUSE_TABLES}
    fresh.publish(staged, source_id=2)
    report = run_refresh(spark, clean_snapshot, fresh, RefreshConfig(source_id=3)).collect()
    assert all(r.published for r in report) and _live(fresh, 3) == _live(fresh, 2)


@pytest.mark.parametrize("swapped", [1, 6])
def test_publish_that_was_cut_off_is_completed(spark, clean_snapshot, warehouse, swapped):
    staged = {t: warehouse.stage(df, t, "cut") for t, df in _built(spark, clean_snapshot).items()}
    for t in WAREHOUSE_TABLES[:swapped]:  # the process ends before the publish is recorded
        warehouse._ensure_live(t, staged[t])
        warehouse._point(t, 3, staged[t])
    report = run_refresh(spark, clean_snapshot, warehouse).collect()
    assert all(r.published for r in report)
    assert _live(warehouse) == {r.table_name: r.row_count for r in report}


def _built(spark, root):
    from hydromart.plans.refresh import build_warehouse_tables
    return build_warehouse_tables({t: read_table(spark, root, t) for t in SNAPSHOT_TABLES}, 3)


def test_failing_table_is_restored_too(spark, warehouse):
    old = {t: warehouse.stage(spark.createDataFrame([(1,)], "k long"), t, "old") for t in ("station", "activity")}
    warehouse.publish(old)
    new = {t: warehouse.stage(spark.createDataFrame([(2,)], "k long"), t, "new") for t in ("station", "activity")}
    with pytest.raises(RuntimeError):
        warehouse.publish(new, fail_on="activity")
    assert all(spark.table(warehouse.live(t)).first().k == 1 for t in old)


def test_any_row_counts_pass_without_rules(spark, clean_snapshot, warehouse):
    smaller = tempfile.mkdtemp(prefix="snapshot-")
    for path in os.listdir(clean_snapshot):
        table = spark.read.parquet(os.path.join(clean_snapshot, path))
        kept = table.where("false") if path == "activity_metric.parquet" else table
        kept.write.parquet(os.path.join(smaller, path))
    load = warehouse.stage(spark.createDataFrame([(1,)], "mloc_uid long"), "station", "small")
    warehouse.publish({"station": load})  # one station so far, so the next load grows by far more than a tenth
    report = {r.table_name: r for r in run_refresh(spark, smaller, warehouse).collect()}
    assert all(r.published for r in report.values()) and report["activity_metric"].row_count == 0

    limits = RefreshConfig(rules=[("activity_metric", 1, None, None, None)])
    fresh = Warehouse(spark, warehouse.root + "/ruled")
    assert not any(r.published for r in run_refresh(spark, smaller, fresh, limits).collect())


def test_install_reduces_results_to_current_versions_once(spark, clean_snapshot, warehouse):
    from hydromart.plans.refresh import install
    src = {t: read_table(spark, clean_snapshot, t) for t in SNAPSHOT_TABLES}
    install(warehouse, src, "job")
    kept = spark.read.parquet(f"{warehouse.root}/staging/*/current/sample_result")
    assert kept.count() == src["sample_result"].select("res_uid").distinct().count() == _live(warehouse)["result"]


def test_quarantine_stores_the_keys_of_each_parent_once(spark, warehouse):
    from hydromart.plans.refresh import quarantine_orphans
    # made-up rows: activity 2 has no station, so its result, and the limit of that, lack a parent too
    src = {
        "monitoring_location": spark.createDataFrame([(10,)], "mloc_uid long"),
        "activity": spark.createDataFrame([(1, 10, 1), (2, 77, 1), (3, None, 1), (None, 10, 1)],
                                          "act_uid long, mloc_uid long, act_last_change long"),
        "activity_metric": spark.createDataFrame([(1, 1), (2, 2), (3, None), (3, None)], "actmet_uid long, act_uid long"),
        "sample_result": spark.createDataFrame([(1, 1, 1), (2, 1, 1), (2, 2, 2), (3, None, 1)],
                                               "res_uid long, act_uid long, res_last_change long"),
        "result_detect_quant_limit": spark.createDataFrame([(1, 1), (2, 2)], "rdqlmt_uid long, res_uid long"),
        "result_lab_sample_prep": spark.createDataFrame([(1, 3), (2, 2)], "rlsprp_uid long, res_uid long")}
    clean = quarantine_orphans(src, warehouse, f"{warehouse.root}/clean")
    kept = {k.child: sorted(str(r[0]) for r in clean[k.child].select(k.child_key).collect()) for k in FOREIGN_KEYS}
    assert kept == {"activity": ["1", "3", "None"], "activity_metric": ["1", "3", "3"], "sample_result": ["1", "3"],
                    "result_detect_quant_limit": ["1"], "result_lab_sample_prep": ["1"]}
    assert warehouse.read_state("quarantine_result_activity").count() == 2  # both versions
    assert len([f for f in os.listdir(f"{warehouse.root}/clean") if f.startswith("parents_")]) == 3
