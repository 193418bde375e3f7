"""Physical plans: lookups broadcast, scans prune columns and push filters, live reads
prune partitions, and only the jobs that need Python start Python workers."""

from __future__ import annotations

import shutil
import tempfile

from conftest import data_dir
from hydromart import jobs
from hydromart.operators.transforms import build_detection_limit
from hydromart.operators.versions import whole_versions
from hydromart.plans.warehouse import Warehouse


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def scan_schema(plan: str, table: str) -> str:
    line = [x for x in plan.splitlines() if f"{table}.parquet" in x][0]
    return line.split("ReadSchema: ")[1]


def test_lookups_broadcast_and_result_scan_prunes_columns(spark):
    plan = plan_of(jobs.transform_result(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # current versions keep only the columns a job uses, down to the Parquet scan
    scan = scan_schema(plan, "sample_result")
    assert "res_lab_comment" not in scan and "res_measure" in scan
    pruned = plan_of(jobs.parse_result_measure(spark, data_dir("sf0.01")))
    assert scan_schema(pruned, "sample_result") == (
        "struct<res_uid:bigint,res_measure:string,res_detect_cond:string,"
        "res_last_change:timestamp_ntz>")


def test_filters_reach_the_scan(spark):
    plan = plan_of(jobs.transform_activity_metric(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(code_table), EqualTo(origin,snapshot)" in plan
    runs = plan_of(jobs.step_durations(spark, data_dir("sf0.01")))
    assert "EqualTo(log_kind,run)" in runs


def test_live_reads_prune_partitions(spark):
    root = tempfile.mkdtemp(prefix="warehouse-")
    wh = Warehouse(spark, root)
    df = spark.createDataFrame([(1, "x")], "k long, v string")
    for source in (2, 3):
        wh.publish({"station": wh.stage(df, "station", f"s{source}")}, source_id=source)
    plan = plan_of(spark.table(wh.live("station")).where("data_source_id = 3"))
    assert "PartitionFilters: [isnotnull(data_source_id" in plan
    assert "(data_source_id#" in plan and "= 3)" in plan
    shutil.rmtree(root)


def test_python_only_where_needed(spark):
    assert "ArrowEvalPython" in plan_of(jobs.org_name_duplicates(spark, data_dir("sf0.01")))
    for job in (jobs.create_summaries, jobs.check_referential_integrity, jobs.scan_run_logs):
        plan = plan_of(job(spark, data_dir("sf0.01")))
        assert "Python" not in plan, job.__name__


def test_whole_versions_are_the_latest_ones(spark):
    rows = spark.createDataFrame([(1, 5, "old"), (1, 7, None), (1, 7, None), (2, 3, "only")],
                                 "k long, changed long, v string")
    whole = whole_versions(rows, "k", "changed")
    assert sorted(map(tuple, whole.collect())) == [(1, 7, None), (2, 3, "only")]


def test_limits_are_dealt_once_for_storing_and_repeats(spark):
    """Limit 2 comes twice and one has no key; both ways of building give the same rows."""
    limits = spark.createDataFrame([(k, k % 5, 1, "0.5", 1) for k in [2, *range(40)]] + [(None, 1, 1, "9", 1)],
                                   "rdqlmt_uid long, res_uid long, dqltyp_uid long, rdqlmt_measure string, msunt_uid long")
    res = spark.createDataFrame([(1, 10), (2, None), (None, 7)], "res_uid long, act_uid long")
    codes = spark.createDataFrame([("measurement_unit", 1, "mg/l", "snapshot")],
                                  "code_table string, code_uid long, code_value string, origin string")
    plain, dealt = (build_detection_limit(limits, res, codes, current=True, by_key=b) for b in (False, True))
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, plain.collect())) and dealt.count() == 40
    plan = plan_of(dealt.sortWithinPartitions("rdqlmt_uid"))
    above = plan[:plan.index("rangepartitioning")]  # nothing moves rows again, and repeats leave in key order
    assert "hashpartitioning(rdqlmt_uid" not in plan and "SortMergeJoin" not in above
    assert above.count("Sort [rdqlmt_uid") == 1 and above.index("SortAggregate") < above.index("Sort [rdqlmt_uid")
