"""Streaming jobs: late and repeated rows, and restarts from the checkpoint.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

from hydromart.plans.upsert import VersionedTable
from hydromart.streaming import jobs as streams

SCHEMA = "res_uid long, res_measure string, res_last_change timestamp_ntz"
T1, T2, T3 = datetime(2020, 1, 1), datetime(2021, 1, 1), datetime(2022, 1, 1)


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder))


def test_upsert_stream_keeps_newest_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    table = VersionedTable(spark, f"{root}/table", "res_uid", "res_last_change", buckets=4)
    _arrive(spark, f"{root}/in", [(1, "b", T2), (2, "x", T1)])
    _arrive(spark, f"{root}/in", [(1, "a", T1), (2, "x", T1)])          # late and repeated
    streams.upsert_results_stream(_stream(spark, f"{root}/in"), table,
                                  f"{root}/cp").awaitTermination()
    table = VersionedTable(spark, f"{root}/table", "res_uid", "res_last_change", buckets=4)
    _arrive(spark, f"{root}/in", [(1, "c", T3), (3, "z", T1), (1, "a", T1)])
    streams.upsert_results_stream(_stream(spark, f"{root}/in"), table,
                                  f"{root}/cp").awaitTermination()       # restart
    got = sorted((r.res_uid, r.res_measure, r.res_last_change) for r in table.read().collect())
    assert got == [(1, "c", T3), (2, "x", T1), (3, "z", T1)]


def test_log_alert_stream_emits_each_alert_once(spark):
    root = tempfile.mkdtemp(prefix="alerts-")
    schema = ("log_id long, feed string, log_kind string, log_name string, "
              "modified_at timestamp_ntz, body string")
    first = [(1, "a", "run", "r.log", T1, "ok\nORA-00942 table missing\n")]
    second = [(2, "a", "run", "r.log", T2, "cp: Permission denied\n")]
    for rows in (first, second):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        logs = spark.readStream.schema(schema).parquet(f"{root}/in")
        streams.log_alerts_stream(logs, f"{root}/alerts", f"{root}/cp").awaitTermination()
    got = sorted((r.log_id, r.line_no, r.rule_id) for r in spark.read.parquet(f"{root}/alerts").collect())
    assert got == [(1, 2, 1), (2, 1, 6)]


def test_daily_count_stream_counts_late_and_repeated_rows_once(spark):
    root = tempfile.mkdtemp(prefix="counts-")
    acts = spark.createDataFrame(
        [(10, 1, datetime(2020, 5, 1, 9)), (11, 1, datetime(2020, 5, 1, 15)),
         (12, None, datetime(2020, 5, 2, 9))],
        "act_uid long, mloc_uid long, act_start_time timestamp_ntz")
    schema = "res_uid long, act_uid long, res_last_change timestamp_ntz"
    for rows in ([(1, 10, T2), (2, 11, T1)], [(1, 10, T1), (3, 11, T3), (4, 12, T1), (5, 99, T1)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
    results = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    streams.daily_station_counts_stream(spark, results, acts, f"{root}/out",
                                        f"{root}/cp").awaitTermination()
    got = [(r.mloc_uid, str(r.sample_date), r.results)
           for r in streams.latest_version(spark, f"{root}/out").collect()]
    assert got == [(1, "2020-05-01", 3)]


def test_export_watch_stream_decides_per_feed(spark):
    root = tempfile.mkdtemp(prefix="watch-")
    schema = ("log_id long, feed string, log_kind string, log_name string, "
              "modified_at timestamp_ntz, body string")
    body = "/exports/a_weekly_01.dmp\nJob successfully completed at Sun Jan 7 03:04:05 2018\n"
    logs = [(1, "a", "export", "a_weekly.log", T2, body),
            (2, "b", "export", "b_weekly.log", T2, "Job stopped\n"),
            (3, "a", "run", "r.log", T2, "ORA-1\n")]
    spark.createDataFrame(logs, schema).coalesce(1).write.parquet(f"{root}/in")
    listing = spark.createDataFrame(
        [("a", "local", "a_weekly.ref", 1, T1)],
        "feed string, side string, file_name string, size_bytes long, modified_at timestamp_ntz")
    stream = spark.readStream.schema(schema).parquet(f"{root}/in")
    streams.export_watch_stream(stream, listing, f"{root}/decisions",
                                f"{root}/cp").awaitTermination()
    got = {r.feed: (r.action, r.job_id) for r in streams.latest_decisions(spark, f"{root}/decisions").collect()}
    assert got == {"a": ("load", "Jan 7 03:04:05 2018"), "b": ("error", None)}
