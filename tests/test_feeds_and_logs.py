"""Edge cases of export detection, job ids, manifests, landing plans and log rules.

All logs and listings below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from hydromart.operators import feeds, runlog
from hydromart.sources.logs import log_lines

LOG_SCHEMA = ("log_id long, feed string, log_kind string, log_name string, "
              "modified_at timestamp_ntz, body string")
LIST_SCHEMA = "feed string, side string, file_name string, size_bytes long, modified_at timestamp_ntz"
T0 = datetime(2026, 1, 10, 12, 0, 0)


def logs(spark, *rows):
    return spark.createDataFrame(list(rows), LOG_SCHEMA)


def listing(spark, *rows):
    return spark.createDataFrame(list(rows), LIST_SCHEMA)


def export(i, feed, body, at=T0):
    return (i, feed, "export", f"{feed}_weekly.log", at, body)


JOB = 'Job "X"."E" successfully completed at Sun Jan 7 03:04:05 2018\n'


def test_completion_is_a_case_sensitive_substring(spark):
    lf = logs(spark, export(1, "a", f"/exports/a_weekly_01.dmp\n{JOB}"),
              export(2, "b", "/exports/b_weekly_01.dmp\nJob unsuccessfully completed Jan 7 03:04:05 2018\n"),
              export(3, "c", "/exports/c_weekly_01.dmp\nJob Successfully Completed Jan 7 03:04:05 2018\n"),
              export(4, "d", ""))
    got = {r.feed: (r.complete, r.action)
           for r in feeds.detect_new_exports(lf, listing(spark)).collect()}
    assert got == {"a": (True, "load"), "b": (True, "load"), "c": (False, "error"),
                   "d": (False, "error")}


@pytest.mark.parametrize("marker,expected", [
    (None, True), (datetime(2026, 1, 9), True), (T0, False), (datetime(2026, 1, 11), False)])
def test_marker_absent_older_equal_newer(spark, marker, expected):
    lf = logs(spark, export(1, "a", f"/exports/a_weekly_01.dmp\n{JOB}"))
    rows = [("a", "local", "a_weekly.ref", 10, marker)] if marker else []
    got = feeds.detect_new_exports(lf, listing(spark, *rows)).collect()[0]
    assert got.is_new is expected
    assert got.action == ("load" if expected else "skip")


def test_job_id_is_last_by_position_and_needs_single_space(spark):
    body = ("Export started Sun Jan 7 03:04:05 2018\nmid Sat Jan 6 01:00:00 2018\n"
            "Log closed Nov  9 03:00:00 2018\n")
    got = feeds.job_ids(logs(spark, export(1, "a", body))).collect()[0]
    assert got.job_id == "Jan 6 01:00:00 2018"
    assert got.job_time == datetime(2018, 1, 6, 1, 0, 0)
    assert feeds.job_ids(logs(spark, export(2, "b", "no clock here\n"))).count() == 0


def test_manifest_two_names_on_a_line_and_repeats(spark):
    body = "x\n/exports/a_weekly_02.dmp /exports/a_weekly_01.dmp\n/exports/a_weekly_02.dmp\nb_weekly_03.dmp\n"
    got = {(r.file_name, r.first_line_no)
           for r in feeds.manifest(logs(spark, export(1, "a", body))).collect()}
    assert got == {("a_weekly_02.dmp", 2), ("a_weekly_01.dmp", 2)}


def test_landing_plan(spark):
    body = f"/exports/a_weekly_02.dmp\n/exports/a_weekly_01.dmp\n/exports/a_weekly_04.dmp\n{JOB}"
    lf = logs(spark, export(1, "a", body))
    old, new = datetime(2026, 1, 1), datetime(2026, 1, 5)
    lst = listing(spark,
                  ("a", "remote", "a_weekly_01.dmp", 100, old),
                  ("a", "remote", "a_weekly_02.dmp", 200, new),
                  ("a", "local", "a_weekly_01.dmp", 100, old),
                  ("a", "local", "a_weekly_01.dmp", 100, old),
                  ("a", "local", "a_weekly_02.dmp", 200, old),
                  ("a", "local", "a_weekly_03.dmp", 300, old),
                  ("a", "local", "old_a_weekly_05.dmp", 300, old),
                  ("a", "local", "notes.txt", 1, old))
    got = {(r.file_name, r.action, r.url) for r in feeds.landing_plan(lf, lst).collect()}
    assert got == {
        ("a_weekly_02.dmp", "fetch", "https://downloads.example.org/exports/a_weekly_02.dmp"),
        ("a_weekly_03.dmp", "delete", None),
        ("old_a_weekly_05.dmp", "delete", None),
        ("a_weekly_04.dmp", "missing_remote", None),
    }


def test_lines_split_and_carriage_returns(spark):
    lf = logs(spark, (1, "a", "run", "r.log", T0, "one\r\n two\r\r\nthree\rx\n"),
              (2, "a", "run", "r.log", T0, ""), (3, "a", "run", "r.log", T0, "no newline"))
    got = [(r.log_id, r.line_no, r.line) for r in log_lines(lf).orderBy("log_id", "line_no").collect()]
    assert got == [(1, 1, "one"), (1, 2, " two\r"), (1, 3, "three\rx"), (3, 1, "no newline")]


def test_error_rules(spark):
    body = "\n".join(["java -V", "Permission denied", "cp: Permission denied", "ORA-00942",
                      "x SP2-0310", " Warning: Package Body created with compilation errors.",
                      "sqlplus: error", "a sqlplus: error", "fine line"]) + "\n"
    lf = logs(spark, (1, "a", "run", "r.log", T0, body))
    got = {r.line_no: r.rule_id for r in runlog.scan_logs(lf).collect()}
    assert got == {1: 4, 3: 6, 4: 1, 5: 2, 6: 3, 8: 5}


def test_step_durations_and_failure_report(spark):
    body = ("load start time: 2026-01-01 10:00:00.000000 -06:00\n"
            "load end time: 2026-01-01 11:30:00.500000 -06:00\n"
            "publish start time: 2026-01-01 12:00:00.000000 +05:45\n"
            "ORA-01652: unable to extend\n")
    lf = logs(spark, (1, "a", "run", "r.log", T0, body))
    steps = {r.step: r for r in runlog.step_durations(lf).collect()}
    assert steps["load"].started_at == datetime(2026, 1, 1, 16, 0, 0)
    assert steps["load"].elapsed_us == 5_400_500_000
    assert steps["publish"].started_at == datetime(2026, 1, 1, 6, 15, 0)
    assert steps["publish"].ended_at is None
    rep = runlog.run_failure_report(lf).collect()[0]
    assert (rep.steps_started, rep.steps_ended, rep.failed_step) == (2, 1, "publish")
    assert (rep.first_error_line_no, rep.first_error_rule, rep.finished) == (4, 1, False)


def test_step_lines_with_impossible_dates_are_left_out(spark):
    from hydromart.operators.runlog import step_events
    lines = spark.createDataFrame(
        [("load start time: 2026-02-30 01:02:03.000000 +00:00",), ("load end time: 2026-02-28 01:02:03.000000 -05:30",)],
        "line string")
    assert [str(r.at_utc) for r in step_events(lines).collect()] == ["2026-02-28 06:32:03"]


def test_state_codes_are_padded_but_never_cut(spark):
    from hydromart.functions.measures import state_code
    codes = spark.createDataFrame([("6",), ("06",), ("006",), ("",), (None,)], "c string")
    assert [r[0] for r in codes.select(state_code("c")).collect()] == ["06", "06", "006", "00", None]
