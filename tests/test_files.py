"""Listing a landing folder, copying planned pieces, and reading log files from storage.

All files here are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
import time

from hydromart.sources.files import list_files, sync_files
from hydromart.sources.logs import log_lines, read_log_files


def _write(path, text, mtime):
    with open(path, "w") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_list_and_sync(spark):
    remote, local = tempfile.mkdtemp(prefix="remote-"), tempfile.mkdtemp(prefix="local-")
    t = time.time() - 3600
    _write(f"{remote}/a_weekly_01.dmp", "one", t)
    _write(f"{remote}/a_weekly_02.dmp", "two!", t)
    _write(f"{local}/a_weekly_01.dmp", "one", t)
    _write(f"{local}/notes.txt", "n", t)
    listed = {r.file_name: r.size_bytes for r in list_files(spark, local, r"_weekly_\d\d\.dmp").collect()}
    assert listed == {"a_weekly_01.dmp": 3}
    plan = spark.createDataFrame([("a", "a_weekly_02.dmp", "fetch", None),
                                  ("a", "a_weekly_03.dmp", "fetch", None),
                                  ("a", "notes.txt", "delete", None)],
                                 "feed string, file_name string, action string, url string")
    status = {r.file_name: r.status for r in sync_files(plan, remote, local, parallel=2).collect()}
    assert status == {"a_weekly_02.dmp": "copied", "a_weekly_03.dmp": "failed"}
    assert open(f"{local}/a_weekly_02.dmp").read() == "two!"
    assert abs(os.stat(f"{local}/a_weekly_02.dmp").st_mtime - t) < 1
    assert os.path.exists(f"{local}/notes.txt")
    assert sorted(os.listdir(local)) == ["a_weekly_01.dmp", "a_weekly_02.dmp", "notes.txt"]


def test_read_log_files(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    _write(f"{folder}/a_weekly.log", "line one\r\nline two\n", time.time())
    logs = read_log_files(spark, f"{folder}/a_weekly.log", "a", "export")
    rows = log_lines(logs).orderBy("line_no").collect()
    assert [(r.log_name, r.line_no, r.line) for r in rows] == [
        ("a_weekly.log", 1, "line one"), ("a_weekly.log", 2, "line two")]
