"""Taking back a load, and loading tables without a declared schema."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from hydromart.plans.refresh import load_undeclared
from hydromart.plans.warehouse import Warehouse

LATER_PROCESS = """
import sys
from hydromart.plans.warehouse import Warehouse
from hydromart.session import build_session
wh = Warehouse(build_session("local[2]", "rollback", 2), sys.argv[1])
wh.rollback(3)
try:
    wh.rollback(3)
except LookupError:
    print("no earlier load")
"""


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="loads-"))


def load(warehouse, source_id, job_id, **rows):
    frames = {t: warehouse.spark.createDataFrame([(k,) for k in keys], "k long") for t, keys in rows.items()}
    warehouse.publish({t: warehouse.stage(df, t, f"{source_id}-{job_id}") for t, df in frames.items()}, source_id)
    warehouse.record_last_load(source_id, job_id)


def state(warehouse):
    live = {(t, r.data_source_id, r.k) for t in ("station", "activity")
            for r in warehouse.spark.table(warehouse.live(t)).collect()}
    return live, {tuple(r) for r in warehouse.read_state("last_load").collect()}


def test_rollback_in_a_later_process(spark, warehouse):
    load(warehouse, 3, "first", station=[1], activity=[1, 2])
    first = state(warehouse)
    load(warehouse, 3, "second", station=[5, 6], activity=[])
    load(warehouse, 2, "other", station=[7], activity=[8])
    other = {("station", 2, 7), ("activity", 2, 8)}
    top = str(Path(sys.modules[Warehouse.__module__].__file__).parents[2])
    ran = subprocess.run([sys.executable, "-c", LATER_PROCESS, warehouse.root], capture_output=True, text=True,
                         env=os.environ | {"PYTHONPATH": top}, timeout=300)
    assert "no earlier load" in ran.stdout, ran.stderr[-2000:]
    live, records = state(Warehouse(spark, warehouse.root))
    assert live == first[0] | other
    assert {r for r in records if r[0] == 3} == first[1] and {r[1] for r in records} == {"first", "other"}


def test_rollbacks_and_new_loads_in_turn(warehouse):
    load(warehouse, 3, "a", station=[1], activity=[1])
    a = state(warehouse)
    load(warehouse, 3, "b", station=[2], activity=[2])
    b = state(warehouse)
    load(warehouse, 3, "c", station=[3], activity=[3])
    warehouse.rollback(3)
    assert state(warehouse) == b
    load(warehouse, 3, "d", station=[4], activity=[4])
    for expected in (b, a):
        warehouse.rollback(3)
        assert state(warehouse) == expected
    for source in (3, 9):
        with pytest.raises(LookupError):
            warehouse.rollback(source)
    assert state(warehouse) == a


def test_a_table_that_the_earlier_load_lacked_stops_the_rollback(warehouse):
    load(warehouse, 3, "a", station=[1])
    load(warehouse, 3, "b", station=[2], activity=[2])
    before = state(warehouse)
    with pytest.raises(LookupError):
        warehouse.rollback(3)
    assert state(warehouse) == before


def test_undeclared_tables_replace_rows_and_schema(spark, warehouse):
    def snapshot(**tables):
        folder = tempfile.mkdtemp(prefix="landed-")
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    old = snapshot(a=([(1, "x"), (1, "x"), (None, "")], "`odd name` int, b string"), c=([], "v array<float>, t timestamp_ntz"))
    report = {tuple(r) for r in load_undeclared(warehouse, old, ("a", "c")).collect()}
    assert report == {("a", "odd name", 1, "int", 3, 1), ("a", "b", 2, "string", 3, 0),
                      ("c", "v", 1, "array<float>", 0, 0), ("c", "t", 2, "timestamp_ntz", 0, 0)}

    with pytest.raises(AnalysisException):
        load_undeclared(warehouse, snapshot(a=([(9,)], "z long")), ("a", "missing"))
    assert spark.table(warehouse.landed("a")).columns == ["odd name", "b"]

    new = snapshot(a=([("y",)], "b string"), c=([([1.0], None)], "v array<float>, t timestamp_ntz"))
    load_undeclared(warehouse, new, ("a",))
    later = Warehouse(spark, warehouse.root)
    for wh in (warehouse, later):
        assert [r.asDict() for r in spark.table(wh.landed("a")).collect()] == [{"b": "y"}]
        assert spark.table(wh.landed("c")).count() == 0
