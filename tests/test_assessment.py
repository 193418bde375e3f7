"""Small made-up results with rows worked out by hand, and the laws of stored pieces."""

from __future__ import annotations

from hydromart import jobs
from hydromart.operators import assessment
from hydromart.plans import pieces
from hydromart.plans.pieces import write_key_pieces
from hydromart.session import cut_lineage, fresh_folder

RESULT = ("res_uid long, act_uid long, org_uid long, chr_uid long, res_measure string, msunt_uid long, "
          "ressta_uid long, res_detect_cond string, sample_fraction string")
CODE = "code_table string, code_uid long, code_value string, origin string"


def results(spark, *rows):
    """Rows of ``uid, activity, characteristic, measure, unit`` and optional further columns."""
    return spark.createDataFrame(
        [(r[0], r[1], 1, r[2], r[3], r[4], *(r[5:] + (None,) * (8 - len(r)))) for r in rows], RESULT)


def codes(spark, *rows):
    return spark.createDataFrame([(*r, "snapshot") for r in rows], CODE)


def unit_codes(spark, *more):
    names = ["mg/l", "ug/l", "deg C", "deg F", "count"]
    return codes(spark, *[("measurement_unit", i + 1, n) for i, n in enumerate(names)], *more)


def test_dissolved_above_total(spark):
    df = results(spark, (1, 1, 1, "3", 1, None, None, " Dissolved"), (2, 1, 1, "2", 1, None, None, "TOTAL "),
                 (3, 1, 1, "3.0", 1, None, None, "total"), (4, 1, 1, "1", 2, None, None, "total"),
                 (5, 1, 1, "<1", 1, None, None, "total"), (6, 2, 1, "1", 1, None, None, "total"),
                 (7, 3, 1, "9", None, None, None, "dissolved"), (8, 3, 1, "1", None, None, None, "total"))
    got = assessment.dissolved_above_total(df).select("dissolved_uid", "total_uid").collect()
    assert [tuple(r) for r in got] == [(1, 2)]


def test_harmonised_results(spark):
    df = results(spark, (1, 1, 1, "2", 1), (2, 1, 1, "n/a", 1), (3, 1, 1, "500", 2), (4, 1, 1, "7", 5), (5, 1, 1, "7", None),
                 (6, 1, 2, "50", 4), (7, 1, 2, "10", 3), (8, 1, 3, "1", 99))
    got = {r.res_uid: (r.main_value, r.main_unit) for r in assessment.harmonised_results(df, unit_codes(spark)).collect()}
    # characteristic 2 has a tie, which the smaller unit key wins
    assert got == {1: (2.0, "mg/l"), 3: (0.5, "mg/l"), 4: (None, "mg/l"), 5: (None, "mg/l"),
                   6: (10.0, "deg C"), 7: (10.0, "deg C"), 8: (None, None)}


def test_half_limit_statistics(spark):
    ref = unit_codes(spark, ("detection_quant_limit_type", 1, "Method Detection Level"))
    limits = spark.createDataFrame([(3, 1, "0.4", 1), (3, 1, "0.2", 2), (3, 9, "0.1", 1)],
                                   "res_uid long, dqltyp_uid long, rdqlmt_measure string, msunt_uid long")
    df = results(spark, (1, 1, 1, "3", 1), (2, 1, 1, "<2", 1), (3, 1, 1, "nd", 1), (4, 1, 1, "5", 1, None, "Not Detected"),
                 (5, 1, 1, "8", None), (6, 1, 2, "ND", 1))
    (row,) = assessment.half_limit_statistics(df, limits, ref).collect()
    # values 3, 1 and 0.2; result 4 is a non-detect without a limit
    assert (row.n, row.nondetects, row.substituted, row.min_value, row.max_value, row.median_value) == (3, 3, 2, 0.2, 3.0, 1.0)


def test_limit_exceedances(spark):
    ref = unit_codes(spark, ("result_status", 1, "Rejected"), ("activity_type", 1, "Quality Control Sample"))
    acts = spark.createDataFrame([(1, 10, None), (2, 10, 1), (3, 77, None)], "act_uid long, mloc_uid long, actyp_uid long")
    places = spark.createDataFrame([(10,)], "mloc_uid long")
    names = spark.createDataFrame([(1, "Arsenic"), (2, "Iron")], "chr_uid long, chr_name string")
    df = results(spark, (1, 1, 1, "10", 2), (2, 1, 1, "0.011", 1), (3, 1, 1, ">10", 2), (4, 1, 1, "<20", 2),
                 (5, 1, 1, ">5", 2), (6, 1, 1, "99", 2, 1), (7, 2, 1, "99", 2), (8, 3, 1, "99", 2), (9, 1, 2, "99", 2),
                 (10, 1, 1, "99", 5), (11, 1, 1, "<10", 2))
    got = assessment.limit_exceedances(df, acts, places, names, ref).collect()
    assert [tuple(r) for r in got] == [(10, "Arsenic", 6, 2, 2)]


def test_key_pieces(spark):
    df = spark.range(1, 2501).selectExpr("(id * 7919) % 100003 as k", "id as v")
    folder = fresh_folder(spark, "pieces-test")
    got = sorted(tuple(r) for r in write_key_pieces(df, "k", folder, max_rows=400).collect())
    assert [r[3] for r in got] == [400] * 6 + [100]
    assert all(a[2] < b[1] for a, b in zip(got, got[1:]))
    assert spark.read.parquet(folder).select("k", "v").exceptAll(df).isEmpty()
    empty = write_key_pieces(df.where("false"), "k", fresh_folder(spark, "pieces-test"))
    assert empty.isEmpty()


def test_key_pieces_number_rows_where_they_are(spark, monkeypatch):
    """Rows are stored in key order with their place, so no later step sorts ranges to number them."""
    stored = []
    monkeypatch.setattr(pieces, "cut_lineage", lambda df, purpose: stored.append(cut_lineage(df, purpose)) or stored[-1])
    df = spark.range(1, 2501).selectExpr("(id * 7919) % 100003 - 50000 as k", "if(id % 3 = 0, null, 'x') as v")
    folder = fresh_folder(spark, "pieces-test")
    got = pieces.write_key_pieces(df.repartition(5), "k", folder, max_rows=700)
    keys = sorted(r.k for r in df.collect())
    assert [r.k for r in stored[0].orderBy("_placed").collect()] == keys
    assert sorted(map(tuple, got.collect())) == [
        (i, part[0], part[-1], len(part)) for i, part in enumerate(keys[n:n + 700] for n in range(0, 2500, 700))]
    assert spark.read.parquet(folder).select("k", "v").exceptAll(df).isEmpty()


def test_staged_key_ranges(spark, odd_root):
    got = jobs.staged_key_ranges(spark, odd_root).groupBy("table_name").sum("row_count").collect()
    assert dict(map(tuple, got)) == {
        "station": jobs.transform_station(spark, odd_root).count(),
        "activity": jobs.transform_activity(spark, odd_root).count(),
        "activity_metric": jobs.transform_activity_metric(spark, odd_root).count(),
        "result": jobs.transform_result(spark, odd_root).count(),
        "detection_limit": jobs.transform_detection_limit(spark, odd_root).count()}
