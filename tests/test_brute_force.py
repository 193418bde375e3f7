"""Jobs without reference SQL, checked against straightforward Python versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from conftest import data_dir
from hydromart import jobs
from hydromart.operators import spatial
from hydromart.sources.snapshot import Snapshot


def _pairs_within(df: pd.DataFrame, limit: float = 100.0):
    r = 6_371_008.8
    rows = df.to_dict("records")
    out = []
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            p1, p2 = math.radians(a["latitude"]), math.radians(b["latitude"])
            dp, dl = p2 - p1, math.radians(b["longitude"] - a["longitude"])
            h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
            if 2 * r * math.asin(math.sqrt(min(1.0, h))) <= limit:
                out.append((a["mloc_uid"], b["mloc_uid"]))
    return out


def test_colocation_groups_match_union_find(spark):
    root = data_dir("odd")
    got = {r["mloc_uid"]: (r["group_id"], r["group_size"])
           for r in jobs.station_colocation_groups(spark, root).collect()}
    loc = pd.read_parquet(f"{root}/monitoring_location.parquet")
    loc = loc.dropna(subset=["mloc_uid", "latitude", "longitude"])
    loc = loc[loc.latitude.between(-90, 90) & loc.longitude.between(-180, 180)
              & ~((loc.latitude == 0) & (loc.longitude == 0))].drop_duplicates("mloc_uid")
    parent = {u: u for u in loc.mloc_uid}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    for a, b in _pairs_within(loc):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {u: find(u) for u in parent}
    sizes = pd.Series(list(groups.values())).value_counts().to_dict()
    expected = {u: (g, sizes[g]) for u, g in groups.items()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_station_pairs_never_broadcast_the_cubes(spark, odd_root):
    """A small file of stations becomes 27 rows each, more than a driver may hold."""
    stations = spatial.valid_stations(Snapshot(spark, odd_root).monitoring_location)
    plan = spatial.colocated_pairs(stations)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan


def test_stations_at_one_point_share_a_site(spark):
    # 3 uids at one point, one 90 m north of it, one 90 m further, one far away
    north = 90 / 111_195
    rows = [(5, 40.0), (2, 40.0), (9, 40.0), (1, 40.0 + north), (7, 40.0 + 2 * north), (4, 41.0)]
    stations = spark.createDataFrame([(u, 1, lat, -90.0) for u, lat in rows],
                                     "mloc_uid long, org_uid long, latitude double, longitude double")
    got = {r["mloc_uid"]: (r["group_id"], r["group_size"]) for r in spatial.site_groups(stations).collect()}
    assert got == {u: (1, 5) for u in (1, 2, 5, 7, 9)} | {4: (4, 1)}


def _sigma_clip(values: np.ndarray, k: float = 3.0):
    kept, rounds = values, 0
    while True:
        m, sd = kept.mean(), kept.std()
        keep = np.abs(kept - m) <= k * sd
        if keep.all():
            return kept, rounds
        kept, rounds = kept[keep], rounds + 1


def test_sigma_clip_matches_loop(spark):
    root = data_dir("sf0.01")
    got = {(r["chr_uid"], r["msunt_uid"]): r for r in jobs.iterative_sigma_clip(spark, root).collect()}
    res = pd.read_parquet(f"{root}/sample_result.parquet")
    res = res.sort_values("res_last_change").drop_duplicates("res_uid", keep="last")
    t = res.res_measure.str.strip()
    ok = t.str.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", na=False)
    res = res[ok & res.msunt_uid.notna()].assign(value=t[ok].astype(float))
    assert len(got) == res.groupby(["chr_uid", "msunt_uid"]).ngroups
    clipped_somewhere = False
    for (c, u), g in res.groupby(["chr_uid", "msunt_uid"]):
        kept, rounds = _sigma_clip(g.value.to_numpy())
        row = got[(c, int(u))]
        assert row["n_start"] == len(g) and row["n_kept"] == len(kept)
        assert row["rounds"] == rounds
        assert math.isclose(row["mean"], kept.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(row["sd"], kept.std(), rel_tol=1e-6, abs_tol=1e-9)
        clipped_somewhere |= rounds > 0
    assert clipped_somewhere


def test_station_visits_edges(spark):
    from datetime import datetime, timedelta

    from hydromart.operators.reports import station_visits
    t0 = datetime(2020, 3, 8, 1, 30)
    # made-up activities: exactly two hours apart stays one visit; a tie on start time;
    # a gap just over two hours; a chain crossing several two-hour buckets
    rows = [(1, 10, t0), (1, 11, t0 + timedelta(hours=2)), (1, 9, t0 + timedelta(hours=2)),
            (1, 12, t0 + timedelta(hours=4, seconds=1)),
            (1, 13, t0 + timedelta(hours=5, minutes=50)), (1, 14, t0 + timedelta(hours=7, minutes=40)),
            (2, 20, t0), (None, 30, t0)]
    df = spark.createDataFrame(rows, "mloc_uid long, act_uid long, act_start_time timestamp_ntz")
    got = sorted((r.mloc_uid, r.visit_start, r.visit_end, r.activities, r.first_act_uid)
                 for r in station_visits(df).collect())
    assert got == [
        (1, t0, t0 + timedelta(hours=2), 3, 9),
        (1, t0 + timedelta(hours=4, seconds=1), t0 + timedelta(hours=7, minutes=40), 3, 12),
        (2, t0, t0, 1, 20),
    ]


def test_nearest_station_with_shared_points(spark):
    from hydromart.operators.spatial import nearest_stations
    # made-up stations: three at one point, two at another, one alone
    rows = [(5, 1, 40.0, -105.0), (3, 1, 40.0, -105.0), (9, 1, 40.0, -105.0),
            (7, 1, 40.001, -105.0), (4, 1, 40.001, -105.0), (8, 1, 41.0, -105.0)]
    df = spark.createDataFrame(rows, "mloc_uid long, org_uid long, latitude double, longitude double")
    got = {r.mloc_uid: (r.nearest_uid, round(r.distance_m, 3)) for r in nearest_stations(df).collect()}
    near = round(got[8][1], 3)
    assert got == {3: (5, 0.0), 5: (3, 0.0), 9: (3, 0.0), 4: (7, 0.0), 7: (4, 0.0), 8: (4, near)}


def test_snapshot_diff(spark):
    from datetime import datetime

    from hydromart.operators.reports import snapshot_diff
    t1, t2, t3 = datetime(2020, 1, 1), datetime(2021, 1, 1), datetime(2022, 1, 1)
    schema = "res_uid long, res_last_change timestamp_ntz, res_measure string, ressta_uid long"
    # made-up versions: 1 unchanged, 2 corrected (status only), 3 new, 4 measure to NULL
    old = spark.createDataFrame([(1, t1, "1.0", 1), (2, t1, "2.0", 3), (2, t1, "2.0", 3),
                                 (4, t1, "4.0", 1)], schema)
    new = old.unionByName(spark.createDataFrame(
        [(2, t2, "2.0", 4), (3, t3, "3.0", 1), (4, t2, None, 1)], schema))
    got = {r.res_uid: (r.change, r.measure_changed, r.status_changed)
           for r in snapshot_diff(old, new).collect()}
    assert got == {1: ("unchanged", False, False), 2: ("changed", False, True),
                   3: ("added", None, None), 4: ("changed", True, False)}
