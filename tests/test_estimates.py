"""Estimates within their stated error, and the stratified sample's exact sizes."""

from __future__ import annotations

import math

import pandas as pd

from conftest import duck_rows, data_dir
from hydromart import jobs

CURRENT = """
WITH r AS (SELECT * FROM sample_result
           QUALIFY row_number() OVER (PARTITION BY res_uid ORDER BY res_last_change DESC) = 1),
a AS (SELECT * FROM activity
      QUALIFY row_number() OVER (PARTITION BY act_uid ORDER BY act_last_change DESC) = 1)
"""


def test_distinct_stations_within_ten_percent(spark):
    root = data_dir("sf0.01")
    _, exact = duck_rows(root, CURRENT + """
        SELECT s.chr_uid, year(a.act_start_time), count(DISTINCT a.mloc_uid)
        FROM sample_result s JOIN a ON s.act_uid = a.act_uid WHERE a.mloc_uid IS NOT NULL
        GROUP BY 1, 2""")
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_stations(spark, root).collect()}
    assert len(got) == len(exact)
    for c, y, n in exact:
        assert abs(got[(c, y)] - n) <= 0.1 * n


def test_quantiles_within_rank_bound(spark):
    root = data_dir("sf0.01")
    res = pd.read_parquet(f"{root}/sample_result.parquet")
    res = res.sort_values("res_last_change").drop_duplicates("res_uid", keep="last")
    t = res.res_measure.str.strip()
    ok = t.str.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", na=False)
    res = res[ok & res.msunt_uid.notna()].assign(value=t[ok].astype(float))
    got = {(r.chr_uid, r.msunt_uid): r for r in
           jobs.approx_characteristic_quantiles(spark, root).collect()}
    for (c, u), g in res.groupby(["chr_uid", "msunt_uid"]):
        row = got[(c, int(u))]
        v = g.value.sort_values().to_numpy()
        n = len(v)
        assert row.n == n
        for q, est in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo = (v < est).sum() + 1
            hi = (v <= est).sum()
            assert hi >= lo, "estimate is not a value of the group"
            target = q * n
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)


def test_top_characteristics_bounds(spark):
    root = data_dir("sf0.01")
    _, exact = duck_rows(root, CURRENT + """,
        st AS (SELECT mloc_uid, min(st_fips_cd) AS s FROM monitoring_location GROUP BY 1)
        SELECT lpad(st.s, 2, '0'), r.chr_uid, count(*) FROM sample_result r
        JOIN a ON r.act_uid = a.act_uid JOIN st ON a.mloc_uid = st.mloc_uid
        WHERE st.s IS NOT NULL GROUP BY 1, 2""")
    true = {}
    for s, c, n in exact:
        true.setdefault(s, {})[c] = n
    rows = jobs.approx_top_characteristics(spark, root).collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r.state_cd, []).append(r)
    assert set(by_state) == set(true)
    for s, lst in by_state.items():
        counts = true[s]
        total = sum(counts.values())
        e = 0.001 * total
        c10 = sorted(counts.values(), reverse=True)[:10][-1]
        assert len(lst) == min(10, len(counts))
        lst.sort(key=lambda r: r["rank"])
        for r in lst:
            assert counts[r.chr_uid] <= r.count_est <= counts[r.chr_uid] + e
            assert counts[r.chr_uid] >= c10 - 2 * e
        assert all(a.count_est >= b.count_est for a, b in zip(lst, lst[1:]))
