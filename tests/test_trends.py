"""Trend statistics against brute force over all pairs (small made-up series)."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd

from conftest import data_dir
from hydromart import jobs


def brute(t, v):
    slopes, s = [], 0
    for i, j in itertools.combinations(range(len(t)), 2):
        if t[i] != t[j]:
            a, b = (i, j) if t[i] < t[j] else (j, i)
            slopes.append((v[b] - v[a]) / (t[b] - t[a]))
            s += int(np.sign(v[b] - v[a]))
    return len(slopes), float(np.median(slopes)), s


def test_sens_slope_job_matches_brute_force(spark):
    df = jobs.sens_slope_trend(spark, data_dir("sf0.01"))
    rows = df.collect()
    assert rows
    from hydromart.operators.reports import trend_points
    from hydromart.sources.snapshot import Snapshot
    s = Snapshot(spark, data_dir("sf0.01"))
    pts = trend_points(s.current_result, s.current_activity).toPandas()
    groups = {k: g for k, g in pts.groupby(["mloc_uid", "chr_uid", "msunt_uid"])}
    assert len(rows) == sum(1 for g in groups.values() if len(g) >= 4)
    for r in rows[:200]:
        g = groups[(r.mloc_uid, r.chr_uid, r.msunt_uid)]
        bp, bs, bk = brute(g.t.to_numpy(), g.value.to_numpy())
        assert (r.n, r.pairs, r.s) == (len(g), bp, bk)
        assert math.isclose(r.sens_slope, bs, rel_tol=1e-9, abs_tol=1e-9)
