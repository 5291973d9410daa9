"""Analytics checked against brute-force pandas versions on small staged tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerolake.operators import air_quality, ingest, registry
from aerolake.sources.tables import read_raw, read_table

KEYS = ["lat_key", "lon_key"]


@pytest.fixture(scope="module")
def staged(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    w = ingest.stage_weather(read_raw(spark, d, "weather")).cache()
    p = ingest.stage_pollution(read_raw(spark, d, "pollution")).cache()
    return w, p, d


def _pdf(df, ts_cols=()):
    out = df.withColumns({c: F.unix_seconds(c) for c in ts_cols}).toPandas()
    return out.rename(columns={"dt": "ts"})


def test_rolling_24h_pm25(staged):
    _, p, _ = staged
    got = _pdf(air_quality.rolling_24h_pm25(p), ["dt"]).set_index(["run_id", *KEYS])
    rows = _pdf(p.where("dt is not null"), ["dt"])
    for _, r in rows.iterrows():
        same = rows[(rows.lat_key == r.lat_key) & (rows.lon_key == r.lon_key) & (rows.ts > r.ts - 86400)
                    & (rows.ts <= r.ts) & rows.pm2_5.notna()]
        g = got.loc[(r.run_id, r.lat_key, r.lon_key)]
        assert g.n_24h == len(same)
        if len(same):
            assert math.isclose(g.avg_24h, same.pm2_5.astype(float).mean(), rel_tol=1e-9)


def test_pollution_episodes(staged):
    _, p, _ = staged
    got = sorted((r.lat_key, r.lon_key, r.start_dt, r.end_dt, r.n_obs)
                 for r in _pdf(air_quality.pollution_episodes(p, threshold=3.0), ["start_dt", "end_dt"]).itertuples())
    rows = _pdf(p.where("dt is not null and aqi is not null"), ["dt"]).sort_values(["ts", "run_id"])
    expected = []
    for key, grp in rows.groupby(KEYS):
        cur = []
        for _, r in grp.iterrows():
            if r.aqi >= 3:
                cur.append(r)
            elif cur:
                expected.append((*key, cur[0].ts, cur[-1].ts, len(cur)))
                cur = []
        if cur:
            expected.append((*key, cur[0].ts, cur[-1].ts, len(cur)))
    assert got == sorted(expected)


def test_pollutant_outliers_median_and_mad(staged):
    _, p, _ = staged
    got = _pdf(air_quality.pollutant_outliers(p, min_count=10, cutoff=2.0))
    rows = _pdf(p)
    expected = set()
    for m in air_quality.OUTLIER_MEASURES:
        for key, grp in rows[rows[m].notna()].groupby(KEYS):
            x = grp[m].astype(float).to_numpy()
            if len(x) < 10:
                continue
            med = float(np.median(x))
            mad = float(np.median(np.abs(x - med)))
            if mad <= 0:
                continue
            for rid, v in zip(grp.run_id, x):
                if abs(v - med) / (1.4826 * mad) > 2.0:
                    expected.add((rid, *key, m))
    assert set(zip(got.run_id, got.lat_key, got.lon_key, got.measure)) == expected


def test_top_polluted_daily_ranks(staged):
    _, p, _ = staged
    daily = air_quality.daily_air_quality(p)
    got = _pdf(air_quality.top_polluted_daily(daily, k=3))
    d = _pdf(daily.where("avg_pm2_5 is not null"))
    d["rank"] = d.groupby("day").avg_pm2_5.rank(method="min", ascending=False).astype(int)
    exp = d[d["rank"] <= 3]
    assert sorted(zip(got.day, got.lat_key, got.lon_key, got["rank"])) == sorted(
        zip(exp.day, exp.lat_key, exp.lon_key, exp["rank"]))


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1] - a[1])
    x = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(x)))


def test_colocated_groups_match_brute_force(spark):
    # made-up registry: a chain of sites 1.5 km apart, a lone site, a pair and a NULL row
    rows = [(1, 48.0, 2.0), (2, 48.0135, 2.0), (3, 48.027, 2.0), (4, 10.0, 10.0), (5, 10.0, 10.01),
            (6, -33.0, 151.0), (7, None, None), (9, 48.0405, 2.0)]
    locs = spark.createDataFrame(rows, "location_id long, lat double, lon double")
    got = {r.location_id: (r.group_id, r.group_size) for r in registry.colocated_site_groups(locs).collect()}
    pts = {i: (a, b) for i, a, b in rows if a is not None}
    parent = {i: i for i in pts}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in pts:
        for j in pts:
            if i < j and _haversine(pts[i], pts[j]) <= 2.0:
                parent[find(j)] = find(i)
    groups = {}
    for i in pts:
        groups.setdefault(find(i), []).append(i)
    exp = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_aqi_level_transitions(spark, data_root, folder):
    p = ingest.stage_pollution(read_raw(spark, os.path.join(data_root, folder), "pollution")).cache()
    got = {(r.lat_key, r.lon_key, r.from_aqi, r.to_aqi): (r.n_moves, r.share)
           for r in air_quality.aqi_level_transitions(p).collect()}
    rows = _pdf(p.where("dt is not null and aqi is not null"), ["dt"]).sort_values(["ts", "run_id"])
    want = {}
    for site, grp in rows.groupby(KEYS):
        levels = [int(a) for a in grp.aqi]
        for a, b in zip(levels, levels[1:]):
            want[(*site, a, b)] = want.get((*site, a, b), 0) + 1
    assert {k: v[0] for k, v in got.items()} == want
    for (lat, lon, a, b), (n, share) in got.items():
        out = sum(m for (la, lo, fa, _), m in want.items() if (la, lo, fa) == (lat, lon, a))
        assert math.isclose(share, n / out, rel_tol=1e-12)
