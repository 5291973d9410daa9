"""Regional events, station breaks, wind directions and daily summaries by brute force on sample answers."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.operators import air_quality, ingest, regions, summaries
from aerolake.sources.tables import read_raw

SITE = ["lat_key", "lon_key"]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def staged(spark, data_root, request):
    d = os.path.join(data_root, request.param)
    return ingest.stage_weather(read_raw(spark, d, "weather")).cache(), ingest.stage_pollution(read_raw(spark, d, "pollution")).cache()


def km(a, b):
    (p, x), (q, y) = ([math.radians(v / 1e4) for v in s] for s in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("threshold", [4.0, 2.0])
def test_events_are_linked_episodes(staged, threshold):
    episodes = air_quality.pollution_episodes(staged[1], threshold)
    rows = episodes.withColumns({c: F.unix_seconds(c) for c in ("start_dt", "end_dt")}).collect()
    group = list(range(len(rows)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    near = {(a, b): km(a, b) <= 100 for a in {(r.lat_key, r.lon_key) for r in rows} for b in {(r.lat_key, r.lon_key) for r in rows}}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if max(a.start_dt, b.start_dt) - min(a.end_dt, b.end_dt) <= 86_400 and near[(a.lat_key, a.lon_key), (b.lat_key, b.lon_key)]:
                group[top(i)] = top(j)
    events = defaultdict(list)
    for k, r in enumerate(rows):
        events[top(k)].append(r)
    greatest = lambda rs, c: max((r[c] for r in rs if r[c] is not None), default=None)
    want = [(*min((r.start_dt, r.lat_key, r.lon_key) for r in rs), greatest(rs, "end_dt"), len({(r.lat_key, r.lon_key) for r in rs}), len(rs), sum(r.n_obs for r in rs), greatest(rs, "max_aqi"), greatest(rs, "max_pm2_5")) for rs in events.values()]
    found = regions.regional_pollution_events(episodes).withColumns({c: F.unix_seconds(c) for c in ("start_at", "end_at")})
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_breaks_are_the_best_cuts(staged):
    hours = defaultdict(list)
    for r in staged[0].where("dt is not null and temp is not null").select(*SITE, F.unix_seconds("dt").alias("s"), "temp").collect():
        hours[r.s // 3600, (r.lat_key, r.lon_key)].append(r.temp)
    hours = {k: np.mean(v) for k, v in hours.items()}
    at = defaultdict(dict)
    for (hour, site), t in hours.items():
        at[hour][site] = t
    series = defaultdict(list)
    for (hour, site), t in sorted(hours.items()):
        others = [x for s, x in at[hour].items() if s != site and km(s, site) <= 200]
        if others:
            series[site].append((hour, t - np.mean(others)))
    found = {(r.lat_key, r.lon_key): r for r in regions.station_breaks(staged[0]).withColumn("break_at", F.unix_seconds("break_at")).collect()}
    want = {s for s, v in series.items() if len(v) >= 10 and np.std([d for _, d in v]) > 1e-6}
    assert found.keys() == want
    for site in want:
        d = np.array([x for _, x in series[site]])
        z, n, r = (d - d.mean()) / d.std(), len(d), found[site]
        scores = [k * z[:k].mean() ** 2 + (n - k) * z[k:].mean() ** 2 for k in range(1, n)]
        k = int(np.argmax(scores)) + 1
        assert (r.n_hours, r.break_at) == (n, 3600 * series[site][k][0])
        assert math.isclose(r.score, scores[k - 1], rel_tol=1e-6) and math.isclose(r["shift"], d[k:].mean() - d[:k].mean(), rel_tol=1e-6)


def test_periods_from_daily_summaries(spark, staged):
    daily = spark.createDataFrame(summaries.daily_dust(staged[1]).collect(), "lat_key long, lon_key long, day date, measure string, n long, sketch binary")
    periods = summaries.covered_periods(daily)
    found = summaries.period_dust_statistics(daily, [*periods, periods[0]]).collect()
    rows = staged[1].where("dt is not null").withColumn("day", F.to_date("dt")).collect()
    assert {(r.first_day, r.last_day) for r in found} == set(periods) and periods[-1] == (min(r.day for r in rows), max(r.day for r in rows))
    assert len(found) == len({(r.first_day, r.measure) + (r.last_day,) for r in found})
    for r in found:
        inside = [x for x in rows if r.first_day <= x.day <= r.last_day and x[r.measure] is not None]
        values, sites = np.sort([x[r.measure] for x in inside]), len({(x.lat_key, x.lon_key) for x in inside})
        assert r.n == len(values) and abs(r.n_sites - sites) <= 0.05 * sites
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = np.searchsorted(values, value, "left") + 1, np.searchsorted(values, value, "right")
            rank = math.ceil(q * len(values))
            assert low <= high and low - 0.01 * r.n <= rank <= high + 0.01 * r.n
    assert summaries.period_dust_statistics(daily, []).count() == 0
