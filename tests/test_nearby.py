"""Joins by distance and estimates from neighbours against all pairs, on made-up sites."""

import datetime as dt
import math
import random

import pytest

from aerolake.operators import nearby

UTC = dt.timezone.utc
HOUR = dt.datetime(2024, 12, 1, 12, tzinfo=UTC)


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def sites():
    """Around a city, both poles and the date line, in ten-thousandths of a degree."""
    rng = random.Random(7)
    around = [(48.8, 2.3), (89.9, 0), (-89.8, 90), (0.1, 180), (60, -179.9)]
    made = {(round(1e4 * max(-90, min(90, a + rng.uniform(-1, 1)))), round(1e4 * ((b + rng.uniform(-1.5, 1.5) * (60 if abs(a) > 89 else 1) + 180) % 360 - 180))) for a, b in around for _ in range(25)}
    return sorted(made | {(900_000, 0), (900_000, 1_700_000), (0, 1_800_000), (0, -1_800_000)})


@pytest.mark.parametrize("reach", [5.0, 100.0])
def test_all_pairs_within_reach_are_found_once(spark, sites, reach):
    places = spark.createDataFrame([(k, "a", lat / 1e4, lon / 1e4) for k, (lat, lon) in enumerate(sites)], "k int, kind string, lat double, lon double")
    pairs = nearby.join_within(places, places.withColumnRenamed("k", "other"), reach, ["kind"]).collect()
    degrees = [(a / 1e4, b / 1e4) for a, b in sites]
    want = [(i, j) for i, a in enumerate(degrees) for j, b in enumerate(degrees) if km(a, b) <= reach]
    assert sorted((r.k, r.other) for r in pairs) == want and len(want) > len(sites)


def test_missing_dust_is_estimated_from_neighbours(spark, sites):
    rng = random.Random(9)
    at = lambda: HOUR + dt.timedelta(minutes=rng.randrange(-200, 200)) if rng.random() < 0.95 else None
    keys = [(run, *s) for run in range(6) for s in sites]
    weather = [(*k, at()) for k in keys if rng.random() < 0.8] + [(9, *sites[0], HOUR + dt.timedelta(minutes=30)), (9, 10, 10, HOUR)]
    dust = [(*k, at(), rng.choice((None, 1.5, 8.0, 30.25))) for k in keys if rng.random() < 0.5]
    has = {d[:3] for d in dust if d[4] is not None}
    readings = {}
    for _, lat, lon, when, value in dust:
        if when and value is not None:
            readings.setdefault((int(when.timestamp() // 3600), lat, lon), []).append(value)
    want = {}
    for run, lat, lon, when in weather:
        if when is None or (run, lat, lon) in has:
            continue
        near = [(max(1.0, km((lat / 1e4, lon / 1e4), (a / 1e4, b / 1e4))), sum(v) / len(v)) for (h, a, b), v in readings.items() if h == (when.timestamp() + 1800) // 3600]
        near = [(d, v) for d, v in near if d <= 100]
        want[run, lat, lon] = len(near), sum(v / d**2 for d, v in near) / sum(1 / d**2 for d, _ in near) if near else None
    meteo = spark.createDataFrame(weather, "run_id long, lat_key long, lon_key long, dt timestamp")
    pollution = spark.createDataFrame(dust, "run_id long, lat_key long, lon_key long, dt timestamp, pm2_5 float")
    found = {(r.run_id, r.lat_key, r.lon_key): (r.n_neighbours, r.pm2_5_est) for r in nearby.fill_missing_pm25(meteo, pollution).collect()}
    assert found.keys() == want.keys() and want[9, 10, 10] == (0, None)
    for k, (n, estimate) in want.items():
        assert found[k][0] == n and (found[k][1] is None if estimate is None else math.isclose(found[k][1], estimate, rel_tol=1e-9))
