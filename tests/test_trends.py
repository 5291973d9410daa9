"""Trends against numpy's least squares, on made-up observations."""

import datetime as dt
import math

import numpy as np
import pytest

from aerolake.operators.trends import weather_adjusted_trend

ROWS = "lat_key long, lon_key long, dt_meteo timestamp, temp float, humidity int, speed float, pm2_5 float"
START = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def site(key, n, rng, **fixed):
    hours = np.sort(rng.integers(0, 2000, n))
    made = {"hours": hours, "temp": 10 + 8 * np.sin(hours / 50) + rng.normal(size=n), "humidity": rng.integers(20, 100, n), "speed": rng.gamma(2, 2, n)} | fixed
    made = {k: np.broadcast_to(v, n) for k, v in made.items()}
    dust = 20 + 0.01 * made["hours"] - 0.5 * made["temp"] + 0.1 * made["humidity"] - made["speed"] + rng.normal(size=n)
    return [(key, 1, START + dt.timedelta(hours=int(h)), float(t), int(m), float(s), float(d)) for h, t, m, s, d in zip(made["hours"], made["temp"], made["humidity"], made["speed"], dust, strict=True)]


def slope(rows, *columns):
    """The trend in 30 days by numpy, which also tells when equally good fits disagree on it."""
    seconds = np.array([(r[2] - START).total_seconds() for r in rows])
    centred = [x - x.mean() for x in (seconds, *[np.float32([r[c] for r in rows]).astype(float) for c in columns])]
    scaled = np.column_stack([x / (np.abs(x).max() or 1) for x in centred])
    if np.linalg.matrix_rank(scaled, 1e-9) == (np.linalg.matrix_rank(scaled[:, 1:], 1e-9) if columns else 0):
        return None
    return 30 * 86_400 * np.linalg.lstsq(np.column_stack(centred), np.float32([r[6] for r in rows]).astype(float), rcond=None)[0][0]


def same(a, b, rel=1e-6):
    return all(x is y if None in (x, y) else math.isclose(x, y, rel_tol=rel) for x, y in zip(a, b, strict=True))


def trends(spark, rows):
    return {r.lat_key: (r.n_obs, r.adjusted_trend, r.raw_trend) for r in weather_adjusted_trend(spark.createDataFrame(rows, ROWS)).collect()}


@pytest.fixture(scope="module")
def sites():
    rng = np.random.default_rng(1)
    hours = np.arange(60) * 7
    return {
        1: site(1, 500, rng),
        2: site(2, 30, rng),
        3: site(3, 80, rng, humidity=55),  # constant
        4: site(4, 80, rng, hours=100),  # all at one time
        5: site(5, 60, rng, hours=hours, temp=hours / 4),  # time and temperature can't be told apart
        6: site(6, 60, rng, humidity=(hours % 40), temp=2.0 * (hours % 40) + 1),  # two weather values that say the same
        7: site(7, 40, rng, temp=0, humidity=0, speed=0),
    }


def test_trends_equal_least_squares(spark, sites):
    found = trends(spark, [r for rows in sites.values() for r in rows] + site(8, 29, np.random.default_rng(2)) + [(1, 1, None, 1.0, 1, 1.0, 1.0), (2, 1, START, None, 1, 1.0, 1.0)])
    assert sorted(found) == sorted(sites)
    for key, rows in sites.items():
        want = len(rows), slope(rows, 3, 4, 5), slope(rows)
        assert same(found[key], want), (key, found[key], want)
    assert found[4][1:] == (None, None) and found[5][1] is None and found[5][2] is not None


def test_offsets_change_no_trend(spark, sites):
    """Dust measured from another zero, and temperature in kelvin."""
    rows = sites[1] + sites[3]
    moved = [(*r[:3], float(np.float32(r[3]) + np.float32(273.0)), r[4], r[5], float(np.float32(r[6]) + np.float32(64))) for r in rows]
    for key, want in trends(spark, rows).items():
        assert same(trends(spark, moved)[key], want, 1e-4)
