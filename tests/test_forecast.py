"""Day-ahead forecasts, on the samples and on readings made up for the tests."""

import math
import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from aerolake.operators import forecast, ingest, models
from aerolake.sources.tables import read_raw

READINGS = "run_id long, lat_key long, lon_key long, dt timestamp, pm2_5 float"
DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def readings():
    """Sites of different levels; one hot, one new after the split, one seen once."""
    rng, begin = random.Random(2), datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows = [(k, s, 1, begin + timedelta(minutes=rng.randrange(30 * 1440)), 10.0 * s + rng.randrange(8)) for s in (1, 2, 3) for k in range(150 if s > 1 else 600)]
    return [*rows, (1, 8, 1, begin + 25 * DAY, 70.0), (2, 9, 1, begin + 3 * DAY, 5.0), (3, 9, 1, None, 5.0), (4, 9, 1, begin, None)]


def test_known_values_are_a_day_old(spark, readings):
    rows = [r for r in readings if None not in r]
    for r in forecast.known_before(spark.createDataFrame(rows, READINGS)).collect():
        now = r.dt.astimezone(timezone.utc)
        asked = (now - DAY).replace(minute=0, second=0, microsecond=0)
        old = [(t, v) for _, s, _, t, v in rows if s == r.lat_key and t <= asked]
        assert (r.level is None) == (not old)
        if old:
            assert math.isclose(r.level, sum(v for _, v in old) / len(old), rel_tol=1e-9)
            assert min(v for _, v in old) <= r.latest <= max(v for _, v in old)


def test_later_readings_change_no_earlier_forecast(spark, readings):
    start = int(datetime(2025, 1, 18, tzinfo=timezone.utc).timestamp())
    until = datetime(2025, 1, 22, tzinfo=timezone.utc)
    changed = [(*r[:4], r[4] * 50 if r[3] and r[3] > until - DAY and r[4] else r[4]) for r in readings]
    before, after = ({(r.run_id, r.lat_key): (r.dt.astimezone(timezone.utc), r.predicted) for r in forecast.pm25_forecast(spark.createDataFrame(x, READINGS), start).collect()} for x in (readings, changed))
    assert before.keys() == after.keys() == {r[:2] for r in readings if None not in r and r[3].timestamp() >= start}
    assert all(math.isfinite(p) for _, p in [*before.values(), *after.values()])
    early = [k for k, (t, _) in before.items() if t <= until]
    assert early and all(math.isclose(before[k][1], after[k][1], rel_tol=1e-9) for k in early)
    assert forecast.pm25_forecast(spark.createDataFrame([], READINGS), start).count() == 0
    assert [r.predicted for r in forecast.pm25_forecast(spark.createDataFrame([(1, 1, 1, until, 4.0)], READINGS), start).collect()] == [0.0]


def test_better_than_repeating_the_latest_reading(spark, data_root):
    staged = ingest.stage_pollution(read_raw(spark, os.path.join(data_root, "sf0.01"), "pollution"))
    found = forecast.pm25_forecast(staged, models.SPLIT_AT).toPandas()
    every = staged.where("dt is not null and pm2_5 is not null").toPandas().sort_values(["dt", "run_id"])
    errors, repeated = [], []
    sites = {k: g for k, g in every.groupby(["lat_key", "lon_key"])}
    for r in found.itertuples():
        old = sites[r.lat_key, r.lon_key]
        old = old[old.dt <= r.dt - DAY]
        if len(old):
            errors.append(abs(r.predicted - r.pm2_5))
            repeated.append(abs(old.pm2_5.iloc[-1] - r.pm2_5))
    assert len(errors) >= 500 and sum(errors) <= 0.8 * sum(repeated)
