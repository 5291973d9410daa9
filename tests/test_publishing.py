"""Tables keep all their old rows, or have all their new ones, whenever a job is stopped.  The stops are made on purpose."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.plans import rounds
from aerolake.plans.lake import HISTORY, Lake, run_bucket
from aerolake.sources.tables import read_raw


class Stopped(RuntimeError):
    pass


def stop(*args, **kwargs):
    raise Stopped


def rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def row(run_id, **values):
    return tuple(({"id": str(run_id), "lat": 1.0, "lon": 2.0, "run_id": run_id} | values).get(c) for c in schemas.HISTORY_COLUMNS)


@pytest.fixture()
def lake(spark, workdir):
    lake = Lake(spark, workdir)
    lake.ensure_namespace()
    return lake


@pytest.fixture()
def feeds(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return {feed: read_raw(spark, d, feed) for feed in ("weather", "pollution")}


def test_stop_before_the_switch_leaves_old_staging(lake, feeds, monkeypatch):
    half = {feed: raw.where("run_id % 2 = 0") for feed, raw in feeds.items()}
    rounds.run_round(lake, half["weather"], half["pollution"])
    tables = {"meteo": schemas.METEO_DDL, "pollution": schemas.POLLUTION_DDL, "weather_rejects": schemas.REJECT_DDL, HISTORY: schemas.HISTORY_DDL}
    before = {t: rows(lake.read(t, ddl)) for t, ddl in tables.items()}
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(lake, "publish", stop)
        rounds.run_round(lake, feeds["weather"], feeds["pollution"])
    assert {t: rows(lake.read(t, ddl)) for t, ddl in tables.items()} == before
    rounds.run_round(lake, feeds["weather"], feeds["pollution"])
    after = {t: rows(lake.read(t, ddl)) for t, ddl in tables.items()}
    assert all(len(after[t]) > len(before[t]) for t in tables) and set(before[HISTORY]) < set(after[HISTORY])


def test_stop_while_history_is_replaced(spark, lake, monkeypatch):
    lake.seed_history(spark.createDataFrame([row(k) for k in [*range(200), None]], schemas.HISTORY_DDL))
    before = rows(lake.history())
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(lake, "_folder", stop)  # reached once the new files are complete
        lake.replace_history(lake.history().limit(3))
    assert rows(lake.history()) == before
    lake.replace_history(lake.history().where("run_id < 3"))
    assert [r.run_id for r in lake.history().orderBy("run_id").collect()] == [0, 1, 2]


def test_backfill_drops_emptied_partitions_only(spark, lake):
    """Runs of the window no longer have answers; their partitions go, all others keep their files."""
    history = spark.createDataFrame([row(k) for k in range(100)], schemas.HISTORY_DDL)
    lake.seed_history(history)
    bucket = history.where("run_id = 7").select(run_bucket(F.col("run_id"))).first()[0]
    gone = [r.run_id for r in history.where(run_bucket(F.col("run_id")) == bucket).collect()]
    files = {r[0] for r in spark.table(lake.name(HISTORY)).where(F.col("run_bucket") != bucket).select(F.input_file_name()).collect()}
    day = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([(k, day) for k in gone], "run_id long, scheduled_at timestamp")
    none = spark.createDataFrame([], schemas.RAW_DDL)
    left = rounds.backfill(lake, runs, none, none, F.lit(day), F.lit(day + dt.timedelta(days=1)))
    assert {r.run_id for r in left.collect()} == set(range(100)) - set(gone)
    assert bucket not in lake._buckets()
    assert {r[0] for r in spark.table(lake.name(HISTORY)).select(F.input_file_name()).collect()} == files


def test_replace_may_read_the_table_itself(spark, lake):
    first = lake.replace("registry_violations", spark.createDataFrame([(1, "a"), (2, "b")], schemas.REGISTRY_VIOLATION_DDL))
    assert rows(lake.replace("registry_violations", first.where("location_id = 2"))) == ["(2, 'b')"]
