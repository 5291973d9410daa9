"""Differences between stored history and current results; the rows are changed on purpose for the test."""

from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators.reconcile import reconcile_history


def row(run_id, id="x", **changes):
    names = {"lon": 2.5, "lat": 1.5, "main": "Rain", "temp": 1.25, "humidity": 40, "run_id": run_id, "id": id} | changes
    return tuple(names.get(c) for c in schemas.HISTORY_COLUMNS)


def found(spark, current, history):
    frames = [spark.createDataFrame(rows, schemas.HISTORY_DDL) for rows in (current, history)]
    return {r.run_id: (r.status, r.n_history, r.changed_columns) for r in reconcile_history(*frames).collect()}


def test_missing_orphan_and_changed_rows(spark):
    current = [row(k) for k in range(1, 8)]
    history = [
        row(1, "other id"), row(1, "copy"),  # equal, however many copies
        row(2, main="rain"), row(2, humidity=None), row(2),
        row(3, lat=1.50001, temp=None, dt_meteo=None),
        row(8), row(8, main=None), row(None), row(None, lat=9.0),
    ] + [row(4, str(k)) for k in range(50)] + [row(5, aqi=2.0)]
    current.remove(row(6))
    assert found(spark, current, history) == {
        2: ("changed", 3, ["main", "humidity"]),
        3: ("changed", 1, ["lat", "temp"]),
        5: ("changed", 1, ["aqi"]),
        7: ("missing", 0, None),
        8: ("orphan", 2, None),
    }


def test_other_site_of_a_run_is_not_mixed_in(spark):
    frames = [spark.createDataFrame(rows, schemas.HISTORY_DDL) for rows in ([row(6)], [row(6, lat=1.6)])]
    rows = reconcile_history(*frames).orderBy("lat_key").collect()
    assert [(r.lat_key, r.status) for r in rows] == [(15000, "missing"), (16000, "orphan")]
    assert reconcile_history(frames[0], frames[0].withColumn("id", F.lit("y"))).count() == 0
