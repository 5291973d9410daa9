"""Deliveries to stores of several formats; the rows, with awkward texts among them, are made up for the test."""

import datetime as dt

import pytest

from aerolake import schemas
from aerolake.plans.delivery import deliver, delivered_layout

AT = dt.datetime(2024, 12, 1, 5, 6, 7, 123456, tzinfo=dt.timezone.utc)


def row(id, lon, **more):
    values = {"id": id, "lon": lon, "lat": 49.0, "run_id": 5, "dt_meteo": AT, "temp": 1.1} | more
    return tuple(values.get(c) for c in schemas.HISTORY_COLUMNS)


@pytest.fixture()
def history(spark):
    numbers = [2.3522, -0.0001, 1e-7, 179.123456789, 0.1 + 0.2, -12.0, 5e-5]
    rows = [row(str(k), n, main=t) for k, (n, t) in enumerate(zip(numbers, ["", None, " É\nx ", 'a"b,c', "é", "x", "\\"], strict=True))]
    return spark.createDataFrame(rows, schemas.HISTORY_DDL)


def test_coordinates_are_plain_text(history):
    found = delivered_layout(history).orderBy("id").collect()
    assert [r.lon for r in found] == ["2.3522", "-0.0001", "0.0000001", "179.123456789", "0.30000000000000004", "-12.0", "0.00005"]
    assert {r.lat for r in found} == {"49.0"} and "run_id" not in found[0]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_repeated_and_resumed_deliveries(spark, history, workdir, fmt):
    options = {"path": f"{workdir}/store"} | ({"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"} if fmt == "json" else {})
    rows = lambda df: sorted(map(str, df.collect()))
    deliver(history.where("id < '3'"), fmt, options)  # as if it had stopped half way
    whole = rows(deliver(history, fmt, options))
    assert whole == rows(delivered_layout(history))
    changed = history.withColumn("main", history["base"])
    assert rows(deliver(changed, fmt, options)) == whole
