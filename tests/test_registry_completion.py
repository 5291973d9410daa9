"""Names and countries filled from answers; all rows are made up for the test."""

import datetime as dt
import json

from aerolake import schemas
from aerolake.operators import ingest, registry

DAY = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def answer(site, name, country, seconds=100, fetched=0, **more):
    body = {"coord": {"lon": 1.0, "lat": 1.0}, "sys": {"country": country}, "dt": seconds, "name": name} | more
    return (1, 1, site, None, None, DAY + dt.timedelta(seconds=fetched), 200, json.dumps(body, ensure_ascii=False), None)


def test_each_field_has_its_latest_usable_value(spark):
    sites = [(1, None, None), (2, " ", None), (3, None, "FR"), (4, None, None), (5, None, None), (6, "x", "DE")]
    locations = spark.createDataFrame([(k, n, c, 1.0, 1.0, 0, DAY, True) for k, n, c in sites], schemas.LOCATIONS_DDL)
    rows = [
        answer(1, " Évry ", "FR", 100), answer(1, None, "BE", 200), answer(1, " \n", "\t", 300), answer(1, "late", "XX", None, 500),
        answer(2, "no", "CH"), answer(3, "a", "no", 5, 1), answer(3, "b", "no", 5, 2), answer(3, "c", "no", 5, 2),
        answer(5, "no", "no", coord={}), answer(6, "no", "no"),
    ]
    answers = ingest.accepted(ingest.parse_answers(spark.createDataFrame(rows, schemas.RAW_DDL), "weather"))
    filled = registry.complete_registry(locations, answers)
    found = [(r.location_id, r.name, r.country) for r in filled.orderBy("location_id").collect()]
    assert found == [(1, " Évry ", "BE"), (2, " ", "CH"), (3, "c", "FR"), (4, None, None), (5, None, None), (6, "x", "DE")]
    again = registry.complete_registry(spark.createDataFrame(filled.collect(), schemas.LOCATIONS_DDL), answers)
    assert again.exceptAll(filled).count() == 0 and again.count() == 6
    assert filled.columns == locations.columns
