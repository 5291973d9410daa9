"""Scalar expressions and JSON flattening on hand-made rows."""

import uuid

import pyarrow as pa
from pyspark.sql import functions as F

from aerolake.functions.answers import read_fields
from aerolake.functions.columns import coord_key, keyed_uuid, two_decimal_number, two_decimal_text
from aerolake.functions.payload import flat_entries, flat_map, parse_object
from aerolake.operators import ingest


def test_two_decimals_round_half_even_on_binary_value(spark):
    values = [0.125, 0.375, 2.665, 2.675, 1.005, 1234.5, 999.996, -0.001]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(two_decimal_text(F.col("x")).alias("t"), two_decimal_number(F.col("x")).alias("n")).collect()
    assert [r.t for r in got] == ["0.12", "0.38", "2.67", "2.67", "1.00", "1,234.50", "1,000.00", "-0.00"]
    assert [r.n for r in got] == [0.12, 0.38, 2.67, 2.67, 1.0, 1234.5, 1000.0, 0.0]
    assert str(got[-1].n) == "0.0"


def test_keyed_uuid_is_python_uuid5(spark):
    df = spark.createDataFrame([(1, 431115, -41751)], "run_id long, a long, b long")
    got = df.select(keyed_uuid("combined", F.col("run_id"), F.col("a"), F.col("b")).alias("id")).first().id
    assert got == "03c72efc-520a-5422-a492-7c0ad7ef25fb"
    assert got == str(uuid.uuid5(uuid.NAMESPACE_URL, "combined|1|431115|-41751"))


def test_coordinate_key_survives_float_and_text(spark):
    df = spark.createDataFrame([("48.8566", 48.8566), ("-0.00005", -0.00005)], "t string, d double")
    row = df.select(coord_key(F.col("t")).alias("kt"), coord_key(F.col("d")).alias("kd"),
                    coord_key(F.col("d").cast("float")).alias("kf")).collect()
    assert row[0].kt == row[0].kd == row[0].kf == 488566
    assert row[1].kd == -1


def _flat(spark, body, deep):
    df = spark.createDataFrame([(body,)], "body string")
    e = df.select(flat_entries(parse_object(F.col("body")), deep).alias("e"))
    return e.select(flat_map(F.col("e")).alias("m")).first().m


def test_flatten_rules(spark):
    body = '{"z":{"id":1},"a":[{"id":7,"m":{"q":1}}]}'
    assert _flat(spark, body, False) == {"id": "7", "m": '{"q":1}'}
    assert _flat(spark, body, True) == {"id": "7", "q": "1"}
    # other arrays stay whole; scalars and nulls are kept; later keys win
    body2 = '{"a":[],"b":[1,2],"c":null,"d":"x","e":{"d":"y"},"f":[{"p":1},{"p":2}]}'
    assert _flat(spark, body2, False) == {"a": "[]", "b": "[1,2]", "c": None, "d": "y",
                                          "f": '[{"p":1},{"p":2}]'}
    assert _flat(spark, "not json", False) is None
    assert _flat(spark, "[1]", False) is None


def test_text_around_an_object_is_refused(spark):
    """Only white space may stand beside the object.  The bodies are broken on purpose."""
    for behind in ("x", '{"b":2}', "]", '],"x"', "}", ",7", ',{"!":null}', ',{"!":null}] x', ',"!', "\u00a0"):
        for deep in (False, True):
            assert _flat(spark, '{"a":1}' + behind, deep) is None, behind
    assert _flat(spark, ' \n{"a":1}\t ', False) == {"a": "1"}
    assert _flat(spark, '7{"a":1}', False) is None and _flat(spark, "{}", False) == {}


def test_flatten_keeps_order_repeats_and_number_text(spark):
    assert _flat(spark, '{"list":[{"main":{"aqi":2,"co":5.0},"components":{"co":7.0}}]}', True) == {"aqi": "2", "co": "7.0"}
    assert _flat(spark, '{"main":{"co":7.0,"co":8.50}}', False) == {"co": "8.50"}
    assert _flat(spark, '{"a":1.50,"b":1E2,"c":-0.0,"d":[1.0,"x=","=5",{"e":2.50}],"f":true}', False) == {
        "a": "1.50", "b": "1E2", "c": "-0.0", "d": '[1.0,"x=","=5",{"e":2.50}]', "f": "true"}
    # text that looks like something else stays text
    assert _flat(spark, r'{"a":"{\"x\":1}","b":"=5","c":"","d":"say \"5\", 6","e":"[{}]"}', False) == {
        "a": '{"x":1}', "b": "=5", "c": "", "d": 'say "5", 6', "e": "[{}]"}
    for broken in ('{"a":1.2.3}', '{"a":01}', "{'a':1}", '{"a":NaN}', '{1:2}', '{"a":1', '{"a":"x'):
        assert _flat(spark, broken, False) is None


def test_fields_of_many_bodies_are_read_at_once():
    """The bodies are made up for the test; some are broken on purpose."""
    fields = {"t": ("text", pa.string()), "n": ("number", pa.float64()), "w": ("whole", pa.int32())}
    cases = {
        '{"a":{"t":1.50,"n":2},"w":-3}': ("1.50", 2.0, -3, True),
        '{"t":"x","a":[{"t":"\u00e9=","b":{"n":7}}],"w":null}': ("\u00e9=", None, None, True),
        '{"w":2147483647,"n":1E400}': (None, float("inf"), 2147483647, True),
        r'{"t":"\ud800"}': ("?", None, None, True),
        '{"t":true,"n":1}': (None, 1.0, None, False),
        '{"w":2147483648}': (None, None, None, False),
        '{"w":1.0,"t":"y"}': ("y", None, None, False),
        '{"n":"5"}': (None, None, None, False),
        '{"n":NaN}': (None, None, None, False),
        '{"n":1}x': (None, None, None, False),
        "[1]": (None, None, None, False),
        None: (None, None, None, False),
    }
    read = [column.to_pylist() for column in read_fields(pa.array(list(cases)), fields, deep=False)]
    assert list(zip(*read, strict=True)) == list(cases.values())
    for body, expected in cases.items():  # alone, each is read the same way
        assert tuple(c[0].as_py() for c in read_fields(pa.array([body], pa.string()), fields, deep=False)) == expected
    deep = read_fields(pa.array(['{"a":[{"t":"x","b":{"n":7}}]}']), fields, deep=True)
    assert [c[0].as_py() for c in deep] == ["x", 7.0, None, True]


def _raw(spark, rows):
    return spark.createDataFrame(
        [(r.get("run_id", 1), 1, 7, 48.8566, 2.3522, r.get("fetched_at", "2024-12-05 12:00:00"),
          r.get("status", 200), r.get("body"), r.get("error")) for r in rows],
        "run_id long, attempt int, location_id long, request_lat double, request_lon double, "
        "fetched_at string, status int, body string, error string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))


WEATHER = ('{"coord":{"lon":2.3522,"lat":48.8566},"weather":[{"id":500,"main":"Rain",'
           '"description":"légère pluie","icon":"10d"}],"base":"stations","main":{"temp":278.46,'
           '"feels_like":275.2,"temp_min":277.04,"temp_max":279.82,"pressure":1013,"humidity":87,'
           '"sea_level":1013,"grnd_level":985},"visibility":10000,"wind":{"speed":4.63,"deg":210},'
           '"clouds":{"all":75},"dt":1733400000,"sys":{"id":7,"country":"FR","sunrise":1733382900,'
           '"sunset":1733413200},"timezone":3600,"id":42,"name":"Testville","cod":200}')


def test_weather_reasons_and_values(spark):
    rows = [
        {"body": WEATHER},
        {"run_id": 2, "status": 401, "body": '{"cod":401,"message":"denied"}'},
        {"run_id": 3, "status": None, "body": None, "error": "timeout"},
        {"run_id": 4, "body": WEATHER[:80]},
        {"run_id": 5, "body": ""},
        {"run_id": 6, "body": WEATHER.replace('"humidity":87', '"humidity":3.5')},
        {"run_id": 7, "body": "{}"},
        {"run_id": 8, "body": WEATHER.replace('"speed":4.63', '"speed":0')},
    ]
    parsed = ingest.parse_answers(_raw(spark, rows), "weather")
    reasons = {r.run_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: "fetch_failed", 3: "fetch_failed", 4: "malformed", 5: "malformed",
                       6: "malformed", 7: "no_coordinates", 8: None}
    staged = {r.run_id: r for r in ingest.stage_weather(_raw(spark, rows)).collect()}
    r = staged[1]
    assert (r.temp, r.feels_like, r.temp_min, r.temp_max) == tuple(
        float(F_) for F_ in __import__("numpy").float32([5.31, 2.05, 3.89, 6.67]))
    assert (r.pressure, r.deg, r.id_meteo, r.main) == ("1013", "210", None, "Rain")
    assert staged[8].speed == 0.0


def test_ingest_binds_later_members_and_keeps_number_text(spark):
    body = WEATHER.replace('"pressure":1013', '"pressure":1013.0').replace('"deg":210', '"deg":1E2,"deg":210.50')
    r = ingest.stage_weather(_raw(spark, [{"body": body}])).first()
    assert (r.pressure, r.deg) == ("1013.0", "210.50")
    body = ('{"coord":{"lon":2.3522,"lat":48.8566},"list":[{"zone":{"dt":5,"co":5.0},'
            '"components":{"co":6.0,"co":7.0},"dt":1733400000}]}')
    r = ingest.stage_pollution(_raw(spark, [{"body": body}])).first()
    assert (r.co, r.dt.timestamp()) == (7.0, 1733400000)


def test_two_conditions_keep_row_with_null_condition(spark):
    body = WEATHER.replace('"icon":"10d"}]', '"icon":"10d"},{"id":801,"main":"Clouds","description":"x","icon":"02d"}]')
    r = ingest.stage_weather(_raw(spark, [{"body": body}])).first()
    assert (r.main, r.description, r.icon) == (None, None, None)
    assert r.temp is not None


def test_one_row_per_run_and_site_keeps_latest_dt(spark):
    later = WEATHER.replace('"dt":1733400000', '"dt":1733403600')
    rows = [{"body": WEATHER}, {"body": later, "fetched_at": "2024-12-05 11:00:00"}, {"body": WEATHER}]
    staged = ingest.stage_weather(_raw(spark, rows)).collect()
    assert len(staged) == 1
    assert staged[0].dt.timestamp() == 1733403600
