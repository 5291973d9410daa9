"""Parse, validate and type raw answers; keep one staged row per run and site.

Both feeds follow the same plan:

1. parse each body once into ordered members and flatten them;
2. bind the declared leaf fields by name and check their JSON kinds (both in Arrow batches);
3. tag rows that cannot become staging rows with the first reason that applies
   (``fetch_failed``, ``malformed``, ``no_coordinates``);
4. convert units and epochs, and keep one row per (run_id, lat_key, lon_key):
   latest ``dt`` (NULL lowest), then latest ``fetched_at``, then greatest body.

Step 4 is the only shuffle.  Exact repeated raw rows need no separate
``distinct``: they share key and ordering, so they collapse in the same
aggregation.  Rejects are few and are de-duplicated on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.answers import SLICE, read_fields
from aerolake.functions.columns import (
    coord_key,
    epoch_to_instant,
    kelvin_to_celsius,
    keyed_uuid,
    two_decimal_number,
)
from aerolake.shipping import ship_aerolake

FEEDS = ("weather", "pollution")

_COLUMN_TYPE = {"number": ("double", pa.float64()), "whole": ("int", pa.int32()), "text": ("string", pa.string())}


def _fields(feed: str) -> dict[str, str]:
    if feed == "weather":
        return schemas.WEATHER_FIELDS
    if feed == "pollution":
        return schemas.POLLUTION_FIELDS
    raise ValueError(f"unknown feed {feed!r}")


def _column_type(feed: str, name: str, accepts: str) -> tuple[str, pa.DataType]:
    if feed == "pollution" and name == "dt":
        return "bigint", pa.int64()
    return _COLUMN_TYPE[accepts]


def parse_answers(raw: DataFrame, feed: str) -> DataFrame:
    """Raw columns, the bound fields (prefixed ``f_``), ``reason`` and coordinate keys.

    ``reason`` is NULL for an accepted answer.  No rows are added or removed.
    """
    ship_aerolake(raw.sparkSession)
    types = {name: _column_type(feed, name, accepts) for name, accepts in _fields(feed).items()}
    wanted = {name: (accepts, types[name][1]) for name, accepts in _fields(feed).items()}
    names = [*schemas.RAW_COLUMNS, *[f"f_{name}" for name in wanted], "_fits"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                rows = batch.slice(first, SLICE)
                columns = read_fields(rows.column("body"), wanted, deep=feed == "pollution")
                yield pa.RecordBatch.from_arrays([*rows.columns, *columns], names)

    bound = ", ".join(f"f_{name} {spark_type}" for name, (spark_type, _) in types.items())
    read_rows = raw.select(*schemas.RAW_COLUMNS).mapInArrow(read, f"{schemas.RAW_DDL}, {bound}, _fits BOOLEAN")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("fetch_failed"))
        .when(~F.col("_fits"), F.lit("malformed"))
        .when(F.col("f_lat").isNull() | F.col("f_lon").isNull(), F.lit("no_coordinates"))
    )
    return read_rows.select(
        *schemas.RAW_COLUMNS,
        *[F.col(f"f_{name}") for name in wanted],
        reason.alias("reason"),
        coord_key(F.col("f_lat")).alias("lat_key"),
        coord_key(F.col("f_lon")).alias("lon_key"),
    )


def pushdown_barrier(df: DataFrame) -> DataFrame:
    """Emit the same rows through a one-element generator.

    A filter on ``reason`` above a plain projection would be pushed down and
    have every bound field's expression inlined into it, parsing each body
    dozens of times.  Filters on generated columns stay above the generator,
    so the body is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def rejects(parsed: DataFrame) -> DataFrame:
    """Distinct raw rows that cannot become staging rows, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*schemas.RAW_COLUMNS, "reason").distinct()


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def weather_rows(parsed: DataFrame) -> DataFrame:
    """Accepted weather answers as staging rows (before one row per run and site is kept).

    Carries lat_key, lon_key and the raw columns (fetched_at and body order the rows).
    """
    f = lambda n: F.col(f"f_{n}")
    temps = {n: two_decimal_number(kelvin_to_celsius(f(n))).cast("float")
             for n in ("temp", "feels_like", "temp_max", "temp_min")}
    return accepted(parsed).select(
        keyed_uuid("meteo", F.col("run_id"), F.col("lat_key"), F.col("lon_key")).alias("id"),
        F.lit(None).cast("string").alias("id_meteo"),
        f("lon").alias("lon"),
        f("lat").alias("lat"),
        f("main").alias("main"),
        f("description").alias("description"),
        f("icon").alias("icon"),
        f("base").alias("base"),
        temps["temp"].alias("temp"),
        temps["feels_like"].alias("feels_like"),
        temps["temp_max"].alias("temp_max"),
        temps["temp_min"].alias("temp_min"),
        f("pressure").alias("pressure"),
        f("humidity").alias("humidity"),
        f("sea_level").cast("float").alias("sea_level"),
        f("grnd_level").cast("float").alias("grnd_level"),
        f("visibility").alias("visibility"),
        f("speed").cast("float").alias("speed"),
        f("deg").alias("deg"),
        f("all").alias("all"),
        epoch_to_instant(f("dt")).alias("dt"),
        f("country").alias("country"),
        epoch_to_instant(f("sunrise")).alias("sunrise"),
        epoch_to_instant(f("sunset")).alias("sunset"),
        f("timezone").alias("timezone"),
        f("name").alias("name"),
        f("cod").alias("cod"),
        F.col("run_id"),
        F.col("lat_key"),
        F.col("lon_key"),
        *[F.col(c) for c in schemas.RAW_COLUMNS if c != "run_id"],
    )


def pollution_rows(parsed: DataFrame) -> DataFrame:
    """Accepted air-pollution answers as staging rows (before one row per run and site)."""
    f = lambda n: F.col(f"f_{n}")
    measures = {}
    for n in ("aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"):
        value = two_decimal_number(f(n)) if n in schemas.ROUNDED_MEASURES else f(n)
        measures[n] = value.cast("float").alias(n)
    return accepted(parsed).select(
        keyed_uuid("pollution", F.col("run_id"), F.col("lat_key"), F.col("lon_key")).alias("id"),
        f("lon").alias("lon"),
        f("lat").alias("lat"),
        *measures.values(),
        F.timestamp_seconds(f("dt")).alias("dt"),
        F.col("run_id"),
        F.col("lat_key"),
        F.col("lon_key"),
        *[F.col(c) for c in schemas.RAW_COLUMNS if c != "run_id"],
    )


def keep_latest(rows: DataFrame, table_columns: list[str]) -> DataFrame:
    """One row per (run_id, lat_key, lon_key): latest dt (NULL lowest), then fetched_at, then body.

    A hash-partitioned aggregation; partial aggregation folds repeated answers
    before the shuffle.  Output: table_columns plus lat_key and lon_key.
    """
    payload = [c for c in table_columns if c != "run_id"]
    ordering = F.struct(F.col("dt"), F.col("fetched_at"), F.col("body"))
    best = rows.groupBy("run_id", "lat_key", "lon_key").agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), ordering).alias("_best")
    )
    return best.select(
        *[F.col(f"_best.{c}").alias(c) if c != "run_id" else F.col("run_id") for c in table_columns],
        "lat_key",
        "lon_key",
    )


def stage_weather(raw: DataFrame) -> DataFrame:
    """The meteo staging rows (table columns plus lat_key, lon_key)."""
    return keep_latest(weather_rows(parse_answers(raw, "weather")), schemas.METEO_COLUMNS)


def stage_pollution(raw: DataFrame) -> DataFrame:
    """The pollution staging rows (table columns plus lat_key, lon_key)."""
    return keep_latest(pollution_rows(parse_answers(raw, "pollution")), schemas.POLLUTION_COLUMNS)


def table_view(staged: DataFrame, columns: list[str]) -> DataFrame:
    """Only the stored columns, in table order."""
    return staged.select(*columns)
