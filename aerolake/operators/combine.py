"""Join staged weather and air quality of one run and site into history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.columns import coord_key, keyed_uuid

JOIN_KEYS = ["run_id", "lat_key", "lon_key"]


def with_keys(df: DataFrame) -> DataFrame:
    """Add lat_key and lon_key from lat and lon when a staged table lacks them."""
    if "lat_key" in df.columns and "lon_key" in df.columns:
        return df
    return df.withColumns({"lat_key": coord_key(F.col("lat")), "lon_key": coord_key(F.col("lon"))})


def combine_observations(meteo: DataFrame, pollution: DataFrame) -> DataFrame:
    """History rows: one per meteo and pollution row with equal run_id and coordinate keys.

    Each staged side holds at most one row per (run_id, lat_key, lon_key), so the
    inner equi-join never multiplies rows.  When both sides come straight from
    the ingest aggregation they are already hash-partitioned on these keys and
    the join adds no exchange.  Output: the 34 history columns plus the keys.
    """
    w = with_keys(meteo).select(
        *JOIN_KEYS,
        "lon", "lat", "main", "description", "base", "temp", "feels_like", "temp_max",
        "temp_min", "pressure", "humidity", "sea_level", "grnd_level", "visibility",
        "speed", "deg", F.col("dt").alias("dt_meteo"), "country", "sunrise", "sunset",
        "timezone", "name",
    )
    p = with_keys(pollution).select(
        *JOIN_KEYS,
        "aqi", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3",
        F.col("dt").alias("dt_pollution"),
    )
    joined = w.join(p, on=JOIN_KEYS, how="inner")
    return joined.select(
        keyed_uuid("combined", F.col("run_id"), F.col("lat_key"), F.col("lon_key")).alias("id"),
        *[c for c in schemas.HISTORY_COLUMNS if c != "id"],
        "lat_key",
        "lon_key",
    )


def history_keys(history: DataFrame) -> DataFrame:
    """(run_id, lat_key, lon_key) of history rows that belong to a run."""
    return (
        history.where(F.col("run_id").isNotNull())
        .select("run_id", coord_key(F.col("lat")).alias("lat_key"), coord_key(F.col("lon")).alias("lon_key"))
    )


def new_history_rows(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates whose (run_id, lat_key, lon_key) history lacks: exactly the rows to append.

    A left anti join: repeating a run, or retrying a job that stopped part way
    through its append, adds nothing.  Legacy rows with NULL run_id never match.
    """
    return with_keys(candidates).join(history_keys(history), on=JOIN_KEYS, how="left_anti")
