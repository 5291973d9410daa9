"""Joins by distance on the globe, and what neighbouring sites say about missing readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import EARTH_RADIUS_KM, haversine_km
from aerolake.operators.combine import JOIN_KEYS
from aerolake.operators.sequences import SITE

HOUR = 3600


def _from_centre(lat: Column, lon: Column) -> list[Column]:
    """Place in space, in km from the earth's centre: alike at the poles, the date line and elsewhere."""
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.lit(EARTH_RADIUS_KM) * c for c in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def join_within(left: DataFrame, right: DataFrame, km: float, on: list[str]) -> DataFrame:
    """Pairs of rows with equal `on` columns whose `lat` and `lon` are at most `km` apart, with `distance_km`.

    Space is cut into cubes of four times the distance.  Each right row is in one of them; each left row looks into the
    one to eight that its surroundings reach, so every pair is met once.  The right row's place becomes `lat_2`, `lon_2`.
    """
    edge, reach = 4 * km, km * (1 + 1e-9) + 1e-6
    cube = ["_x", "_y", "_z"]
    right = right.withColumnsRenamed({"lat": "lat_2", "lon": "lon_2"})
    placed = right.withColumns({n: F.floor(c / edge) for n, c in zip(cube, _from_centre(F.col("lat_2"), F.col("lon_2")), strict=True)})
    for name, at in zip(cube, _from_centre(F.col("lat"), F.col("lon")), strict=True):
        left = left.withColumn(name, F.explode(F.sequence(F.floor((at - reach) / edge), F.floor((at + reach) / edge))))
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("lat_2"), F.col("lon_2"))
    pairs = left.join(placed, [*on, *cube]).withColumn("distance_km", distance)
    return pairs.where(F.col("distance_km") <= km).drop(*cube)


def site_degrees() -> dict[str, Column]:
    return {"lat": F.col("lat_key") / 1e4, "lon": F.col("lon_key") / 1e4}


def fill_missing_pm25(meteo: DataFrame, pollution: DataFrame, km: float = 100.0) -> DataFrame:
    """Estimate fine dust for weather observations without a reading, from sites nearby in the same hour.

    The estimate is the mean over the sites that have readings in the full hour nearest to the observation, weighted by the
    inverse square of their distance (1 km at least).  It is worked out once for each site and hour, as running sums;
    observations without any neighbour keep a count of 0 and NULL.
    """
    known = pollution.where(F.col("pm2_5").isNotNull())
    hour = F.floor((F.unix_seconds("dt") + HOUR // 2) / HOUR)
    gaps = meteo.where(F.col("dt").isNotNull()).join(known, JOIN_KEYS, "left_anti").select(*JOIN_KEYS, "dt", hour.alias("hour"))
    read_at = F.floor(F.unix_seconds("dt") / HOUR).alias("hour")
    sources = known.where(F.col("dt").isNotNull()).groupBy(*SITE, read_at).agg(F.avg(F.col("pm2_5").cast("double")).alias("value"))
    sources = sources.withColumns(site_degrees()).drop(*SITE)
    asked = gaps.select(*SITE, "hour").distinct().withColumns(site_degrees())
    weight = 1 / F.pow(F.greatest(F.col("distance_km"), F.lit(1.0)), F.lit(2))
    estimates = join_within(asked, sources, km, ["hour"]).groupBy(*SITE, "hour").agg(
        F.count("*").alias("n_neighbours"), (F.sum(weight * F.col("value")) / F.sum(weight)).alias("pm2_5_est"))
    filled = gaps.join(estimates, [*SITE, "hour"], "left")
    return filled.select(*JOIN_KEYS, "dt", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"), "pm2_5_est")
