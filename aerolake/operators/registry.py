"""Site registry: polling targets, validation, duplicates, names and co-located groups."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from aerolake.functions.columns import EARTH_RADIUS_KM, coord_key, epoch_to_instant, haversine_km, is_blank
from aerolake.operators.components import connected_components
from aerolake.shipping import ship_aerolake

KEY = ["lat_key", "lon_key"]


def with_coord_keys(locations: DataFrame) -> DataFrame:
    return locations.withColumns({"lat_key": coord_key(F.col("lat")), "lon_key": coord_key(F.col("lon"))})


def poll_targets(locations: DataFrame) -> DataFrame:
    """One place per coordinate key among active sites with coordinates: the smallest id's row."""
    rows = with_coord_keys(locations.where(F.col("active") & F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    return rows.groupBy(*KEY).agg(
        F.min_by(F.struct("location_id", "lat", "lon"), "location_id").alias("_m"),
        F.count(F.lit(1)).alias("n_registered"),
    ).select(*KEY, "_m.location_id", "_m.lat", "_m.lon", "n_registered")


def registry_validation(locations: DataFrame) -> DataFrame:
    """One row per registry row and broken rule."""
    rows = with_coord_keys(locations)
    shared = (
        rows.where(F.col("lat_key").isNotNull() & F.col("lon_key").isNotNull())
        .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        .withColumn("_shared", F.lit(True)).drop("_n")
    )
    rows = rows.join(shared, KEY, "left")
    rules = [
        ("no_coordinates", F.col("lat").isNull() | F.col("lon").isNull()),
        ("lat_out_of_range", (F.col("lat") < -90) | (F.col("lat") > 90)),
        ("lon_out_of_range", (F.col("lon") < -180) | (F.col("lon") > 180)),
        ("no_name", F.col("name").isNull() | is_blank(F.col("name"))),
        ("no_country", F.col("country").isNull()),
        ("shared_key", F.coalesce(F.col("_shared"), F.lit(False))),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return rows.select("location_id", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("rule"))


def complete_registry(locations: DataFrame, answers: DataFrame) -> DataFrame:
    """Fill missing names and countries from what the weather service reports for the site.

    `answers` are accepted weather answers.  Each field comes from the most recent answer that has it, so the two
    may come from different ones.  Values that are there, blank ones included, stay as they are.
    """
    latest = F.struct(epoch_to_instant(F.col("f_dt")), "fetched_at", "body")
    usable = lambda c: F.when(~is_blank(F.col(c)), latest)
    reported = answers.groupBy("location_id").agg(*[F.max_by(f"f_{c}", usable(f"f_{c}")).alias(f"new_{c}") for c in ("name", "country")])
    filled = {c: F.coalesce(c, f"new_{c}") for c in ("name", "country")}
    return locations.join(reported, "location_id", "left").withColumns(filled).select(*locations.columns)


def lacks_details() -> Column:
    """Whether a registry row has no name or no country."""
    return F.col("name").isNull() | F.col("country").isNull()


def duplicate_locations(locations: DataFrame) -> DataFrame:
    rows = with_coord_keys(locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    g = rows.groupBy(*KEY).agg(
        F.countDistinct("location_id").alias("n_ids"),
        F.array_sort(F.collect_set("location_id")).alias("location_ids"),
    )
    return g.where(F.col("n_ids") >= 2)


def _clean_name(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split())


def _match_key(s: str | None) -> str | None:
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


@pandas_udf(StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """Name in Unicode NFC, outer white space removed, inner runs of white space made one space."""
    return names.map(_clean_name, na_action="ignore")


@pandas_udf(StringType())
def name_match_key(names: pd.Series) -> pd.Series:
    """Case- and accent-free key of a cleaned name (decomposed, marks removed, case-folded)."""
    return names.map(_match_key, na_action="ignore")


@pandas_udf(StringType())
def nfc_text_key(texts: pd.Series) -> pd.Series:
    """Text in Unicode NFC, outer white space removed, lower case."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s).strip().lower(), na_action="ignore")


def normalize_location_names(locations: DataFrame) -> DataFrame:
    ship_aerolake(locations.sparkSession)
    cleaned = locations.select("location_id", "name", clean_name(F.col("name")).alias("name_clean"))
    return cleaned.select("location_id", "name", "name_clean", name_match_key(F.col("name_clean")).alias("match_key"))


def colocated_site_groups(locations: DataFrame, max_km: float = 2.0) -> DataFrame:
    """Connected components of sites within max_km of each other (great circle).

    Sites at the same coordinates are linked through the smallest of them, and
    only different coordinates are compared.  They are placed in cubic cells of
    3-D unit-sphere space whose side is the chord length of max_km; any two
    linked ones lie in the same or adjacent cells, so candidate pairs come only
    from 27 neighbouring cells.
    """
    chord = 2 * math.sin(max_km / (2 * EARTH_RADIUS_KM))
    sites = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("location_id", "lat", "lon")
    places = sites.groupBy("lat", "lon").agg(F.min("location_id").alias("place"))
    phi, lam = F.radians("lat"), F.radians("lon")
    xyz = [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
    cells = places.select("place", "lat", "lon", *[F.floor(c / chord).cast("bigint").alias(n)
                                                   for c, n in zip(xyz, ["cx", "cy", "cz"])])
    offsets = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    shifted = cells.select(
        F.col("place").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
        F.explode(F.array(*[F.struct((F.col("cx") + a).alias("cx"), (F.col("cy") + b).alias("cy"),
                                     (F.col("cz") + c).alias("cz")) for a, b, c in offsets])).alias("_c"),
    ).select("other", "lat2", "lon2", "_c.cx", "_c.cy", "_c.cz")
    near = (
        cells.join(shifted, ["cx", "cy", "cz"])
        .where((F.col("place") < F.col("other"))
               & (haversine_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= F.lit(max_km)))
        .select(F.col("place").alias("a"), F.col("other").alias("b"))
    )
    groups = connected_components(near)
    labels = sites.join(places, ["lat", "lon"]).join(groups.withColumnRenamed("node", "place"), "place", "left")
    labels = labels.select("location_id", F.coalesce("component", "place").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("location_id", "group_id", "group_size")


# DuckDB SQL stating what poll_targets_sql returns, over views named after the input tables.
POLL_TARGETS_SQL = """
        WITH k AS (
          SELECT location_id, lat, lon, CAST(round(lat * 1e4) AS BIGINT) AS lat_key,
                 CAST(round(lon * 1e4) AS BIGINT) AS lon_key
          FROM locations WHERE active AND lat IS NOT NULL AND lon IS NOT NULL)
        SELECT lat_key, lon_key, arg_min(location_id, location_id) AS location_id,
               arg_min(lat, location_id) AS lat, arg_min(lon, location_id) AS lon, count(*) AS n_registered
        FROM k GROUP BY lat_key, lon_key
"""


# DuckDB SQL stating what duplicate_locations_sql returns, over views named after the input tables.
DUPLICATE_LOCATIONS_SQL = """
        WITH k AS (
          SELECT location_id, CAST(round(lat * 1e4) AS BIGINT) AS lat_key, CAST(round(lon * 1e4) AS BIGINT) AS lon_key
          FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL)
        SELECT lat_key, lon_key, count(DISTINCT location_id) AS n_ids, list_sort(list(DISTINCT location_id)) AS location_ids
        FROM k GROUP BY lat_key, lon_key HAVING count(DISTINCT location_id) >= 2
"""


# DuckDB SQL stating what registry_validation_sql returns, over views named after the input tables.
REGISTRY_VALIDATION_SQL = """
        WITH k AS (
          SELECT *, CAST(round(lat * 1e4) AS BIGINT) AS lat_key, CAST(round(lon * 1e4) AS BIGINT) AS lon_key
          FROM locations),
        shared AS (
          SELECT lat_key, lon_key FROM k WHERE lat_key IS NOT NULL AND lon_key IS NOT NULL
          GROUP BY ALL HAVING count(*) > 1)
        SELECT location_id, 'no_coordinates' AS rule FROM k WHERE lat IS NULL OR lon IS NULL
        UNION ALL SELECT location_id, 'lat_out_of_range' FROM k WHERE lat < -90 OR lat > 90
        UNION ALL SELECT location_id, 'lon_out_of_range' FROM k WHERE lon < -180 OR lon > 180
        UNION ALL SELECT location_id, 'no_name' FROM k WHERE name IS NULL OR trim(name) = ''
        UNION ALL SELECT location_id, 'no_country' FROM k WHERE country IS NULL
        UNION ALL SELECT location_id, 'shared_key' FROM k JOIN shared USING (lat_key, lon_key)
"""
