"""Cheap approximate summaries with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.columns import utc_date
from aerolake.operators.registry import nfc_text_key
from aerolake.shipping import ship_aerolake


def approx_distinct_sites_daily(weather_raw: DataFrame, pollution_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct sites per feed and landing day."""
    both = weather_raw.select(*schemas.RAW_COLUMNS).withColumn("feed", F.lit("weather")).unionByName(
        pollution_raw.select(*schemas.RAW_COLUMNS).withColumn("feed", F.lit("pollution")))
    return (
        both.groupBy("feed", utc_date(F.col("fetched_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.approx_count_distinct("location_id", rsd).alias("n_sites_approx"))
        .withColumn("n_sites_approx", F.greatest(F.col("n_sites_approx"), F.lit(1)).cast("bigint"))
    )




def approx_frequent_descriptions(meteo: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Descriptions making up at least min_share of observations.

    Counting by key is a hash aggregation with map-side combine, so counts are
    exact at no extra cost; only the total is brought to the driver (one number).
    """
    ship_aerolake(meteo.sparkSession)
    rows = meteo.where(F.col("description").isNotNull())
    # normalise only distinct texts, then sum their counts per key
    per_text = rows.groupBy("description").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_text.groupBy(nfc_text_key(F.col("description")).alias("description")).agg(
        F.sum("n").alias("n_approx"))
    total = per_text.agg(F.sum("n")).first()[0] or 0
    return per_key.where(F.col("n_approx") >= F.lit(min_share * total)).select(
        "description", F.col("n_approx").cast("bigint").alias("n_approx"))
