"""Forecasts of fine dust, a day ahead."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.sequences import SITE

HOUR = 3600
AHEAD_HOURS = 24
RECENT_HOURS = 7 * 24
KNOWN = ["level", "recent", "latest"]


def known_before(readings: DataFrame, ahead_hours: int = AHEAD_HOURS) -> DataFrame:
    """Add what each reading's site had measured until `ahead_hours` before it.

    `level` is the mean of everything, `recent` that of the last seven days up to then and `latest` the last hour
    with a reading; all are NULL where there is none.  A reading counts from the next full hour on, so only sums for
    each site and hour are ordered, never a site's readings.
    """
    seconds = F.unix_micros("dt") / 1e6
    readings = readings.withColumn("_asked", F.floor(seconds / HOUR) - ahead_hours)
    value = F.col("pm2_5").cast("double")
    measured = readings.select(*SITE, F.ceil(seconds / HOUR).alias("_hour"), value.alias("_value"))
    asked = readings.select(*SITE, F.col("_asked").alias("_hour"), F.lit(None).cast("double").alias("_value"))
    hours = measured.union(asked).groupBy(*SITE, "_hour").agg(F.sum("_value").alias("_sum"), F.count("_value").alias("_n"))
    order = Window.partitionBy(*SITE).orderBy("_hour")
    so_far, lately = order.rangeBetween(Window.unboundedPreceding, 0), order.rangeBetween(-RECENT_HOURS, 0)
    latest = F.last(F.col("_sum") / F.nullif(F.col("_n"), F.lit(0)), ignorenulls=True).over(so_far)
    level, recent = (F.sum("_sum").over(w) / F.nullif(F.sum("_n").over(w), F.lit(0)) for w in (so_far, lately))
    known = hours.select(*SITE, F.col("_hour").alias("_asked"), level.alias("level"), F.coalesce(recent, level).alias("recent"), latest.alias("latest"))
    return readings.join(known, [*SITE, "_asked"]).drop("_asked")


def pm25_forecast(pollution: DataFrame, start: int) -> DataFrame:
    """Forecast each reading of fine dust from `start` (epoch seconds) on by what was known a day before it.

    How much the long-run level, the last week and the latest reading count is learned by a robust linear fit, from
    readings that are at least a day older than `start`; so no forecast depends on anything less than a day old.
    A site without earlier readings gets the mean of those learned from, or 0 without any.  Readings without a
    time or a finite value are passed over.
    """
    value = F.col("pm2_5").cast("double")
    usable = pollution.where("dt is not null and pm2_5 is not null and not isnan(pm2_5)").where(F.abs(value) < float("inf"))
    readings = known_before(usable.select("run_id", *SITE, "dt", "pm2_5"))
    learned = readings.where(F.col("dt") <= F.timestamp_seconds(F.lit(start - AHEAD_HOURS * HOUR))).withColumn("label", value)
    asked = readings.where(F.col("dt") >= F.timestamp_seconds(F.lit(start)))
    n, mean = learned.agg(F.count("level"), F.avg("label")).first()
    assembler = VectorAssembler(inputCols=KNOWN, outputCol="features")
    predicted = F.col("level")
    if n > len(KNOWN):
        model = LinearRegression(loss="huber", regParam=1e-6).fit(assembler.transform(learned.dropna(subset=KNOWN)))
        predicted = sum((F.col(k) * w for k, w in zip(KNOWN, model.coefficients.tolist(), strict=True)), F.lit(model.intercept))
    return asked.select("run_id", *SITE, "dt", "pm2_5", F.coalesce(predicted, F.lit(mean or 0.0)).alias("predicted"))
