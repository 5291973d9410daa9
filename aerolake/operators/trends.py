"""Trends of fine dust with and without the influence of the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.operators.sequences import SITE

#: What is left of a variable's variance, as a part of it, when others explain it wholly.
ROUNDING = 1e-12
MONTH_SECONDS = 30 * 86_400


def weather_adjusted_trend(observations: DataFrame, least: int = 30) -> DataFrame:
    """Per site, the change of pm2_5 in 30 days: as it is, and at equal temperature, humidity and wind.

    Both are slopes of least-squares fits.  A single aggregation gathers the
    variances and covariances; Spark merges them around running means, so neither large offsets nor
    the spread over tasks cost digits.  Each weather variable is then taken out of all others in turn, which leaves
    what it doesn't explain.  One that is constant, or follows from those before it, is passed over.  Where nothing
    of the time is left, the trend is not determined and NULL.
    """
    columns = {"time": F.unix_micros("dt_meteo") / 1e6, "temp": F.col("temp"), "humidity": F.col("humidity"), "speed": F.col("speed"), "dust": F.col("pm2_5")}
    known = observations.dropna(subset=["dt_meteo", "temp", "humidity", "speed", "pm2_5"])
    known = known.select(*SITE, *[c.cast("double").alias(n) for n, c in columns.items()])
    names = [*columns]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    moments = known.groupBy(*SITE).agg(F.count("*").alias("n_obs"), *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs])
    moments = moments.where(F.col("n_obs") >= least).withColumns({f"all_{a}": F.col(f"{a}_{a}") for a in names})
    raw = _slope()
    moments = moments.withColumn("raw_trend", raw)
    for gone in ("temp", "humidity", "speed"):
        moments = _without(moments, gone, pairs)
        pairs = [(a, b) for a, b in pairs if gone not in (a, b)]
    return moments.select(*SITE, "n_obs", _slope().alias("adjusted_trend"), "raw_trend")


def _slope() -> Column:
    varies = F.col("time_time") > ROUNDING * F.col("all_time")
    return F.when(varies, MONTH_SECONDS * F.col("time_dust") / F.col("time_time"))


def _without(moments: DataFrame, gone: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """The moments of what one variable leaves unexplained in the others."""
    with_gone = {a if b == gone else b: F.col(f"{a}_{b}") for a, b in pairs if gone in (a, b)}
    varies = with_gone[gone] > ROUNDING * F.col(f"all_{gone}")
    left = {f"{a}_{b}": F.col(f"{a}_{b}") - F.when(varies, with_gone[a] * with_gone[b] / with_gone[gone]).otherwise(0.0) for a, b in pairs if gone not in (a, b)}
    return moments.withColumns(left)
