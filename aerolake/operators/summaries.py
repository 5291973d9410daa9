"""Small daily summaries of fine and coarse dust, from which any period can be answered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import utc_date
from aerolake.operators.sequences import SITE

MEASURES = ["pm2_5", "pm10"]
#: Size of the quantile sketches; ranks are then off by about 0.3 % at most.
SKETCH = 1000

Period = tuple[date, date]


def daily_dust(pollution: DataFrame) -> DataFrame:
    """One row per site, UTC day and measure: the number of values and a mergeable sketch of them."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES])).alias("v")
    rows = pollution.where(F.col("dt").isNotNull()).select(*SITE, utc_date(F.col("dt")).alias("day"), values)
    rows = rows.select(*SITE, "day", "v.measure", "v.value")
    # Days whose readings all lack a value are kept: they still belong to the span that is covered.
    return rows.groupBy(*SITE, "day", "measure").agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", SKETCH).alias("sketch"))


def covered_periods(summaries: DataFrame) -> list[Period]:
    """Every calendar month with a reading, and the span from the first to the last day."""
    month = F.trunc("day", "month")
    months = summaries.groupBy(month.alias("first")).agg(F.last_day(F.min("day")).alias("last"), F.min("day").alias("low"), F.max("day").alias("high")).collect()
    whole = [(min(m.low for m in months), max(m.high for m in months))] if months else []
    return [(m["first"], m["last"]) for m in months] + whole


def period_dust_statistics(summaries: DataFrame, periods: list[Period]) -> DataFrame:
    """Values, sites and quantiles of each period and measure, from the daily summaries alone.

    Sites are estimated (to about 1 %), and so are quantiles: each is one of the values.  Periods may overlap; one that is listed
    twice counts once.
    """
    listed = [F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in sorted(set(periods))]
    if not listed:
        listed = [F.lit(None).cast("struct<first_day: date, last_day: date>")]
    within = F.filter(F.array(*listed), lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    rows = summaries.where("n > 0").select("*", F.inline(within))
    merged = rows.groupBy("first_day", "last_day", "measure").agg(
        F.sum("n").alias("n"),
        F.approx_count_distinct(F.struct(*SITE), 0.01).alias("n_sites"),
        F.kll_merge_agg_double("sketch", SKETCH).alias("sketch"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)]
    return merged.select("first_day", "last_day", "measure", "n", "n_sites", *quantiles)
