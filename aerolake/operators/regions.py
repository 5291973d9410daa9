"""What neighbouring sites tell together: regional events, and sites that drift from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.operators.components import connected_components
from aerolake.operators.nearby import HOUR, join_within, site_degrees
from aerolake.operators.sequences import SITE, bucket_of, greatest_before
from aerolake.storage import stored

DAY = 86_400
WEEK = 7 * DAY


def regional_pollution_events(episodes: DataFrame, km: float = 100.0, apart: int = DAY) -> DataFrame:
    """Join episodes at most `km` and `apart` seconds from each other, directly or through others, into events.

    Episodes of one site that follow each other closely are joined first, into spells.  An episode within `apart` of a
    spell is within `apart` of one of its episodes, so only spells need comparing, and a site has few of them in
    any week.
    """
    rows = episodes.withColumns({"start_s": F.unix_micros("start_dt") / 1e6, "end_s": F.unix_micros("end_dt") / 1e6, "week": bucket_of(F.col("start_dt"), WEEK)})
    rows = greatest_before(rows, SITE, "week", ["start_s"], "end_s", "reach")
    opens = F.when(F.col("reach").isNull() | (F.col("start_s") > F.col("reach") + apart), F.col("start_s"))
    rows = greatest_before(rows.withColumn("opens", opens), SITE, "week", ["start_s"], "opens", "opened")
    spells = rows.groupBy(*SITE, F.coalesce("opens", "opened").alias("start_s")).agg(
        F.max("end_s").alias("end_s"),
        F.min("start_dt").alias("start_at"),
        F.max("end_dt").alias("end_at"),
        F.count("*").alias("n_episodes"),
        F.sum("n_obs").alias("n_obs"),
        F.max("max_aqi").alias("max_aqi"),
        F.max("max_pm2_5").alias("max_pm2_5"),
    )
    spells = stored(spells.withColumn("spell", F.concat_ws("|", "start_s", *SITE)), "spells")

    places = spells.select("spell", "start_s", "end_s", *[c.alias(n) for n, c in site_degrees().items()])
    weeks = lambda low, high: F.explode(F.sequence(F.floor(low / WEEK), F.floor(high / WEEK))).alias("in_week")
    around = places.select("*", weeks(F.col("start_s") - apart, F.col("end_s") + apart))
    others = places.select(F.col("spell").alias("other"), F.col("start_s").alias("other_start"), F.col("end_s").alias("other_end"), "lat", "lon", weeks(F.col("start_s"), F.col("end_s")))
    pairs = join_within(around, others, km, ["in_week"])
    close = (F.col("other_start") <= F.col("end_s") + apart) & (F.col("start_s") <= F.col("other_end") + apart)
    links = pairs.where(close & (F.col("spell") < F.col("other"))).select(F.col("spell").alias("a"), F.col("other").alias("b"))
    events = connected_components(links).withColumnRenamed("node", "spell")
    spells = spells.join(events, "spell", "left").withColumn("event", F.coalesce("component", "spell"))

    totals = {"n_episodes": F.sum, "n_obs": F.sum, "max_aqi": F.max, "max_pm2_5": F.max, "end_at": F.max}
    first = lambda: F.min(F.struct("start_at", *SITE)).alias("first")
    add = lambda: [f(c).alias(c) for c, f in totals.items()]
    of_site = spells.groupBy("event", *SITE).agg(F.min("start_at").alias("start_at"), *add())
    found = of_site.groupBy("event").agg(first(), F.count("*").alias("n_sites"), *add())
    return found.select("first.start_at", "first.lat_key", "first.lon_key", "end_at", "n_sites", "n_episodes", "n_obs", "max_aqi", "max_pm2_5")


def station_breaks(meteo: DataFrame, km: float = 200.0, least: int = 10) -> DataFrame:
    """When each site's temperature most likely shifted against that of its neighbours.

    The hourly differences from the mean of all other sites within `km` are cut in two where both halves' means lie
    furthest from the whole, weighted by their lengths.  All polls of an hour are one value, so a site's series is
    no longer than the hours observed.
    """
    known = meteo.where(F.col("dt").isNotNull() & F.col("temp").isNotNull())
    hour = F.floor(F.unix_seconds("dt") / HOUR).alias("hour")
    hourly = stored(known.groupBy(*SITE, hour).agg(F.avg(F.col("temp").cast("double")).alias("temp")), "hourly-temperatures").withColumns(site_degrees())
    others = hourly.select("hour", "lat", "lon", F.col("temp").alias("other_temp"), *[F.col(c).alias(f"other_{c}") for c in SITE])
    pairs = join_within(hourly, others, km, ["hour"]).where("lat_key <> other_lat_key or lon_key <> other_lon_key")
    apart = pairs.groupBy(*SITE, "hour").agg((F.first("temp") - F.avg("other_temp")).alias("d"))

    site = Window.partitionBy(*SITE)
    in_order = site.orderBy("hour")
    series = apart.select(
        *SITE, "d", F.count("*").over(site).alias("n"), F.avg("d").over(site).alias("mean"), F.stddev_pop("d").over(site).alias("spread"),
        F.row_number().over(in_order).alias("k"), F.lead("hour").over(in_order).alias("next_hour"))
    series = series.where((F.col("n") >= least) & (F.col("spread") > 1e-6))
    centred = (F.col("d") - F.col("mean")) / F.col("spread")
    so_far = F.sum(centred).over(site.orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    # Centred values sum to 0, so the two halves' sums are equal but for the sign.
    score = F.col("so_far") ** 2 * (1 / F.col("k") + 1 / (F.col("n") - F.col("k")))
    series = series.withColumn("so_far", so_far).where("k < n").withColumn("score", score)
    best = series.groupBy(*SITE).agg(F.max(F.struct("score", (-F.col("k")).alias("early"), "n", "next_hour", "so_far", "spread")).alias("b"))
    k = -F.col("b.early")
    shift = -F.col("b.spread") * F.col("b.so_far") * (1 / k + 1 / (F.col("b.n") - k))
    return best.select(*SITE, F.col("b.n").alias("n_hours"), "b.score", F.timestamp_seconds(F.col("b.next_hour") * HOUR).alias("break_at"), shift.alias("shift"))
