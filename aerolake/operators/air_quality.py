"""Air-quality statistics over staged pollution readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import utc_date, utc_month
from aerolake.operators.sequences import SITE, bucket_of, previous_in_order


def _dbl(c: str):
    return F.col(c).cast("double")


def daily_air_quality(pollution: DataFrame) -> DataFrame:
    """Per site and UTC day: readings, mean and peak fine dust, means of pm10, no2, o3, worst aqi."""
    return (
        pollution.where(F.col("dt").isNotNull())
        .withColumn("day", utc_date(F.col("dt")))
        .groupBy(*SITE, "day")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.avg(_dbl("pm2_5")).alias("avg_pm2_5"),
            F.max(_dbl("pm2_5")).alias("max_pm2_5"),
            F.avg(_dbl("pm10")).alias("avg_pm10"),
            F.avg(_dbl("no2")).alias("avg_no2"),
            F.avg(_dbl("o3")).alias("avg_o3"),
            F.max(_dbl("aqi")).alias("max_aqi"),
        )
    )


def aqi_level_pivot(pollution: DataFrame) -> DataFrame:
    """Monthly counts of readings per air-quality index level (1 to 5, NULL) per site."""
    aqi = F.col("aqi")
    counts = [F.sum(F.when(aqi == F.lit(float(k)), 1).otherwise(0)).cast("bigint").alias(f"n_aqi_{k}")
              for k in range(1, 6)]
    return (
        pollution.where(F.col("dt").isNotNull())
        .withColumn("month", utc_month(F.col("dt")))
        .groupBy(*SITE, "month")
        .agg(*counts,
             F.sum(F.when(aqi.isNull(), 1).otherwise(0)).cast("bigint").alias("n_aqi_null"),
             F.count(F.lit(1)).alias("n_obs"))
    )


def top_polluted_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """For each day the sites ranked 1..k by mean fine dust; ties share a rank and are kept.

    The window holds one row per site and day, so its partitions are bounded by
    the number of sites, not by readings.
    """
    d = daily.where(F.col("avg_pm2_5").isNotNull())
    w = Window.partitionBy("day").orderBy(F.col("avg_pm2_5").desc())
    return (
        d.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", *SITE, "avg_pm2_5", "n_obs")
    )


def pm25_exceedance_days(daily: DataFrame, limit: float = 15.0) -> DataFrame:
    d = daily.where(F.col("avg_pm2_5").isNotNull())
    over = F.col("avg_pm2_5") > F.lit(float(limit))
    return d.groupBy(*SITE).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum(F.when(over, 1).otherwise(0)).cast("bigint").alias("n_exceeded"),
        (F.sum(F.when(over, 1).otherwise(0)) / F.count(F.lit(1))).cast("double").alias("share_exceeded"),
        F.min(F.when(over, F.col("day"))).alias("first_exceeded"),
        F.max(F.when(over, F.col("day"))).alias("last_exceeded"),
    )


def rolling_24h_pm25(pollution: DataFrame) -> DataFrame:
    """Trailing 24-hour fine-dust mean at each reading, window (dt - 24 h, dt].

    Readings are first folded to one row per (site, dt) (count and sum), so the
    per-site range window runs over distinct instants, bounded by the time span;
    the result is then joined back to every reading.
    """
    rows = pollution.where(F.col("dt").isNotNull())
    per_instant = (
        rows.groupBy(*SITE, "dt")
        .agg(F.count("pm2_5").alias("_n"), F.sum(_dbl("pm2_5")).alias("_s"))
        .withColumn("_t", F.unix_seconds("dt"))
    )
    w = Window.partitionBy(*SITE).orderBy("_t").rangeBetween(-86399, 0)
    rolled = per_instant.select(
        *SITE, "dt",
        F.sum("_n").over(w).alias("n_24h"),
        F.sum("_s").over(w).alias("_sum"),
    )
    return (
        rows.select("run_id", *SITE, "dt", "pm2_5")
        .join(rolled, on=[*SITE, "dt"], how="inner")
        .select("run_id", *SITE, "dt", "pm2_5", F.col("n_24h").cast("bigint").alias("n_24h"),
                F.when(F.col("n_24h") > 0, F.col("_sum") / F.col("n_24h")).alias("avg_24h"))
    )


def pollution_episodes(pollution: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Maximal runs of consecutive readings (per site, by dt then run_id) with aqi >= threshold.

    Each bad reading is labelled by the first good reading after it; all bad
    readings between two good ones share that label, so one group is one
    episode.  The label is found within (site, hour) windows and bridged across
    hours through per-(site, hour) minima, keeping hot sites balanced.
    """
    rows = pollution.where(F.col("dt").isNotNull() & F.col("aqi").isNotNull())
    rows = rows.withColumn("_b", bucket_of(F.col("dt"))).withColumn("_key", F.struct("dt", "run_id"))
    good = F.when(F.col("aqi") < F.lit(threshold), F.col("_key"))
    w_after = Window.partitionBy(*SITE, "_b").orderBy(F.desc("dt"), F.desc("run_id")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_next_good_in", F.min(good).over(w_after))
    first_good = rows.groupBy(*SITE, "_b").agg(F.min(good).alias("_g"))
    w_later = Window.partitionBy(*SITE).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    bridge = first_good.select(*SITE, "_b", F.min("_g").over(w_later).alias("_next_good_later"))
    bad = (
        rows.where(F.col("aqi") >= F.lit(threshold))
        .join(bridge, on=[*SITE, "_b"], how="left")
        .withColumn("_episode", F.coalesce("_next_good_in", "_next_good_later"))
    )
    return (
        bad.groupBy(*SITE, F.col("_episode"))
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count(F.lit(1)).alias("n_obs"),
            F.max(_dbl("aqi")).alias("max_aqi"),
            F.max(_dbl("pm2_5")).alias("max_pm2_5"),
        )
        .select(*SITE, "start_dt", "end_dt", "n_obs", "max_aqi", "max_pm2_5")
    )


OUTLIER_MEASURES = ["pm2_5", "pm10", "no2", "o3"]


def _long_measures(pollution: DataFrame, measures: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _dbl(m).alias("value"))
                                  for m in measures]))
    return (
        pollution.select("run_id", *SITE, stacked.alias("_m"))
        .select("run_id", *SITE, "_m.measure", "_m.value")
        .where(F.col("value").isNotNull())
    )


def _exact_median(hist: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Median per group from a histogram (keys, value, cnt); even counts average the two middles.

    The window runs over distinct values of a group, not over rows.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy(*keys)
    h = hist.withColumn("_cum", F.sum("cnt").over(w)).withColumn("_n", F.sum("cnt").over(tot))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return h.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        ((F.min(F.when(F.col("_cum") >= lo, F.col(value))) + F.min(F.when(F.col("_cum") >= hi, F.col(value))))
         / 2).alias("median"),
    )


def pollutant_outliers(pollution: DataFrame, min_count: int = 10, cutoff: float = 5.0) -> DataFrame:
    """Readings whose robust score |x - median| / (1.4826 * MAD) exceeds the cutoff.

    Medians are exact and computed from value histograms (value -> count), so a
    site with a third of all readings needs no single task to hold its rows.
    """
    keys = [*SITE, "measure"]
    long = _long_measures(pollution, OUTLIER_MEASURES)
    med = _exact_median(long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt")), keys, "value")
    med = med.where(F.col("n") >= min_count)
    dev = long.join(med.select(*keys, "median"), on=keys).withColumn("dev", F.abs(F.col("value") - F.col("median")))
    mad = _exact_median(dev.groupBy(*keys, "dev").agg(F.count(F.lit(1)).alias("cnt")), keys, "dev")
    scored = (
        dev.join(mad.select(*keys, F.col("median").alias("mad")), on=keys)
        .where(F.col("mad") > 0)
        .withColumn("score", F.col("dev") / (F.lit(1.4826) * F.col("mad")))
        .where(F.col("score") > F.lit(cutoff))
    )
    return scored.select("run_id", *SITE, "measure", "value", "median", "mad", "score")


def approx_pollutant_quantiles(pollution: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of pm2_5 and pm10 per site (bounded-memory sketches)."""
    long = _long_measures(pollution, ["pm2_5", "pm10"])
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        long.groupBy(*SITE, "measure")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*SITE, "measure", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def aqi_level_transitions(pollution: DataFrame) -> DataFrame:
    """How often each site's air-quality level moves from one level to another.

    Readings of a site with both an observation time and a level are taken in
    order of time, then run; every reading after the first is paired with the
    one before it.  One row per site and (from_aqi, to_aqi) pair that occurs:
    the number of moves and their share of all moves out of from_aqi at that
    site (staying at a level counts as a move to the same level).

    The pairing partitions by site and time bucket, so a busy site does not
    land in one task; the final shares are over at most levels squared rows
    per site.
    """
    rows = pollution.where(F.col("dt").isNotNull() & F.col("aqi").isNotNull()).select(
        *SITE, "dt", "run_id", F.col("aqi").cast("int").alias("aqi"))
    paired = previous_in_order(rows, ["dt", "run_id"], ["aqi"], "dt")
    moves = (
        paired.where(F.col("prev_aqi").isNotNull())
        .groupBy(*SITE, F.col("prev_aqi").alias("from_aqi"), F.col("aqi").alias("to_aqi"))
        .agg(F.count(F.lit(1)).alias("n_moves"))
    )
    out_of = Window.partitionBy(*SITE, "from_aqi")
    return moves.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(out_of))
