"""Models over staged and joined observations, trained with Spark ML.

Training and scoring run as Spark ML pipelines on executors; only model
parameters live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import local_wall_clock, utc_month
from aerolake.operators.sequences import SITE
from aerolake.storage import stored

SPLIT_AT = 1737158400  # 2025-01-18 00:00 UTC, in epoch seconds
CONCENTRATIONS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]


def _split_instant():
    return F.timestamp_seconds(F.lit(SPLIT_AT))


def _dbl(c: str):
    return F.col(c).cast("double")


def aqi_level_classifier(pollution: DataFrame, max_depth: int = 14) -> DataFrame:
    """Learn the air-quality index level (1..5) from the eight concentrations.

    Index levels are bands of each pollutant's concentration, which a decision
    tree over the raw concentrations represents directly.  Trained on readings
    before the split instant, evaluated on the rest.
    """
    rows = pollution.where(F.col("dt").isNotNull() & F.col("aqi").isNotNull())
    for c in CONCENTRATIONS:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.select("run_id", *SITE, "dt", "aqi", *[_dbl(c).alias(c) for c in CONCENTRATIONS],
                       (F.col("aqi").cast("double") - 1).alias("label"))
    train = rows.where(F.col("dt") < _split_instant())
    test = rows.where(F.col("dt") >= _split_instant())
    model = Pipeline(stages=[
        VectorAssembler(inputCols=CONCENTRATIONS, outputCol="features"),
        DecisionTreeClassifier(maxDepth=max_depth, maxBins=256, minInstancesPerNode=2, seed=7),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select("run_id", *SITE, "aqi", (F.col("prediction") + 1).cast("int").alias("predicted"))


WEATHER_FEATURES = ["temp", "feels_like", "temp_min", "temp_max", "humidity", "speed", "visibility",
                    "sea_level", "grnd_level"]


def pm25_nowcast(history: DataFrame, max_iter: int = 60) -> DataFrame:
    """Estimate fine dust from a site's weather, trained before the split instant.

    The model predicts the ratio of a reading to its site's training mean (the
    overall training mean for unseen sites) from wind speed, humidity,
    temperature and the UTC hour; boosted trees with an absolute loss weighted
    by the site mean minimise the error in micrograms.  No pollution column of
    the predicted row is used.
    """
    rows = history.where(F.col("dt_meteo").isNotNull() & F.col("pm2_5").isNotNull())
    # training reads its rows many times; stored, the answers behind them are parsed once
    rows = stored(rows.select(
        "run_id", *SITE, "dt_meteo", "pm2_5",
        F.hour(local_wall_clock(F.col("dt_meteo"), F.lit(0))).alias("hour"),
        F.month(utc_month(F.col("dt_meteo"))).alias("month"),
        *[_dbl(c).alias(c) for c in WEATHER_FEATURES],
        F.col("pressure").try_cast("double").alias("pressure_d"),
        F.col("deg").try_cast("double").alias("deg_d"),
    ), "nowcast-rows")
    train = rows.where(F.col("dt_meteo") < _split_instant())
    test = rows.where(F.col("dt_meteo") >= _split_instant())
    overall = train.agg(F.avg(_dbl("pm2_5"))).first()[0] or 0.0
    site_mean = train.groupBy(*SITE).agg(F.avg(_dbl("pm2_5")).alias("site_mean"))

    def encode(df: DataFrame) -> DataFrame:
        out = df.join(site_mean, SITE, "left")
        base = F.greatest(F.coalesce(F.col("site_mean"), F.lit(overall)), F.lit(1e-3))
        return out.withColumns({
            "site_mean": base,
            # the model learns the ratio to the site's level; weighting by the
            # level keeps the absolute loss equal to the error in micrograms
            "label": _dbl("pm2_5") / base,
            "weight": base,
        }).fillna(0.0, subset=WEATHER_FEATURES + ["pressure_d", "deg_d"])

    features = ["speed", "humidity", "temp", "hour"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTRegressor(maxIter=max_iter, maxDepth=3, stepSize=0.1, lossType="absolute", weightCol="weight",
                     seed=7),
    ]).fit(encode(train))
    scored = model.transform(encode(test))
    return scored.select("run_id", *SITE, "pm2_5", (F.col("prediction") * F.col("site_mean")).alias("predicted"))


def climate_clusters(meteo: DataFrame, pollution: DataFrame, k: int = 4) -> DataFrame:
    """Cluster sites by their monthly mean temperature, humidity, wind and fine dust.

    Each site gets one feature vector: its means by month of the year, over all
    years (months present in the data), missing months filled with the site's overall mean, standardised;
    k-means assigns a climate type.
    """
    w = meteo.where(F.col("dt").isNotNull()).groupBy(*SITE, F.month(utc_month(F.col("dt"))).alias("month_of_year")).agg(
        F.avg(_dbl("temp")).alias("temp"), F.avg(_dbl("humidity")).alias("humidity"),
        F.avg(_dbl("speed")).alias("speed"), F.count(F.lit(1)).alias("n_obs"))
    p = pollution.where(F.col("dt").isNotNull()).groupBy(*SITE, F.month(utc_month(F.col("dt"))).alias("month_of_year")).agg(
        F.avg(_dbl("pm2_5")).alias("pm2_5"))
    # k-means reads its input many times; stored, the observations themselves are read once
    monthly = stored(w.join(p, [*SITE, "month_of_year"], "left"), "site-months")
    # the months of the year present: at most twelve values
    months = [r[0] for r in monthly.select("month_of_year").distinct().orderBy("month_of_year").collect()]
    wide = monthly.groupBy(*SITE).pivot("month_of_year", months).agg(
        *[F.first(c).alias(c) for c in ["temp", "humidity", "speed", "pm2_5"]])
    overall = monthly.groupBy(*SITE).agg(
        F.sum("n_obs").alias("n_obs"),
        *[F.avg(c).alias(f"avg_{c}") for c in ["temp", "humidity", "speed", "pm2_5"]])
    data = wide.join(overall, SITE)
    feats = []
    for m in months:
        for c in ["temp", "humidity", "speed", "pm2_5"]:
            name = f"{m}_{c}"
            data = data.withColumn(name, F.coalesce(F.col(name), F.col(f"avg_{c}"), F.lit(0.0)))
            feats.append(name)
    data = data.fillna(0.0, subset=[f"avg_{c}" for c in ["temp", "humidity", "speed", "pm2_5"]])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=7, maxIter=50),
    ]).fit(data)
    out = model.transform(data)
    return out.select(*SITE, F.col("prediction").cast("int").alias("cluster"), "n_obs", "avg_temp",
                      "avg_humidity", "avg_speed", "avg_pm2_5")


ANOMALY_VARIABLES = ["temp", "humidity", "speed", "pm2_5", "pm10", "no2", "o3"]


def weather_anomaly_scores(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Robust anomaly score per joined observation; every observation gets a row.

    For each site and variable, median and median absolute deviation (MAD) come
    from bounded-memory quantile sketches; a value's robust z is |x - median| /
    (1.4826 * MAD).  Where more than half of a site's values are the same, the
    MAD is 0 and the mean absolute deviation takes its place (times 1.2533), so
    a spike at a stuck station stands out.  The score is the largest robust z
    of the row, 0 if it has no value, and top_variable names the variable that
    gives it.
    """
    medians = history.groupBy(*SITE).agg(*[F.percentile_approx(_dbl(v), 0.5, accuracy).alias(f"_m_{v}") for v in ANOMALY_VARIABLES])
    off = lambda v: F.abs(_dbl(v) - F.col(f"_m_{v}"))
    centred = history.join(medians, SITE)
    spreads = centred.groupBy(*SITE).agg(*[x for v in ANOMALY_VARIABLES for x in (
        F.percentile_approx(off(v), 0.5, accuracy).alias(f"_d_{v}"), F.avg(off(v)).alias(f"_a_{v}"))])

    def z(v: str):
        mad, mean = F.col(f"_d_{v}") * 1.4826, F.col(f"_a_{v}") * 1.2533
        return F.when(off(v) == 0, 0.0).when(mad > 0, off(v) / mad).when(mean > 0, off(v) / mean)

    known = F.filter(F.array(*[F.struct(z(v).alias("z"), F.lit(v).alias("variable"), _dbl(v).alias("value")) for v in ANOMALY_VARIABLES]),
                     lambda x: x["z"].isNotNull())
    best = centred.join(spreads, SITE).select("run_id", *SITE, "dt_meteo", known.alias("_z"))
    top = F.array_max("_z")
    return best.select("run_id", *SITE, "dt_meteo", F.coalesce(top["z"], F.lit(0.0)).alias("score"), top["variable"].alias("top_variable"),
                       top["value"].alias("top_value"), F.size("_z").cast("bigint").alias("n_variables"))
