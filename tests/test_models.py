"""Model inputs that were once dropped: rows made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from aerolake.operators import models


def counted(df):
    """df, and a counter of the rows that are computed for it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen


def test_a_spike_at_a_stuck_station_is_scored(spark):
    columns = "id string, run_id long, lat_key long, lon_key long, dt_meteo timestamp, temp double, humidity int, speed double, pm2_5 double, pm10 double, no2 double, o3 double"
    rows = [(str(k), k, 1, 2, datetime(2025, 1, 1, k), 40.0 if k == 5 else 7.0, 50, 1.0, None, None, None, None) for k in range(12)]
    found = {r.run_id: r for r in models.weather_anomaly_scores(spark.createDataFrame(rows, columns)).collect()}
    assert len(found) == 12 and found[5].top_variable == "temp" and found[5].score > 3
    assert all(r.score == 0 for k, r in found.items() if k != 5)


def test_climate_clusters_use_every_year(spark):
    """Two sites differ only in the second year."""
    rows = [(s, 1, datetime(year, 1, day), 5.0 + 20 * (s % 2) * (year == 2025), 50, 1.0) for s in range(4) for year in (2024, 2025) for day in (1, 2)]
    meteo = spark.createDataFrame(rows, "lat_key long, lon_key long, dt timestamp, temp double, humidity int, speed double")
    pollution = spark.createDataFrame([(s, 1, datetime(2024, 1, 1), 9.0) for s in range(4)], "lat_key long, lon_key long, dt timestamp, pm2_5 double")
    found = {r.lat_key: r.cluster for r in models.climate_clusters(meteo, pollution, k=2).collect()}
    assert found[0] == found[2] != found[1] == found[3]


def test_clustering_and_nowcast_compute_observations_once(spark):
    rows = [(run, s, 1, datetime(2025, 1, 10 + run), 5.0 + s, 50 + run, 1.0 * s, 4.0 + s + run) for s in range(6) for run in range(12)]
    columns = "run_id long, lat_key long, lon_key long, dt timestamp, temp double, humidity int, speed double, pm2_5 double"
    observations = spark.createDataFrame(rows, columns)
    (meteo, asked), (pollution, measured) = counted(observations), counted(observations)
    assert models.climate_clusters(meteo, pollution, k=2).count() == 6
    assert (asked.value, measured.value) == (72, 72)

    more = {c: F.lit(1.0) for c in ("feels_like", "temp_min", "temp_max", "visibility", "sea_level", "grnd_level", "pressure", "deg")}
    history, used = counted(observations.withColumnRenamed("dt", "dt_meteo").withColumns(more))
    assert models.pm25_nowcast(history, max_iter=2).count() == 24
    assert used.value == 72
