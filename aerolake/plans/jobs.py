"""Jobs over a data folder: each reads the tables it needs and returns a DataFrame.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one parquet
folder per table (``locations``, ``poll_runs``, ``weather_responses``,
``pollution_responses``, ``meteo_pollution_data``).  Jobs that write tables do
so in a fresh lake under the session's shared checkpoint folder and return
what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions.payload import flat_entries, flat_map, parse_object
from aerolake.functions.columns import two_decimal_number, two_decimal_text
from aerolake.operators import air_quality, approx, combine, ingest, joined, nearby, quality, reconcile, regions, registry, summaries, trends, warnings, weather_stats
from aerolake.plans import polling, rounds
from aerolake.plans.delivery import deliver
from aerolake.plans.lake import Lake, new_lake_root
from aerolake.sources import http
from aerolake.sources.tables import both_feeds, read_raw, read_table


# -- shared inputs -------------------------------------------------------------

def raw(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_raw(spark, data_dir, feed)


def parsed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return ingest.parse_answers(raw(spark, data_dir, feed), feed)


def staged_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.stage_weather(raw(spark, data_dir, "weather"))


def staged_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.stage_pollution(raw(spark, data_dir, "pollution"))


def joined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine.combine_observations(staged_weather(spark, data_dir), staged_pollution(spark, data_dir))


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_lake_root(spark))


def _new_namespace(spark: SparkSession) -> Lake:
    lake = new_lake(spark)
    lake.ensure_namespace()
    return lake


# -- ingest, join and history ------------------------------------------------------

def _ingested(spark: SparkSession, data_dir: str, *feeds: str) -> Lake:
    """A new lake into which the given feeds, and no others, have been ingested."""
    lake = new_lake(spark)
    rounds.ingest_feeds(lake, {feed: raw(spark, data_dir, feed) for feed in feeds})
    return lake


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw weather answers, write rejects, replace the meteo staging table; return staging."""
    return _ingested(spark, data_dir, "weather").read("meteo", schemas.METEO_DDL)


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject table that a weather ingest writes."""
    return _ingested(spark, data_dir, "weather").read("weather_rejects", schemas.REJECT_DDL)


def ingest_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw air-pollution answers, write rejects, replace the pollution staging table; return staging."""
    return _ingested(spark, data_dir, "pollution").read("pollution", schemas.POLLUTION_DDL)


def pollution_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject table that an air-pollution ingest writes."""
    return _ingested(spark, data_dir, "pollution").read("pollution_rejects", schemas.REJECT_DDL)


def combine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both staging tables, append the result to a new history table, and return the rows added."""
    return rounds.append_round(_ingested(spark, data_dir, "weather", "pollution"))


def _lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    lake = new_lake(spark)
    lake.ensure_namespace()
    lake.seed_history(read_table(spark, data_dir, "meteo_pollution_data"))
    return lake


def append_history_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a round appends to the existing history (none for keys it already holds)."""
    lake = _lake_with_history(spark, data_dir)
    rounds.ingest_round(lake, raw(spark, data_dir, "weather"), raw(spark, data_dir, "pollution"))
    return rounds.append_round(lake)


def run_round_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake_with_history(spark, data_dir)
    return rounds.run_round(lake, raw(spark, data_dir, "weather"), raw(spark, data_dir, "pollution"))


def reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and sites on which the stored history and the raw answers disagree."""
    return reconcile.reconcile_history(joined_history(spark, data_dir), read_table(spark, data_dir, "meteo_pollution_data"))


def poll_and_store_round(spark: SparkSession, data_dir: str, api_key: str) -> DataFrame:
    """Poll every place of the registry now and add the results to history."""
    transports = {feed: partial(http.UrlTransport, url, api_key) for feed, url in http.SERVICES.items()}
    return poll_with(spark, data_dir, registry.poll_targets(read_table(spark, data_dir, "locations")), transports, api_key)


def poll_with(spark: SparkSession, data_dir: str, targets: DataFrame, transports: polling.Transports, api_key: str) -> DataFrame:
    """A polling round over the given places, as the next run, on top of the existing history."""
    run_id = http.next_run_id(read_table(spark, data_dir, "poll_runs"))
    return polling.poll_and_store(_lake_with_history(spark, data_dir), targets, transports, run_id, api_key=api_key)


def land_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = new_lake(spark)
    lake.ensure_namespace()
    lake.land(both_feeds(raw(spark, data_dir, "weather"), raw(spark, data_dir, "pollution")))
    return lake.landing()


def backfill_runs(spark: SparkSession, data_dir: str, from_ts: str = "2024-12-01 00:00:00",
                  to_ts: str = "2024-12-08 00:00:00") -> DataFrame:
    """Recompute the history of runs scheduled in [from_ts, to_ts) (UTC)."""
    lake = _lake_with_history(spark, data_dir)
    frm, to = (F.lit(datetime.fromisoformat(t).replace(tzinfo=timezone.utc)) for t in (from_ts, to_ts))
    return rounds.backfill(lake, read_table(spark, data_dir, "poll_runs"), raw(spark, data_dir, "weather"),
                           raw(spark, data_dir, "pollution"), frm, to)


def export_history_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write joined history partitioned by UTC observation date; return the folder read back."""
    from aerolake.plans.export import export_by_day

    target = new_lake_root(spark, "export")
    export_by_day(joined_history(spark, data_dir), target)
    return spark.read.parquet(target).select(*schemas.HISTORY_COLUMNS, "obs_date")


def deliver_history(spark: SparkSession, data_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Append history to another store, a new folder of parquet files by default, and return the store."""
    history = run_round_to_history(spark, data_dir)
    return deliver(history, fmt, options or {"path": new_lake_root(spark, "delivered")})


def dedupe_legacy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from aerolake.plans.history import dedupe_history

    lake = _lake_with_history(spark, data_dir)
    return dedupe_history(lake)


def preview_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.preview_history(joined_history(spark, data_dir))


# -- flattening and payload inspection -------------------------------------------------

def _flat_job(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    r = raw(spark, data_dir, feed).distinct()
    ent = r.select("run_id", "attempt", "location_id", "fetched_at",
                   flat_entries(parse_object(F.col("body")), deep=feed == "pollution").alias("_e"))
    ent = ent.where(F.col("_e").isNotNull())
    ent = ingest.pushdown_barrier(ent)
    return ent.select("run_id", "attempt", "location_id", "fetched_at", flat_map(F.col("_e")).alias("flat"))


def flatten_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat_job(spark, data_dir, "weather")


def flatten_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat_job(spark, data_dir, "pollution")


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payload_key_inventory(raw(spark, data_dir, "weather"), raw(spark, data_dir, "pollution"))


def format_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-decimal text and number of every bound concentration of the kept readings."""
    p = parsed(spark, data_dir, "pollution").where(F.col("reason").isNull())
    keep = ingest.keep_latest(
        p.select("run_id", "lat_key", "lon_key", F.timestamp_seconds("f_dt").alias("dt"), "fetched_at", "body",
                 *[F.col(f"f_{m}").alias(m) for m in schemas.ROUNDED_MEASURES]),
        ["run_id", *schemas.ROUNDED_MEASURES],
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                  for m in schemas.ROUNDED_MEASURES]))
    long = keep.select("run_id", "lat_key", "lon_key", stacked.alias("_m")).select(
        "run_id", "lat_key", "lon_key", "_m.measure", "_m.value").where(F.col("value").isNotNull())
    return long.select("run_id", "lat_key", "lon_key", "measure", "value",
                       two_decimal_text(F.col("value")).alias("text"),
                       two_decimal_number(F.col("value")).alias("number"))


# -- air quality ---------------------------------------------------------------------

def daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.daily_air_quality(staged_pollution(spark, data_dir))


def aqi_level_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.aqi_level_pivot(staged_pollution(spark, data_dir))


def top_polluted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.top_polluted_daily(daily_air_quality(spark, data_dir))


def pm25_exceedance_days(spark: SparkSession, data_dir: str, limit: float = 15.0) -> DataFrame:
    return air_quality.pm25_exceedance_days(daily_air_quality(spark, data_dir), limit)


def rolling_24h_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.rolling_24h_pm25(staged_pollution(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.pollution_episodes(staged_pollution(spark, data_dir))


def period_dust_statistics(spark: SparkSession, data_dir: str, periods: list[summaries.Period] | None = None) -> DataFrame:
    """Store daily summaries of dust, and answer periods from them: all months and the whole span by default."""
    daily = _new_namespace(spark).replace("dust_summaries", summaries.daily_dust(staged_pollution(spark, data_dir)))
    return summaries.period_dust_statistics(daily, summaries.covered_periods(daily) if periods is None else periods)


def regional_pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollution episodes of neighbouring sites, joined into events."""
    return regions.regional_pollution_events(pollution_episodes(spark, data_dir))


def aqi_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.aqi_level_transitions(staged_pollution(spark, data_dir))


def pollutant_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.pollutant_outliers(staged_pollution(spark, data_dir))


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.approx_pollutant_quantiles(staged_pollution(spark, data_dir))


# -- weather --------------------------------------------------------------------------

def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.daily_weather_summary(staged_weather(spark, data_dir))


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.condition_frequency(staged_weather(spark, data_dir))


def weather_warning_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site was under an official warning."""
    return warnings.warning_periods(warnings.warnings(raw(spark, data_dir, "weather")))


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site's temperature most likely shifted against its neighbours."""
    return regions.station_breaks(staged_weather(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.observation_gaps(staged_weather(spark, data_dir))


def temperature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.temperature_change(staged_weather(spark, data_dir))


def day_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.day_length(staged_weather(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.wind_rose(staged_weather(spark, data_dir))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.local_hour_profile(staged_weather(spark, data_dir))


def local_observation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.local_observation_time(staged_weather(spark, data_dir))


def hourly_interpolated_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_stats.hourly_interpolated_temperature(staged_weather(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_frequent_descriptions(staged_weather(spark, data_dir))


# -- joined observations ------------------------------------------------------------------

def latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.latest_conditions(joined_history(spark, data_dir))


def temp_ozone_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.temp_ozone_correlation(joined_history(spark, data_dir))


def condition_aqi_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.condition_aqi_crosstab(joined_history(spark, data_dir))


def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.country_month_rollup(joined_history(spark, data_dir))


def asof_weather_pollution(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.asof_weather_pollution(staged_weather(spark, data_dir), staged_pollution(spark, data_dir))


def weather_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether fine dust rises or falls at each site, with and without the weather's part in it."""
    return trends.weather_adjusted_trend(joined_history(spark, data_dir))


def fill_missing_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine dust, estimated from nearby sites, for weather observations without a reading."""
    return nearby.fill_missing_pm25(staged_weather(spark, data_dir), staged_pollution(spark, data_dir))


def pollution_source_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which wind directions high pollution reaches each site."""
    return joined.pollution_source_directions(joined_history(spark, data_dir))


def stratified_history_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return joined.stratified_sample(joined_history(spark, data_dir), fraction, seed)


# -- data quality ---------------------------------------------------------------------------

def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reject_summary(weather_rejects(spark, data_dir), pollution_rejects(spark, data_dir))


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_raw_rows(raw(spark, data_dir, "weather"), raw(spark, data_dir, "pollution"))


def conflicting_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    w_rows = ingest.weather_rows(parsed(spark, data_dir, "weather"))
    p_rows = ingest.pollution_rows(parsed(spark, data_dir, "pollution"))
    return quality.conflicting_answers(
        w_rows, p_rows,
        ingest.keep_latest(w_rows, schemas.METEO_COLUMNS),
        ingest.keep_latest(p_rows, schemas.POLLUTION_COLUMNS),
    )


def coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coordinate_drift(ingest.accepted(parsed(spark, data_dir, "weather")),
                                    ingest.accepted(parsed(spark, data_dir, "pollution")))


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _ingested(spark, data_dir, *ingest.FEEDS)  # one ingest gives staging and rejects of both feeds
    w, p = lake.read("meteo", schemas.METEO_DDL), lake.read("pollution", schemas.POLLUTION_DDL)
    return quality.run_coverage(
        read_table(spark, data_dir, "poll_runs"), raw(spark, data_dir, "weather"), w, p,
        lake.read("weather_rejects", schemas.REJECT_DDL), lake.read("pollution_rejects", schemas.REJECT_DDL),
        combine.combine_observations(w, p),
    )


def location_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.location_completeness(
        raw(spark, data_dir, "weather"), raw(spark, data_dir, "pollution"),
        ingest.accepted(parsed(spark, data_dir, "weather")), ingest.accepted(parsed(spark, data_dir, "pollution")))


def stale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stale_readings(read_table(spark, data_dir, "poll_runs"), staged_weather(spark, data_dir),
                                  staged_pollution(spark, data_dir))


def late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_responses(read_table(spark, data_dir, "poll_runs"), raw(spark, data_dir, "weather"),
                                  raw(spark, data_dir, "pollution"))


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of impossible values, one row for each broken rule."""
    found = quality.value_range_violations(staged_weather(spark, data_dir), staged_pollution(spark, data_dir))
    return _new_namespace(spark).replace("value_violations", found)


def run_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_attempt_summary(read_table(spark, data_dir, "poll_runs"))


def unmatched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_observations(staged_weather(spark, data_dir), staged_pollution(spark, data_dir))


def approx_distinct_sites_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_sites_daily(raw(spark, data_dir, "weather"), raw(spark, data_dir, "pollution"))


# -- registry ---------------------------------------------------------------------------------

def poll_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.poll_targets(read_table(spark, data_dir, "locations"))


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of registry rows that break a rule."""
    found = registry.registry_validation(read_table(spark, data_dir, "locations"))
    return _new_namespace(spark).replace("registry_violations", found)


def complete_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the registry with one whose missing names and countries are filled from answers."""
    locations = read_table(spark, data_dir, "locations")
    lacking = locations.where(registry.lacks_details()).select("location_id")
    answers = raw(spark, data_dir, "weather").join(lacking, "location_id", "left_semi")
    completed = registry.complete_registry(locations, ingest.accepted(ingest.parse_answers(answers, "weather")))
    return _new_namespace(spark).replace("locations", completed)


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.duplicate_locations(read_table(spark, data_dir, "locations"))


def normalize_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.normalize_location_names(read_table(spark, data_dir, "locations"))


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.colocated_site_groups(read_table(spark, data_dir, "locations"))



# -- models --------------------------------------------------------------------------------------

def aqi_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    from aerolake.operators import models

    return models.aqi_level_classifier(staged_pollution(spark, data_dir))


def pm25_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    from aerolake.operators import models

    return models.pm25_nowcast(joined_history(spark, data_dir))


def pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine dust at each site, forecast a day ahead, from the instant on at which the models' training ends."""
    from aerolake.operators import forecast, models

    return forecast.pm25_forecast(staged_pollution(spark, data_dir), models.SPLIT_AT)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from aerolake.operators import models

    return models.climate_clusters(staged_weather(spark, data_dir), staged_pollution(spark, data_dir))


def weather_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from aerolake.operators import models

    return models.weather_anomaly_scores(joined_history(spark, data_dir))
