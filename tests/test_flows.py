"""Rounds, repeated rounds, resumed appends, backfills, landing and exports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import combine, ingest
from aerolake.plans import rounds
from aerolake.plans.export import export_by_day
from aerolake.plans.history import dedupe_rows
from aerolake.plans.lake import Lake
from aerolake.sources.tables import SchemaMismatch, both_feeds, check_schema, read_raw, read_table


@pytest.fixture(scope="module")
def tiny_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return sorted(tuple(r) for r in df.select(*schemas.HISTORY_COLUMNS).collect())


def _lake(spark, workdir, tiny_dir):
    lake = Lake(spark, workdir)
    lake.ensure_namespace()
    lake.seed_history(read_table(spark, tiny_dir, "meteo_pollution_data"))
    return lake


def test_round_appends_only_new_keys_and_repeats_change_nothing(spark, workdir, tiny_dir):
    lake = _lake(spark, workdir, tiny_dir)
    before = _rows(lake.history())
    w, p = read_raw(spark, tiny_dir, "weather"), read_raw(spark, tiny_dir, "pollution")
    first = _rows(rounds.run_round(lake, w, p))
    second = _rows(rounds.run_round(lake, w, p))
    assert first == second
    assert set(before) <= set(first)
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    candidates = combine.combine_observations(ingest.stage_weather(w), ingest.stage_pollution(p))
    existing = combine.history_keys(read_table(spark, tiny_dir, "meteo_pollution_data")).distinct().count()
    new_keys = candidates.join(combine.history_keys(read_table(spark, tiny_dir, "meteo_pollution_data")),
                               ["run_id", "lat_key", "lon_key"], "left_anti").count()
    assert len(first) == len(before) + new_keys
    assert existing > 0
    # staging holds this call's rows only
    assert lake.read("meteo", schemas.METEO_DDL).count() == ingest.stage_weather(w).count()


def test_resumed_round_equals_clean_round(spark, workdir, tiny_dir, tmp_path):
    w, p = read_raw(spark, tiny_dir, "weather"), read_raw(spark, tiny_dir, "pollution")
    clean = _rows(rounds.run_round(_lake(spark, str(tmp_path / "clean"), tiny_dir), w, p))
    lake = _lake(spark, workdir, tiny_dir)
    rounds.ingest_round(lake, w, p)
    cands = combine.combine_observations(lake.read("meteo", schemas.METEO_DDL), lake.read("pollution", schemas.POLLUTION_DDL))
    part = combine.new_history_rows(cands, lake.history()).where(F.col("run_id") % 3 == 0)
    lake.append_history(lake.stage("partial", "rows", part.select(*schemas.HISTORY_COLUMNS)))
    assert _rows(rounds.run_round(lake, w, p)) == clean


def test_failed_ingest_leaves_tables_unchanged(spark, workdir, tiny_dir):
    lake = _lake(spark, workdir, tiny_dir)
    w, p = read_raw(spark, tiny_dir, "weather"), read_raw(spark, tiny_dir, "pollution")
    rounds.run_round(lake, w, p)
    before = _rows(lake.history())
    staged = lake.read("meteo", schemas.METEO_DDL).count()
    broken = p.withColumn("status", F.col("status").cast("string"))  # wrong type: the ingest must fail
    with pytest.raises(SchemaMismatch):
        rounds.run_round(lake, w, broken)
    assert _rows(lake.history()) == before
    assert lake.read("meteo", schemas.METEO_DDL).count() == staged


def test_landing_twice_changes_nothing(spark, workdir, tiny_dir):
    lake = Lake(spark, workdir)
    lake.ensure_namespace()
    feeds = both_feeds(read_raw(spark, tiny_dir, "weather"), read_raw(spark, tiny_dir, "pollution"))
    lake.land(feeds)
    once = sorted(tuple(r) for r in lake.landing().collect())
    lake.land(feeds)
    assert sorted(tuple(r) for r in lake.landing().collect()) == once
    assert len(once) == feeds.distinct().count()


def test_landing_again_reads_each_answer_once(spark, tmp_path):
    """The answers are made up for the test: two of them are equal."""
    reads = spark.sparkContext.accumulator(0)

    def body(run_id):
        reads.add(1)
        return f"answer {run_id}"

    day = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    asked = spark.createDataFrame([("weather", k % 39, 1, 7, 1.0, 2.0, day, 200, None, None) for k in range(40)], schemas.LANDING_DDL)
    answers = asked.withColumn("body", F.udf(body, "string")("run_id"))
    lake = Lake(spark, str(tmp_path))
    lake.ensure_namespace()
    lake.land(answers.where("run_id < 9"))
    before = reads.value
    lake.land(answers)
    assert reads.value - before == 40
    assert sorted(r.body for r in lake.landing().collect()) == sorted(f"answer {k}" for k in range(39))


def test_schema_check_refuses_coercion(spark, tiny_dir):
    raw = read_raw(spark, tiny_dir, "weather")
    with pytest.raises(SchemaMismatch):
        check_schema(raw.withColumn("run_id", F.col("run_id").cast("int")), schemas.RAW_DDL)
    with pytest.raises(SchemaMismatch):
        check_schema(raw.drop("error"), schemas.RAW_DDL)


def test_backfill_replaces_only_window_runs(spark, workdir, tiny_dir):
    lake = _lake(spark, workdir, tiny_dir)
    runs = read_table(spark, tiny_dir, "poll_runs")
    w, p = read_raw(spark, tiny_dir, "weather"), read_raw(spark, tiny_dir, "pollution")
    frm, to = "2024-11-01 00:00:00", "2024-11-03 00:00:00"
    start = F.to_utc_timestamp(F.lit(frm).cast("timestamp_ntz"), "UTC")
    end = F.to_utc_timestamp(F.lit(to).cast("timestamp_ntz"), "UTC")
    window = {r.run_id for r in runs.where((F.col("scheduled_at") >= start) & (F.col("scheduled_at") < end)).collect()}
    old = _rows(lake.history())
    first = _rows(rounds.backfill(lake, runs, w, p, start, end))
    assert _rows(rounds.backfill(lake, runs, w, p, start, end)) == first
    run_pos = schemas.HISTORY_COLUMNS.index("run_id")
    assert [r for r in first if r[run_pos] not in window] == [r for r in old if r[run_pos] not in window]
    cands = combine.combine_observations(ingest.stage_weather(w.where(F.col("run_id").isin(list(window)))),
                                         ingest.stage_pollution(p.where(F.col("run_id").isin(list(window)))))
    assert sorted(r for r in first if r[run_pos] in window) == _rows(cands)


def test_export_by_day_replaces_only_covered_dates(spark, tiny_dir, tmp_path):
    hist = combine.combine_observations(ingest.stage_weather(read_raw(spark, tiny_dir, "weather")),
                                        ingest.stage_pollution(read_raw(spark, tiny_dir, "pollution")))
    target = str(tmp_path / "export")
    export_by_day(hist, target)
    once = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    export_by_day(hist, target)
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == once
    some_day = spark.read.parquet(target).where(F.col("obs_date").isNotNull()).select("obs_date").first()[0]
    export_by_day(hist.where(F.to_date("dt_meteo") != F.lit(some_day)).limit(0), target)
    assert len(once) == hist.count()


def test_dedupe_counts_copies(spark, tiny_dir):
    h = read_table(spark, tiny_dir, "meteo_pollution_data")
    out = dedupe_rows(h.unionByName(h.withColumn("id", F.concat(F.col("id"), F.lit("x")))))
    assert out.count() == dedupe_rows(h).count()
    assert out.agg(F.sum("n_copies")).first()[0] == 2 * h.count()
