"""The polling round: raw answers to staging, rejects and an idempotent history append.

One Spark application does what used to be three jobs run in sequence:

1. land both raw feeds (checked against their declared schema) before
   anything is replaced;
2. ingest weather and air pollution: each feed is parsed once, and its staged rows and
   rejects are written to new folders; the tables are pointed to these only when both
   ingests are complete, so a stop or a failed ingest leaves every table as it was;
3. join the published staging tables by run and coordinate key, and append to
   history only the keys it lacks.

Ids depend only on run and coordinate key, so a repeated or resumed round
reaches exactly the history of one clean round.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import combine, ingest
from aerolake.plans.lake import Lake, run_bucket
from aerolake.sources.tables import check_schema


_STAGED = {
    "weather": ("meteo", ingest.weather_rows, schemas.METEO_COLUMNS),
    "pollution": ("pollution", ingest.pollution_rows, schemas.POLLUTION_COLUMNS),
}


def ingest_feeds(lake: Lake, feeds: dict[str, DataFrame]) -> None:
    """Steps 1 and 2 for the given feeds: land, ingest, then publish staging and rejects together.

    Tables of a feed that is not given stay as they are.
    """
    feeds = {feed: check_schema(rows, schemas.RAW_DDL) for feed, rows in feeds.items()}
    lake.ensure_namespace()
    landed = [rows.select(F.lit(feed).alias("feed"), *schemas.RAW_COLUMNS) for feed, rows in feeds.items()]
    lake.land(reduce(DataFrame.unionByName, landed))

    token, ready = uuid.uuid4().hex[:12], []
    for feed, rows in feeds.items():
        # Parsing is the costly step: parse each feed once and derive staging and
        # rejects from the written copy (which also cuts lineage for retries).
        table, typed, columns = _STAGED[feed]
        parsed = lake.stage(token, f"{feed}_parsed", ingest.parse_answers(rows, feed))
        lake.stage(token, table, ingest.table_view(ingest.keep_latest(typed(parsed), columns), columns))
        lake.stage(token, f"{feed}_rejects", ingest.rejects(parsed))
        ready += [table, f"{feed}_rejects"]
    for table in ready:  # all are complete: only the catalog changes from here on
        lake.publish(token, table)
    for feed in feeds:
        lake.discard(token, f"{feed}_parsed")


def ingest_round(lake: Lake, weather_raw: DataFrame, pollution_raw: DataFrame) -> None:
    """Steps 1 and 2 for both feeds: either both are published or neither."""
    ingest_feeds(lake, {"weather": weather_raw, "pollution": pollution_raw})


def append_round(lake: Lake) -> DataFrame:
    """Step 3: join the staging tables and append the keys history lacks; returns the appended rows."""
    lake.ensure_history()
    meteo = lake.read("meteo", schemas.METEO_DDL)
    pollution = lake.read("pollution", schemas.POLLUTION_DDL)
    candidates = combine.combine_observations(meteo, pollution)
    new_rows = combine.new_history_rows(candidates, lake.history()).select(*schemas.HISTORY_COLUMNS)
    token = uuid.uuid4().hex[:12]
    new_rows = lake.stage(token, "history_delta", new_rows)
    lake.append_history(new_rows)
    return new_rows


def run_round(lake: Lake, weather_raw: DataFrame, pollution_raw: DataFrame) -> DataFrame:
    """The whole round; returns the history table afterwards."""
    ingest_round(lake, weather_raw, pollution_raw)
    append_round(lake)
    return lake.history()


def backfill(lake: Lake, poll_runs: DataFrame, weather_raw: DataFrame, pollution_raw: DataFrame,
             from_ts, to_ts) -> DataFrame:
    """Recompute history of runs scheduled in [from_ts, to_ts); other rows stay untouched.

    Only the history partitions holding window runs are rewritten.
    """
    lake.ensure_history()
    window_runs = (
        poll_runs.where((F.col("scheduled_at") >= F.lit(from_ts).cast("timestamp"))
                        & (F.col("scheduled_at") < F.lit(to_ts).cast("timestamp")))
        .select("run_id").distinct()
    )
    w = ingest.stage_weather(weather_raw.join(window_runs, "run_id", "left_semi"))
    p = ingest.stage_pollution(pollution_raw.join(window_runs, "run_id", "left_semi"))
    candidates = combine.combine_observations(w, p).select(*schemas.HISTORY_COLUMNS)

    token = uuid.uuid4().hex[:12]
    candidates = lake.stage(token, "backfill_candidates", candidates)
    runs = window_runs.union(candidates.select("run_id"))
    touched = {r.b for r in runs.select(run_bucket(F.col("run_id")).alias("b")).distinct().collect()}
    kept = lake.history_buckets(touched).join(window_runs, "run_id", "left_anti")
    lake.replace_history_buckets(kept.select(*schemas.HISTORY_COLUMNS).unionByName(candidates), touched)
    return lake.history()
