"""Ask the services about many places, and take the answers all the way into history."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.plans import rounds
from aerolake.plans.lake import Lake
from aerolake.sources.http import Answer, fetch_answers

#: For each feed, what makes a function that asks its service about one target.
Transports = dict[str, Callable[[], Callable[[dict], Answer]]]


def ask(lake: Lake, targets: DataFrame, transports: Transports, run_id: int, attempt: int = 1, api_key: str = "") -> dict[str, DataFrame]:
    """Ask each service about every target once, and return the answers by feed.

    They are written as they come in and read back from there, so nothing that is done with
    them later asks again.  Failures are rows too.
    """
    token = uuid.uuid4().hex[:12]
    return {feed: lake.stage(token, f"{feed}_answers", fetch_answers(targets, run_id, attempt, t, api_key=api_key)) for feed, t in transports.items()}


def ask_and_land(lake: Lake, targets: DataFrame, transports: Transports, run_id: int, attempt: int = 1, api_key: str = "") -> DataFrame:
    """Ask, add the answers to the landing table, and return what it has of this attempt: `feed` and the raw columns."""
    lake.ensure_namespace()
    for feed, rows in ask(lake, targets, transports, run_id, attempt, api_key).items():
        lake.land(rows.select(F.lit(feed).alias("feed"), *schemas.RAW_COLUMNS))
    this = F.col("feed").isin(*transports) & (F.col("run_id") == run_id) & (F.col("attempt") == attempt)
    return lake.landing().where(this)


def poll_and_store(lake: Lake, targets: DataFrame, transports: Transports, run_id: int, attempt: int = 1, api_key: str = "") -> DataFrame:
    """One complete polling round; returns the history table afterwards.

    Answers that can't be used become rejects, and places without a good answer of both
    services add nothing.  Ids depend on run and place only, so another round of the same run adds only what is missing.
    """
    answers = ask(lake, targets, transports, run_id, attempt, api_key)
    return rounds.run_round(lake, answers["weather"], answers["pollution"])
